-- uses: dedupe_checkins
SELECT * FROM (
    WITH daily AS (
        SELECT p.branch_id, lower(trim(w.workout_type, E' \t\r\n')) AS class_name, w.workout_date,
               CAST(split_part(trim(w.workout_time, ' '), ':', 1) AS INTEGER) AS hour, count(*) AS n
        FROM dedupe_checkins w JOIN checkin_places p ON p.workout_id = w.workout_id
        WHERE p.branch_id IS NOT NULL
          AND regexp_full_match(trim(w.workout_time, ' '), '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?')
        GROUP BY 1, 2, 3, 4
    )
    SELECT branch_id, class_name, CAST(isodow(workout_date) AS INTEGER) AS weekday, hour, CAST(sum(n) AS BIGINT) AS checkins, count(*) AS class_days,
           CAST(round(sum(n) / CAST(count(*) AS DOUBLE) + 1e-9, 2) AS DECIMAL(20, 2)) AS average_checkins, max(n) AS peak_checkins
    FROM daily WHERE class_name <> '' GROUP BY 1, 2, 3, 4
) result
