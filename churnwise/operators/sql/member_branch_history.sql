SELECT mb.user_id, CAST(coalesce(h.branch_id, mb.branch_id) AS INTEGER) AS branch_id, h.valid_from, h.valid_to
FROM members mb
LEFT JOIN (
    SELECT user_id, branch_id,
           CASE WHEN lag(day) OVER o IS NOT NULL THEN day END AS valid_from,
           CAST(lead(day) OVER o - INTERVAL 1 DAY AS DATE) AS valid_to
    FROM (
        SELECT user_id, day, branch_id
        FROM (SELECT user_id, valid_from AS day, arg_max(branch_id, change_id) AS branch_id
              FROM branch_changes WHERE branch_id IS NOT NULL GROUP BY 1, 2) last_of_day
        QUALIFY branch_id IS DISTINCT FROM lag(branch_id) OVER (PARTITION BY user_id ORDER BY day)
    ) changed
    WINDOW o AS (PARTITION BY user_id ORDER BY day)
) h ON h.user_id = mb.user_id
