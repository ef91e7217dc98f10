-- Every month from the earliest start month to the latest month of coalesce(end, cut-off).
SELECT CAST(m AS DATE) AS month,
       CAST(year(m) AS INTEGER) AS year,
       rpad(monthname(m), 9, ' ') AS month_name
FROM (
    SELECT unnest(generate_series(
        (SELECT CAST(min(date_trunc('month', start_date)) AS TIMESTAMP) FROM subscriptions),
        (SELECT CAST(max(date_trunc('month', coalesce(end_date, DATE '2025-02-28'))) AS TIMESTAMP) FROM subscriptions),
        INTERVAL 1 MONTH)) AS m
) AS s
