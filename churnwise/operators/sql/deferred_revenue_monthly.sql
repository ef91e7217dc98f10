-- uses: upsert_billing_batches
SELECT * FROM (
WITH paid AS (
    SELECT b.user_id, b.price, CAST(d AS DATE) AS day, b.subscription_id, b.start_date
    FROM upsert_billing_batches b,
         LATERAL (SELECT unnest(generate_series(CAST(b.start_date AS TIMESTAMP), CAST(b.start_date + INTERVAL 1 MONTH - INTERVAL 1 DAY AS TIMESTAMP), INTERVAL 1 DAY)) AS d) days
    WHERE b.price IS NOT NULL
), shares AS (
    SELECT subscription_id, user_id, price, start_date, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY subscription_id) AS days
    FROM paid GROUP BY 1, 2, 3, 4, 5
), split AS (
    SELECT *, CAST(round(CAST(price * 100 AS BIGINT) * n / CAST(days AS DOUBLE) + sign(price) * 1e-7) AS BIGINT) AS share FROM shares
), earned AS (
    SELECT *, CASE WHEN month <= start_date THEN share ELSE CAST(price * 100 AS BIGINT) - lag(share) OVER (PARTITION BY subscription_id ORDER BY month) END AS cents FROM split
)
SELECT month, CAST(m.branch_id AS INTEGER) AS branch_id,
       CAST(sum(CASE WHEN month <= start_date THEN price ELSE 0 END) AS DECIMAL(20, 2)) AS billed,
       CAST(sum(cents) / 100.0 AS DECIMAL(20, 2)) AS earned,
       CAST(sum(sum(CASE WHEN month <= start_date THEN CAST(price * 100 AS BIGINT) ELSE 0 END) - sum(cents)) OVER (PARTITION BY m.branch_id ORDER BY month) / 100.0 AS DECIMAL(20, 2)) AS deferred
FROM earned e LEFT JOIN members m ON m.user_id = e.user_id
GROUP BY month, m.branch_id
) result
