-- uses: upsert_billing_batches
SELECT * FROM (
WITH amounts AS (
    SELECT b.user_id, m.branch_id, CAST(date_trunc('month', b.start_date) AS DATE) AS month, coalesce(sum(b.price), 0) AS amount
    FROM upsert_billing_batches b JOIN members m ON m.user_id = b.user_id GROUP BY 1, 2, 3
), keys AS (
    SELECT user_id, branch_id, month FROM amounts
    UNION SELECT user_id, branch_id, CAST(month + INTERVAL 1 MONTH AS DATE) FROM amounts
), moves AS (
    SELECT k.*, n.amount AS now, p.amount AS before,
           EXISTS (SELECT 1 FROM amounts e WHERE e.user_id = k.user_id AND e.month < k.month) AS known
    FROM keys k
    LEFT JOIN amounts n ON n.user_id = k.user_id AND n.month = k.month
    LEFT JOIN amounts p ON p.user_id = k.user_id AND p.month = k.month - INTERVAL 1 MONTH
    WHERE k.month <= DATE '2025-02-01'
), sums AS (
    SELECT month, CAST(branch_id AS INTEGER) AS branch_id, coalesce(sum(before), 0) AS opening,
           coalesce(sum(now) FILTER (before IS NULL AND NOT known), 0) AS added, coalesce(sum(now) FILTER (before IS NULL AND known), 0) AS returned,
           coalesce(sum(greatest(now - before, 0)) FILTER (now IS NOT NULL AND before IS NOT NULL), 0) AS expansion,
           coalesce(sum(greatest(before - now, 0)) FILTER (now IS NOT NULL AND before IS NOT NULL), 0) AS contraction,
           coalesce(sum(before) FILTER (now IS NULL), 0) AS lost, coalesce(sum(now), 0) AS closing
    FROM moves GROUP BY 1, 2
)
SELECT month, branch_id, COLUMNS(* EXCLUDE (month, branch_id))::DECIMAL(20, 2),
       CASE WHEN opening <> 0 THEN CAST(round(100 * CAST(opening + expansion - contraction - lost AS DOUBLE) / CAST(opening AS DOUBLE) + 1e-9, 2) AS DECIMAL(20, 2)) END AS retention
FROM sums
) result
