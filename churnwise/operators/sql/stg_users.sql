SELECT CAST(user_id AS BIGINT) AS user_id,
       CASE WHEN length(name) > 100 THEN substr(name, 1, 100) ELSE name END AS name,
       CASE WHEN length(email) > 100 THEN substr(email, 1, 100) ELSE email END AS email,
       signup_date, CAST(branch_id AS INTEGER) AS branch_id,
       CASE WHEN length(gender) > 10 THEN substr(gender, 1, 10) ELSE gender END AS gender,
       CASE WHEN length(age_group) > 10 THEN substr(age_group, 1, 10) ELSE age_group END AS age_group
FROM members
WHERE user_id IS NOT NULL
  AND user_id IN (SELECT user_id FROM members GROUP BY user_id HAVING count(*) = 1)
  AND signup_date IS NOT NULL AND branch_id IS NOT NULL AND gender IS NOT NULL AND age_group IS NOT NULL
  AND (name IS NULL OR length(rtrim(name, ' ')) <= 100)
  AND (email IS NULL OR length(rtrim(email, ' ')) <= 100)
  AND length(rtrim(gender, ' ')) <= 10
  AND length(rtrim(age_group, ' ')) <= 10
