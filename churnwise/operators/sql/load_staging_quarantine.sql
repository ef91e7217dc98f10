-- uses: stg_users, stg_subscriptions, stg_workouts
SELECT 'members' AS table_name, CAST((SELECT count(*) FROM stg_users) AS BIGINT) AS loaded_rows,
       CAST((SELECT count(*) FROM members) - (SELECT count(*) FROM stg_users) AS BIGINT) AS quarantined_rows
UNION ALL
SELECT 'subscriptions', (SELECT count(*) FROM stg_subscriptions),
       (SELECT count(*) FROM subscriptions) - (SELECT count(*) FROM stg_subscriptions)
UNION ALL
SELECT 'workouts', (SELECT count(*) FROM stg_workouts),
       (SELECT count(*) FROM workouts) - (SELECT count(*) FROM stg_workouts)
