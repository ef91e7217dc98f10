-- uses: check_primary_key, check_not_null, check_foreign_key, check_accepted_values, check_max_length, check_castable
SELECT * FROM check_primary_key WHERE table_name = 'members'
UNION ALL SELECT * FROM check_not_null
UNION ALL SELECT * FROM check_foreign_key
UNION ALL SELECT * FROM check_accepted_values
UNION ALL SELECT * FROM check_max_length
UNION ALL SELECT * FROM check_castable
