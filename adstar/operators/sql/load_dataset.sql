SELECT 'Campaigns' AS table_name, (SELECT count(*) FROM campaigns) AS rows_written
UNION ALL SELECT 'Users', (SELECT count(*) FROM users)
UNION ALL SELECT 'UsersInterests', (SELECT count(*) FROM users_interests)
UNION ALL SELECT 'AdEvents', (SELECT count(*) FROM ad_events)
