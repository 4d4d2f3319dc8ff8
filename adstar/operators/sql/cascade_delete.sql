SELECT 'Campaigns' AS table_name, (SELECT count(*) FROM campaigns WHERE CampaignID <> 1) AS rows_left
UNION ALL SELECT 'Users', (SELECT count(*) FROM users WHERE UserID <> 1)
UNION ALL SELECT 'UsersInterests', (SELECT count(*) FROM users_interests WHERE UserID <> 1)
UNION ALL SELECT 'AdEvents', (SELECT count(*) FROM ad_events WHERE UserID <> 1 AND CampaignID <> 1)
