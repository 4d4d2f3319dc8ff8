cp AS (SELECT *, string_split(coalesce(TargetingCriteria, ''), ',') AS p FROM raw_campaigns),
v AS (
    SELECT 'raw_campaigns' AS table_name, source_file, line_no, 'AdvertiserName' AS column_name, AdvertiserName AS value
    FROM raw_campaigns WHERE length(coalesce(AdvertiserName, '')) > 50
    UNION ALL SELECT 'raw_campaigns', source_file, line_no, 'CampaignName', CampaignName FROM raw_campaigns WHERE length(coalesce(CampaignName, '')) > 30
    UNION ALL SELECT 'raw_campaigns', source_file, line_no, 'AdSlotSize', AdSlotSize FROM raw_campaigns WHERE length(coalesce(AdSlotSize, '')) > 11
    UNION ALL SELECT 'raw_campaigns', source_file, line_no, 'TargetInterest', p[2] FROM cp WHERE len(p) = 3 AND length(p[2]) > 15
    UNION ALL SELECT 'raw_campaigns', source_file, line_no, 'TargetLocation', p[3] FROM cp WHERE len(p) = 3 AND length(p[3]) > 50
    UNION ALL SELECT 'raw_users', source_file, line_no, 'Location', Location FROM raw_users WHERE length(coalesce(Location, '')) > 30
    UNION ALL SELECT 'raw_users', source_file, line_no, 'Interest', part
              FROM (SELECT source_file, line_no, unnest(string_split(coalesce(Interests, ''), ',')) AS part FROM raw_users) AS x
              WHERE length(part) > 20
    UNION ALL SELECT 'raw_users', source_file, line_no, 'Gender', Gender FROM raw_users
              WHERE Gender IS NULL OR Gender NOT IN ('Male', 'Female', 'Non-Binary', 'Non_Binary')
    UNION ALL SELECT 'raw_ad_events', source_file, line_no, 'Device', Device FROM raw_ad_events
              WHERE length(replace(coalesce(Device, ''), '|', ';')) > 10
)
SELECT DISTINCT * FROM v
