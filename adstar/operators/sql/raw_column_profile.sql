p AS (
    SELECT 'raw_campaigns' AS table_name, unnest(['CampaignID', 'AdvertiserName', 'CampaignName', 'CampaignStartDate', 'CampaignEndDate', 'TargetingCriteria', 'AdSlotSize', 'Budget', 'RemainingBudget', 'source_file', 'line_no']) AS column_name,
           unnest([CampaignID, AdvertiserName, CampaignName, CampaignStartDate, CampaignEndDate, TargetingCriteria, AdSlotSize, Budget, RemainingBudget, source_file, CAST(line_no AS VARCHAR)]) AS value
    FROM raw_campaigns
    UNION ALL
    SELECT 'raw_users', unnest(['UserID', 'Age', 'Gender', 'Location', 'Interests', 'SignupDate', 'source_file', 'line_no']),
           unnest([UserID, Age, Gender, Location, Interests, SignupDate, source_file, CAST(line_no AS VARCHAR)])
    FROM raw_users
    UNION ALL
    SELECT 'raw_ad_events', unnest(['EventID', 'UserID', 'CampaignName', 'Device', 'Timestamp', 'BidAmount', 'AdCost', 'WasClicked', 'ClickTimestamp', 'AdRevenue', 'PageRef', 'source_file', 'line_no']),
           unnest([EventID, UserID, CampaignName, Device, Timestamp, BidAmount, AdCost, WasClicked, ClickTimestamp, AdRevenue, PageRef, source_file, CAST(line_no AS VARCHAR)])
    FROM raw_ad_events
    UNION ALL
    SELECT 'ad_event_lines', unnest(['file_name', 'line_no', 'line']), unnest([file_name, CAST(line_no AS VARCHAR), line])
    FROM ad_event_lines
)
SELECT table_name, column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value = '') AS empties, count(DISTINCT value) AS distinct_values,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM p GROUP BY table_name, column_name
