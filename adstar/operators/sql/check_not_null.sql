SELECT 'raw_campaigns' AS table_name, c AS column_name, n AS missing_rows FROM (
    SELECT unnest(['CampaignID', 'AdvertiserName', 'CampaignName', 'CampaignStartDate', 'CampaignEndDate',
                   'TargetingCriteria', 'AdSlotSize', 'Budget', 'RemainingBudget']) AS c,
           unnest([count(*) FILTER (WHERE coalesce(CampaignID, '') = ''),
                   count(*) FILTER (WHERE coalesce(AdvertiserName, '') = ''),
                   count(*) FILTER (WHERE coalesce(CampaignName, '') = ''),
                   count(*) FILTER (WHERE coalesce(CampaignStartDate, '') = ''),
                   count(*) FILTER (WHERE coalesce(CampaignEndDate, '') = ''),
                   count(*) FILTER (WHERE coalesce(TargetingCriteria, '') = ''),
                   count(*) FILTER (WHERE coalesce(AdSlotSize, '') = ''),
                   count(*) FILTER (WHERE coalesce(Budget, '') = ''),
                   count(*) FILTER (WHERE coalesce(RemainingBudget, '') = '')]) AS n
    FROM raw_campaigns)
UNION ALL
SELECT 'raw_users', c, n FROM (
    SELECT unnest(['UserID', 'Age', 'Gender', 'Location']) AS c,
           unnest([count(*) FILTER (WHERE coalesce(UserID, '') = ''),
                   count(*) FILTER (WHERE coalesce(Age, '') = ''),
                   count(*) FILTER (WHERE coalesce(Gender, '') = ''),
                   count(*) FILTER (WHERE coalesce(Location, '') = '')]) AS n
    FROM raw_users)
UNION ALL
SELECT 'raw_ad_events', c, n FROM (
    SELECT unnest(['EventID', 'UserID', 'CampaignName', 'Device', 'Timestamp', 'BidAmount', 'AdCost', 'AdRevenue']) AS c,
           unnest([count(*) FILTER (WHERE coalesce(EventID, '') = ''),
                   count(*) FILTER (WHERE coalesce(UserID, '') = ''),
                   count(*) FILTER (WHERE coalesce(CampaignName, '') = ''),
                   count(*) FILTER (WHERE coalesce(Device, '') = ''),
                   count(*) FILTER (WHERE coalesce(Timestamp, '') = ''),
                   count(*) FILTER (WHERE coalesce(BidAmount, '') = ''),
                   count(*) FILTER (WHERE coalesce(AdCost, '') = ''),
                   count(*) FILTER (WHERE coalesce(AdRevenue, '') = '')]) AS n
    FROM raw_ad_events)
