c AS (
    SELECT lower(replace(regexp_replace(CASE WHEN starts_with(EventID, 'urn:uuid:') THEN substr(EventID, 10) ELSE EventID END,
                                        '^\{(.*)\}$', '\1'), '-', '')) AS h, *
    FROM raw_ad_events
),
k AS (SELECT * FROM c WHERE regexp_full_match(h, '[0-9a-f]{32}'))
SELECT h AS EventID, count(*) AS raw_rows, count(DISTINCT source_file) AS files,
       count(DISTINCT (coalesce(UserID, '<null>'), coalesce(CampaignName, '<null>'), coalesce(Device, '<null>'), coalesce(Timestamp, '<null>'),
                       coalesce(BidAmount, '<null>'), coalesce(AdCost, '<null>'), coalesce(WasClicked, '<null>'),
                       coalesce(ClickTimestamp, '<null>'), coalesce(AdRevenue, '<null>'))) > 1 AS conflicting
FROM k GROUP BY h HAVING count(*) > 1
