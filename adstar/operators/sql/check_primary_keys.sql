ck AS (
    SELECT CASE WHEN regexp_full_match(CampaignID, '[0-9]+') THEN CAST(TRY_CAST(CampaignID AS BIGINT) AS VARCHAR) END AS k,
           AdvertiserName, CampaignName, CampaignStartDate, CampaignEndDate, TargetingCriteria, AdSlotSize, Budget, RemainingBudget
    FROM raw_campaigns
),
uk AS (
    SELECT CASE WHEN regexp_full_match(UserID, '[0-9]+') THEN CAST(TRY_CAST(UserID AS BIGINT) AS VARCHAR) END AS k,
           Age, Gender, Location, Interests, SignupDate
    FROM raw_users
),
ev AS (
    SELECT k, UserID, CampaignName, Device, Timestamp, BidAmount, AdCost, WasClicked, ClickTimestamp, AdRevenue, count(*) AS n
    FROM (SELECT CASE WHEN regexp_full_match(lower(replace(regexp_replace(CASE WHEN starts_with(EventID, 'urn:uuid:') THEN substr(EventID, 10) ELSE EventID END, '^\{(.*)\}$', '\1'), '-', '')), '[0-9a-f]{32}')
                      THEN lower(replace(regexp_replace(CASE WHEN starts_with(EventID, 'urn:uuid:') THEN substr(EventID, 10) ELSE EventID END, '^\{(.*)\}$', '\1'), '-', '')) END AS k,
                 UserID, CampaignName, Device, Timestamp, BidAmount, AdCost, WasClicked, ClickTimestamp, AdRevenue
          FROM raw_ad_events) AS x
    WHERE k IS NOT NULL GROUP BY ALL
)
SELECT 'raw_campaigns' AS table_name, k AS key_value, sum(n)::BIGINT AS raw_rows, count(*) AS versions FROM (
    SELECT k, AdvertiserName, CampaignName, CampaignStartDate, CampaignEndDate, TargetingCriteria, AdSlotSize, Budget, RemainingBudget, count(*) AS n
    FROM ck WHERE k IS NOT NULL GROUP BY ALL) GROUP BY k HAVING sum(n) > 1
UNION ALL
SELECT 'raw_users', k, sum(n)::BIGINT, count(*) FROM (
    SELECT k, Age, Gender, Location, Interests, SignupDate, count(*) AS n FROM uk WHERE k IS NOT NULL GROUP BY ALL)
GROUP BY k HAVING sum(n) > 1
UNION ALL
SELECT 'raw_ad_events', k, sum(n)::BIGINT, count(*) FROM ev GROUP BY k HAVING sum(n) > 1
