p AS (
    SELECT CampaignID, count(*) FILTER (WHERE WasClicked) AS clicks, count(*) AS impressions
    FROM w GROUP BY CampaignID
),
j AS (
    SELECT p.*, min(c.TargetLocation) OVER (PARTITION BY strip_accents(lower(c.TargetLocation))) AS loc
    FROM p JOIN campaigns AS c USING (CampaignID)
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY loc ORDER BY clicks DESC, CampaignID) AS rk
    FROM j WHERE clicks > 0
)
SELECT loc AS TargetLocation, CAST(rk AS INTEGER) AS rank, CampaignID, clicks, impressions FROM r WHERE rk <= 3
