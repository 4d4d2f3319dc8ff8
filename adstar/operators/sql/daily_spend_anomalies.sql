d AS (SELECT CampaignID, CAST(Timestamp AS DATE) AS day, sum(AdCost) AS spend FROM ad_events GROUP BY ALL),
f AS (SELECT CampaignID, min(day) AS first_day FROM d GROUP BY CampaignID),
s AS (
    SELECT d.CampaignID, d.day, d.spend,
           coalesce((SELECT sum(p.spend) FROM d AS p WHERE p.CampaignID = d.CampaignID AND p.day BETWEEN d.day - 7 AND d.day - 1), 0) AS s1,
           coalesce((SELECT sum(p.spend * p.spend) FROM d AS p WHERE p.CampaignID = d.CampaignID AND p.day BETWEEN d.day - 7 AND d.day - 1), 0) AS s2
    FROM d JOIN f USING (CampaignID) WHERE d.day >= f.first_day + 7
),
z AS (
    SELECT CampaignID, day, CAST(spend AS DOUBLE) AS spend, CAST(s1 AS DOUBLE) / 7 AS mean_7d,
           sqrt(greatest(CAST(7 * s2 - s1 * s1 AS DOUBLE) / 49, 0)) AS std_7d
    FROM s
)
SELECT CampaignID, day, spend, mean_7d, std_7d, (spend - mean_7d) / std_7d AS z
FROM z WHERE std_7d > 0 AND abs((spend - mean_7d) / std_7d) > 3
