d AS (SELECT CampaignID, CAST(Timestamp AS DATE) AS day, count(*) AS n, count(*) FILTER (WHERE WasClicked) AS c FROM ad_events GROUP BY ALL)
SELECT a.CampaignID, a.day, sum(b.n) AS impressions_7d, sum(b.c) AS clicks_7d,
       CAST(sum(b.c) AS DOUBLE) / sum(b.n) * 100 AS ctr_7d
FROM d AS a JOIN d AS b ON a.CampaignID = b.CampaignID AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.CampaignID, a.day
