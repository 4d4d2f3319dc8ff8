SELECT CampaignID, CAST(Timestamp AS DATE) AS day, count(*) AS impressions, count(*) FILTER (WHERE WasClicked) AS clicks,
       CAST(sum(AdCost) AS DECIMAL(28,6)) AS spend, CAST(sum(AdRevenue) AS DECIMAL(28,6)) AS revenue
FROM ad_events GROUP BY 1, 2
