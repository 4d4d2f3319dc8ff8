SELECT CampaignID, CAST(sum(AdCost) AS DECIMAL(28,6)) AS spend, CAST(sum(AdRevenue) AS DECIMAL(28,6)) AS revenue,
       CASE WHEN sum(AdCost) <> 0 THEN CAST(sum(AdRevenue) AS DOUBLE) / CAST(sum(AdCost) AS DOUBLE) END AS roas
FROM ad_events GROUP BY CampaignID
