l AS (SELECT CampaignID, min(AdvertiserName) OVER (PARTITION BY strip_accents(lower(AdvertiserName))) AS label FROM campaigns)
SELECT l.label AS AdvertiserName, CAST(date_trunc('month', Timestamp) AS DATE) AS month,
       CAST(sum(AdCost) AS DECIMAL(28,6)) AS spend, CAST(sum(AdRevenue) AS DECIMAL(28,6)) AS revenue, count(*) AS impressions
FROM ad_events JOIN l USING (CampaignID) GROUP BY 1, 2
