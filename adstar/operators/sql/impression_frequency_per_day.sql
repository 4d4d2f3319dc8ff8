SELECT n AS impressions_per_day, count(*) AS pairs
FROM (SELECT UserID, CampaignID, CAST(Timestamp AS DATE), count(*) AS n FROM ad_events GROUP BY ALL) AS x
GROUP BY n
