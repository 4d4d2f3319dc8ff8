SELECT CampaignID, count(DISTINCT UserID) AS reach, count(*) AS impressions,
       CAST(count(*) AS DOUBLE) / count(DISTINCT UserID) AS frequency
FROM w GROUP BY CampaignID
