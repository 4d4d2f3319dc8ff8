SELECT CampaignID,
       count(*) FILTER (WHERE CAST(Timestamp AS DATE) < CampaignStartDate) AS events_before,
       count(*) FILTER (WHERE CAST(Timestamp AS DATE) > CampaignEndDate) AS events_after,
       count(*) AS events_total
FROM ad_events JOIN campaigns USING (CampaignID)
GROUP BY CampaignID
HAVING count(*) FILTER (WHERE CAST(Timestamp AS DATE) < CampaignStartDate OR CAST(Timestamp AS DATE) > CampaignEndDate) > 0
