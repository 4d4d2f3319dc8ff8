SELECT u.UserID, count(e.EventID) AS impressions, count(e.EventID) FILTER (WHERE e.WasClicked) AS clicks,
       CAST(coalesce(sum(e.AdRevenue), 0) AS DECIMAL(28,6)) AS revenue, count(DISTINCT e.CampaignID) AS campaigns,
       min(e.Timestamp) AS first_seen, max(e.Timestamp) AS last_seen
FROM users AS u LEFT JOIN ad_events AS e USING (UserID)
GROUP BY u.UserID
