t AS (
    SELECT e.CampaignID, v.AdRevenue::DOUBLE / count(*) OVER (PARTITION BY v.EventID) AS part
    FROM ad_events AS v JOIN ad_events AS e
      ON e.UserID = v.UserID AND e.Timestamp <= v.Timestamp AND e.Timestamp > v.Timestamp - INTERVAL 7 DAY
    WHERE v.WasClicked AND v.AdRevenue > 0
),
a AS (SELECT CampaignID, sum(part) AS attributed FROM t GROUP BY CampaignID),
d AS (
    SELECT CampaignID, count(*) FILTER (WHERE WasClicked AND AdRevenue > 0) AS conversions,
           coalesce(sum(AdRevenue) FILTER (WHERE WasClicked AND AdRevenue > 0), 0) AS direct_revenue
    FROM ad_events GROUP BY CampaignID
)
SELECT CampaignID, conversions, direct_revenue, coalesce(attributed, 0) AS attributed_revenue
FROM d LEFT JOIN a USING (CampaignID)
