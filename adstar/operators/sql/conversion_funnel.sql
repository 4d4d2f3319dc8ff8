SELECT CampaignID, count(*) AS impressions, count(*) FILTER (WHERE WasClicked) AS clicks,
       count(*) FILTER (WHERE WasClicked AND AdRevenue > 0) AS paid_clicks,
       count(*) FILTER (WHERE AdRevenue > 0) AS revenue_events,
       CAST(count(*) FILTER (WHERE WasClicked) AS DOUBLE) / count(*) AS click_rate,
       CASE WHEN count(*) FILTER (WHERE WasClicked) > 0
            THEN CAST(count(*) FILTER (WHERE WasClicked AND AdRevenue > 0) AS DOUBLE) / count(*) FILTER (WHERE WasClicked) END AS pay_rate
FROM ad_events GROUP BY CampaignID
