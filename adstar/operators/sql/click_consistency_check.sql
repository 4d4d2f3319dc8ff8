SELECT 'click_without_time' AS issue, count(*) FILTER (WHERE WasClicked AND ClickTimestamp IS NULL) AS events FROM ad_events
UNION ALL SELECT 'time_without_click', count(*) FILTER (WHERE NOT WasClicked AND ClickTimestamp IS NOT NULL) FROM ad_events
UNION ALL SELECT 'click_before_impression', count(*) FILTER (WHERE ClickTimestamp < Timestamp) FROM ad_events
