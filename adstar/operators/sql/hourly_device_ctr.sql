l AS (SELECT Device, min(Device) OVER (PARTITION BY strip_accents(lower(Device))) AS label FROM (SELECT DISTINCT Device FROM ad_events))
SELECT date_trunc('hour', Timestamp) AS hour_start, l.label AS Device, count(*) AS impressions,
       count(*) FILTER (WHERE WasClicked) AS clicks, CAST(count(*) FILTER (WHERE WasClicked) AS DOUBLE) / count(*) * 100 AS ctr
FROM ad_events JOIN l USING (Device) GROUP BY 1, 2
