k AS (
    SELECT Device, CAST(epoch(ClickTimestamp) - epoch(Timestamp) AS BIGINT) AS s
    FROM ad_events WHERE WasClicked AND ClickTimestamp >= Timestamp
),
l AS (SELECT *, min(Device) OVER (PARTITION BY strip_accents(lower(Device))) AS label FROM k),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY s) AS pos, count(*) OVER (PARTITION BY label) AS n FROM l)
SELECT label AS Device, count(*) AS clicks, min(s) AS min_s, min(s) FILTER (WHERE pos = CAST(ceil(n / 2) AS BIGINT)) AS median_s,
       max(s) AS max_s, avg(s) AS mean_s
FROM r GROUP BY label
