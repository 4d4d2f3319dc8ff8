o AS (
    SELECT UserID, Timestamp, WasClicked,
           CASE WHEN lag(Timestamp) OVER (PARTITION BY UserID ORDER BY Timestamp) IS NULL
                  OR Timestamp - lag(Timestamp) OVER (PARTITION BY UserID ORDER BY Timestamp) > INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS new_s
    FROM ad_events
),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY UserID ORDER BY Timestamp ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT UserID, min(Timestamp) AS session_start, max(Timestamp) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE WasClicked) AS clicks
FROM s GROUP BY UserID, sid
