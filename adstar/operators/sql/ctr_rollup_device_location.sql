j AS (
    SELECT w.*, u.Location,
           min(w.Device) OVER (PARTITION BY strip_accents(lower(w.Device))) AS dl,
           min(u.Location) OVER (PARTITION BY strip_accents(lower(u.Location))) AS ll
    FROM w JOIN users AS u USING (UserID)
)
SELECT dl AS Device, ll AS Location, count(*) AS impressions, count(*) FILTER (WHERE WasClicked) AS clicks,
       CAST(count(*) FILTER (WHERE WasClicked) AS DOUBLE) / count(*) * 100 AS ctr
FROM j GROUP BY ROLLUP (dl, ll)
