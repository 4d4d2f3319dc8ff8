SELECT min(i.Interest) AS Interest, count(*) AS impressions, count(*) FILTER (WHERE w.WasClicked) AS clicks,
       CAST(count(*) FILTER (WHERE w.WasClicked) AS DOUBLE) / count(*) * 100 AS ctr
FROM w JOIN users_interests AS i USING (UserID)
GROUP BY strip_accents(lower(i.Interest))
