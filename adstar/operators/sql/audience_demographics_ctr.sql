SELECT CAST(floor(Age / 10) * 10 AS INTEGER) AS age_band, Gender, count(*) AS impressions,
       count(*) FILTER (WHERE WasClicked) AS clicks,
       CAST(count(*) FILTER (WHERE WasClicked) AS DOUBLE) / count(*) * 100 AS ctr,
       CAST(sum(AdRevenue) AS DECIMAL(28,6)) AS revenue
FROM w JOIN users USING (UserID)
GROUP BY 1, 2
