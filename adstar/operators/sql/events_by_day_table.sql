SELECT CAST(Timestamp AS DATE) AS event_date, count(*) AS events FROM ad_events GROUP BY 1
