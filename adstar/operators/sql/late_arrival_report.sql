SELECT CAST(TRY_CAST(regexp_extract(source_file, 'ad_events/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) - CAST(Timestamp AS DATE) AS INTEGER) AS lag_days,
       count(*) AS events
FROM ad_events_won GROUP BY 1
