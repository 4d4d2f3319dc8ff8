vals AS (SELECT DISTINCT Timestamp AS raw_value FROM raw_ad_events WHERE Timestamp IS NOT NULL)
SELECT raw_value,
       CAST(CASE WHEN regexp_full_match(raw_value, '([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?')
            THEN TRY_CAST(regexp_extract(raw_value, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 1) || ' '
                          || regexp_extract(raw_value, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 2) AS TIMESTAMP)
                 + CASE WHEN substr(regexp_extract(raw_value, '^[^.]*\.([0-9])', 1), 1, 1) >= '5'
                        THEN INTERVAL 1 SECOND ELSE INTERVAL 0 SECOND END END AS TIMESTAMP) AS parsed
FROM vals
