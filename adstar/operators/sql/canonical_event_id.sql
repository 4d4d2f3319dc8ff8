ids AS (
    SELECT DISTINCT EventID AS raw_id,
           lower(replace(regexp_replace(CASE WHEN starts_with(EventID, 'urn:uuid:') THEN substr(EventID, 10) ELSE EventID END,
                                        '^\{(.*)\}$', '\1'), '-', '')) AS h
    FROM raw_ad_events WHERE EventID IS NOT NULL
)
SELECT raw_id, CASE WHEN regexp_full_match(h, '[0-9a-f]{32}') THEN h END AS canonical FROM ids
