-- Reference SQL (DuckDB dialect): the star schema normalised from the raw
-- landing tables raw_campaigns, raw_users and raw_ad_events.  These are CTE
-- bodies; a report's reference SQL is "WITH " + this text + ", " + its own
-- CTEs and final SELECT.  Written as plain window-function SQL, independent
-- of the Spark jobs, to check them.
c_raw AS (
    SELECT source_file, line_no,
           CASE WHEN regexp_full_match(CampaignID, '[0-9]+') THEN TRY_CAST(CampaignID AS BIGINT) END AS CampaignID,
           coalesce(AdvertiserName, '') AS AdvertiserName,
           coalesce(CampaignName, '') AS CampaignName,
           CASE WHEN regexp_full_match(CampaignStartDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(CampaignStartDate AS DATE) END AS CampaignStartDate,
           CASE WHEN regexp_full_match(CampaignEndDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(CampaignEndDate AS DATE) END AS CampaignEndDate,
           coalesce(AdSlotSize, '') AS AdSlotSize,
           CASE WHEN regexp_full_match(Budget, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Budget AS DECIMAL(18,6)) END AS Budget,
           CASE WHEN regexp_full_match(RemainingBudget, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(RemainingBudget AS DECIMAL(18,6)) END AS RemainingBudget,
           string_split(coalesce(TargetingCriteria, ''), ',') AS tparts
    FROM raw_campaigns
),
c_typed AS (
    SELECT *,
           len(tparts) = 3 AND regexp_matches(tparts[1], '^Age [0-9]+-[0-9]+') AS shape_ok,
           TRY_CAST(regexp_extract(tparts[1], '^Age ([0-9]+)-([0-9]+)', 1) AS INTEGER) AS age_min,
           TRY_CAST(regexp_extract(tparts[1], '^Age ([0-9]+)-([0-9]+)', 2) AS INTEGER) AS age_max
    FROM c_raw
),
c_ok AS (
    SELECT source_file, line_no, CampaignID, AdvertiserName, CampaignName,
           CampaignStartDate, CampaignEndDate, AdSlotSize, Budget, RemainingBudget,
           age_min AS TargetAgeMin, age_max AS TargetAgeMax,
           tparts[2] AS TargetInterest, tparts[3] AS TargetLocation
    FROM c_typed
    WHERE CampaignID IS NOT NULL AND length(AdvertiserName) <= 50
      AND length(CampaignName) <= 30 AND length(AdSlotSize) <= 11
      AND CampaignStartDate IS NOT NULL AND CampaignEndDate IS NOT NULL
      AND Budget IS NOT NULL AND RemainingBudget IS NOT NULL
      AND shape_ok AND age_min IS NOT NULL AND age_max IS NOT NULL
      AND length(tparts[2]) <= 15 AND length(tparts[3]) <= 50
),
campaigns AS (
    SELECT CampaignID, AdvertiserName, CampaignName, CampaignStartDate, CampaignEndDate,
           AdSlotSize, Budget, RemainingBudget, TargetAgeMin, TargetAgeMax,
           TargetInterest, TargetLocation
    FROM (SELECT *, row_number() OVER (PARTITION BY CampaignID
                                        ORDER BY source_file DESC, line_no DESC) AS rn
          FROM c_ok) AS ranked
    WHERE rn = 1
),
u_raw AS (
    SELECT source_file, line_no,
           CASE WHEN regexp_full_match(UserID, '[0-9]+') THEN TRY_CAST(UserID AS BIGINT) END AS UserID,
           CASE WHEN regexp_full_match(Age, '[+-]?[0-9]+') THEN TRY_CAST(Age AS INTEGER) END AS Age,
           CASE WHEN Gender IN ('Non-Binary', 'Non_Binary') THEN 'Non_Binary'
                WHEN Gender IN ('Male', 'Female') THEN Gender END AS Gender,
           coalesce(Location, '') AS Location,
           coalesce(Interests, '') AS Interests
    FROM raw_users
),
u_win AS (
    SELECT UserID, Age, Gender, Location, Interests
    FROM (SELECT *, row_number() OVER (PARTITION BY UserID
                                        ORDER BY source_file DESC, line_no DESC) AS rn
          FROM u_raw
          WHERE UserID IS NOT NULL AND Age IS NOT NULL AND Gender IS NOT NULL
            AND length(Location) <= 30) AS ranked
    WHERE rn = 1
),
users AS (
    SELECT UserID, Age, Gender, Location FROM u_win
),
ui_parts AS (
    SELECT UserID, unnest(string_split(Interests, ',')) AS Interest,
           unnest(generate_series(1, len(string_split(Interests, ',')))) AS pos
    FROM u_win
),
users_interests AS (
    SELECT UserID, Interest
    FROM (SELECT *, row_number() OVER (PARTITION BY UserID, strip_accents(lower(Interest))
                                        ORDER BY pos) AS rn
          FROM ui_parts WHERE length(Interest) <= 20) AS ranked
    WHERE rn = 1
),
e_text AS (
    SELECT source_file, line_no,
           lower(replace(regexp_replace(
               CASE WHEN starts_with(coalesce(EventID, ''), 'urn:uuid:')
                    THEN substr(EventID, 10) ELSE coalesce(EventID, '') END,
               '^\{(.*)\}$', '\1'), '-', '')) AS hex_id,
           UserID AS user_text,
           CASE WHEN starts_with(coalesce(CampaignName, ''), 'Campaign_')
                THEN substr(CampaignName, 10) ELSE coalesce(CampaignName, '') END AS campaign_text,
           coalesce(Timestamp, '') AS ts_text,
           coalesce(ClickTimestamp, '') AS click_text,
           replace(coalesce(Device, ''), '|', ';') AS Device,
           BidAmount, AdCost, AdRevenue,
           WasClicked IS NOT DISTINCT FROM 'True' AS WasClicked
    FROM raw_ad_events
),
e_typed AS (
    SELECT source_file, line_no,
           CASE WHEN regexp_full_match(hex_id, '[0-9a-f]{32}') THEN hex_id END AS EventID,
           CASE WHEN regexp_full_match(user_text, '[0-9]+') THEN TRY_CAST(user_text AS BIGINT) END AS UserID,
           CASE WHEN regexp_full_match(campaign_text, '[0-9]+') THEN TRY_CAST(campaign_text AS BIGINT) END AS CampaignID,
           CASE WHEN regexp_full_match(ts_text, '([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?')
                THEN TRY_CAST(regexp_extract(ts_text, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 1) || ' '
                              || regexp_extract(ts_text, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 2) AS TIMESTAMP)
                     + CASE WHEN substr(regexp_extract(ts_text, '^[^.]*\.([0-9])', 1), 1, 1) >= '5'
                            THEN INTERVAL 1 SECOND ELSE INTERVAL 0 SECOND END END AS Timestamp,
           Device,
           CASE WHEN regexp_full_match(BidAmount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(BidAmount AS DECIMAL(18,6)) END AS BidAmount,
           CASE WHEN regexp_full_match(AdCost, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(AdCost AS DECIMAL(18,6)) END AS AdCost,
           WasClicked,
           click_text <> '' AS has_click_time,
           CASE WHEN regexp_full_match(click_text, '([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?')
                THEN TRY_CAST(regexp_extract(click_text, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 1) || ' '
                              || regexp_extract(click_text, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 2) AS TIMESTAMP)
                     + CASE WHEN substr(regexp_extract(click_text, '^[^.]*\.([0-9])', 1), 1, 1) >= '5'
                            THEN INTERVAL 1 SECOND ELSE INTERVAL 0 SECOND END END AS ClickTimestamp,
           CASE WHEN regexp_full_match(AdRevenue, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(AdRevenue AS DECIMAL(18,6)) END AS AdRevenue
    FROM e_text
),
e_fields_ok AS (
    SELECT e.*
    FROM e_typed AS e
    WHERE e.EventID IS NOT NULL AND e.UserID IS NOT NULL AND e.CampaignID IS NOT NULL
      AND e.Timestamp IS NOT NULL AND length(e.Device) <= 10
      AND e.BidAmount IS NOT NULL AND e.AdCost IS NOT NULL AND e.AdRevenue IS NOT NULL
      AND (NOT e.has_click_time OR e.ClickTimestamp IS NOT NULL)
),
e_ok AS (
    SELECT * FROM e_fields_ok
    WHERE UserID IN (SELECT UserID FROM users)
      AND CampaignID IN (SELECT CampaignID FROM campaigns)
),
ad_events_src AS (
    SELECT * EXCLUDE (rn, has_click_time)
    FROM (SELECT *, row_number() OVER (PARTITION BY EventID ORDER BY source_file, line_no) AS rn
          FROM e_ok) AS ranked
    WHERE rn = 1
),
ad_events_won AS (
    SELECT * FROM ad_events_src
),
ad_events AS (
    SELECT EventID, UserID, CampaignID, CAST(Timestamp AS TIMESTAMP) AS Timestamp, Device,
           BidAmount, AdCost, WasClicked, CAST(ClickTimestamp AS TIMESTAMP) AS ClickTimestamp, AdRevenue
    FROM ad_events_src
),
w AS (
    SELECT * FROM ad_events
    WHERE Timestamp >= TIMESTAMP '2024-12-30 23:47:12' - INTERVAL 1 MONTH
)
