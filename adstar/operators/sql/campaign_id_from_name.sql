names AS (
    SELECT DISTINCT CampaignName,
           CASE WHEN starts_with(CampaignName, 'Campaign_') THEN substr(CampaignName, 10) ELSE CampaignName END AS r
    FROM raw_ad_events WHERE CampaignName IS NOT NULL
)
SELECT CampaignName, CASE WHEN regexp_full_match(r, '[0-9]{1,18}') THEN CAST(r AS BIGINT) END AS CampaignID FROM names
