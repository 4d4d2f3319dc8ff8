f AS (
    SELECT source_file, line_no, EventID,
           UserID IN (SELECT UserID FROM users) AS u_ok,
           CampaignID IN (SELECT CampaignID FROM campaigns) AS c_ok
    FROM e_fields_ok
)
SELECT DISTINCT source_file, line_no, EventID,
       CASE WHEN NOT u_ok AND NOT c_ok THEN 'both' WHEN NOT u_ok THEN 'user' ELSE 'campaign' END AS missing
FROM f WHERE NOT (u_ok AND c_ok)
