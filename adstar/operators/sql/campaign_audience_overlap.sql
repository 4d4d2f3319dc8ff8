s AS (
    SELECT DISTINCT e.CampaignID, e.UserID, strip_accents(lower(c.AdvertiserName)) AS advertiser
    FROM ad_events AS e JOIN campaigns AS c USING (CampaignID)
),
r AS (SELECT CampaignID, count(*) AS reach FROM s GROUP BY CampaignID),
p AS (
    SELECT a.CampaignID AS CampaignA, b.CampaignID AS CampaignB, count(*) AS common_users
    FROM s AS a JOIN s AS b ON a.UserID = b.UserID AND a.advertiser = b.advertiser AND a.CampaignID < b.CampaignID
    GROUP BY ALL
)
SELECT CampaignA, CampaignB, ra.reach AS reach_a, rb.reach AS reach_b, common_users,
       common_users / least(ra.reach, rb.reach) AS overlap
FROM p JOIN r AS ra ON ra.CampaignID = CampaignA JOIN r AS rb ON rb.CampaignID = CampaignB
WHERE common_users / least(ra.reach, rb.reach) >= 0.5
