m AS (
    SELECT e.EventID, e.CampaignID,
           u.Age BETWEEN c.TargetAgeMin AND c.TargetAgeMax AS age_m,
           strip_accents(lower(u.Location)) = strip_accents(lower(c.TargetLocation)) AS loc_m,
           EXISTS (SELECT 1 FROM users_interests AS i
                   WHERE i.UserID = e.UserID AND strip_accents(lower(i.Interest)) = strip_accents(lower(c.TargetInterest))) AS int_m
    FROM ad_events AS e JOIN users AS u USING (UserID) JOIN campaigns AS c USING (CampaignID)
)
SELECT CampaignID, count(*) AS impressions, count(*) FILTER (WHERE age_m) AS age_matches,
       count(*) FILTER (WHERE loc_m) AS location_matches, count(*) FILTER (WHERE int_m) AS interest_matches,
       count(*) FILTER (WHERE age_m AND loc_m AND int_m) AS full_matches
FROM m GROUP BY CampaignID
