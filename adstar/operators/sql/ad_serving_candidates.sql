f AS (
    SELECT u.UserID, c.CampaignID,
           row_number() OVER (PARTITION BY u.UserID ORDER BY c.RemainingBudget DESC, c.CampaignID) AS rk
    FROM users AS u JOIN campaigns AS c
      ON u.Age BETWEEN c.TargetAgeMin AND c.TargetAgeMax
     AND strip_accents(lower(u.Location)) = strip_accents(lower(c.TargetLocation))
    WHERE c.RemainingBudget > 0 AND DATE '2024-12-30' BETWEEN c.CampaignStartDate AND c.CampaignEndDate
      AND EXISTS (SELECT 1 FROM users_interests AS i
                  WHERE i.UserID = u.UserID AND strip_accents(lower(i.Interest)) = strip_accents(lower(c.TargetInterest)))
)
SELECT u.UserID, count(f.CampaignID) AS fitting,
       coalesce(list(f.CampaignID ORDER BY f.rk) FILTER (WHERE f.rk <= 3), []) AS campaigns
FROM users AS u LEFT JOIN f USING (UserID) GROUP BY u.UserID
