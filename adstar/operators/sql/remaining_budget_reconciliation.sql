s AS (SELECT CampaignID, sum(AdCost) AS spent FROM ad_events GROUP BY CampaignID)
SELECT c.CampaignID, c.Budget, c.RemainingBudget, CAST(coalesce(s.spent, 0) AS DECIMAL(28,6)) AS recorded_spend,
       CAST(c.Budget - coalesce(s.spent, 0) AS DECIMAL(29,6)) AS implied_remaining,
       CAST(c.RemainingBudget - (c.Budget - coalesce(s.spent, 0)) AS DECIMAL(30,6)) AS difference
FROM campaigns AS c LEFT JOIN s USING (CampaignID)
