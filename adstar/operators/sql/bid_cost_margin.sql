SELECT CampaignID, CAST(avg(BidAmount) AS DOUBLE) AS avg_bid, CAST(avg(AdCost) AS DOUBLE) AS avg_cost,
       CASE WHEN sum(BidAmount) <> 0 THEN CAST(sum(BidAmount) - sum(AdCost) AS DOUBLE) / CAST(sum(BidAmount) AS DOUBLE) END AS margin_share,
       count(*) FILTER (WHERE AdCost > BidAmount) AS over_bid
FROM ad_events GROUP BY CampaignID
