SELECT EventID, CampaignID, UserID, Timestamp, Device, AdCost, WasClicked, AdRevenue, AdvertiserName, TargetLocation,
       TargetInterest, Budget, CampaignStartDate, CampaignEndDate
FROM w JOIN campaigns USING (CampaignID)
