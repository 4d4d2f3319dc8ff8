SELECT EventID, UserID, CampaignID, Timestamp, Device, WasClicked, AdRevenue, Age, Gender, Location
FROM w JOIN users USING (UserID)
