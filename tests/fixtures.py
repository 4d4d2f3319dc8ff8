"""A small hand-made ad dataset with known report results.

The rows are made up for the tests.  They cover the edge cases of the
reports: an event one second before the window, one exactly on the window
start, one after the anchor, a lower-case ``true`` that is not a click, a
campaign without clicks, advertiser names differing only in case, a leading
space kept in a target location, and a braced event id.
"""

CAMPAIGNS_CSV = """CampaignID,AdvertiserName,CampaignName,CampaignStartDate,CampaignEndDate,TargetingCriteria,AdSlotSize,Budget,RemainingBudget
1,Acme,Campaign_1,2024-10-01,2024-12-31,"Age 18-30,Gaming,India",300x250,10.00,1.00
2,ACME,Campaign_2,2024-10-01,2024-12-31,"Age 25-45,Sports,India",728x90,10.00,2.00
3,Globex,Campaign_3,2024-11-01,2024-12-31,"Age 30-60,Travel,India",300x250,5.00,0.00
4,Initech,Campaign_4,2024-11-01,2024-12-31,"Age 20-40, Health, USA",160x600,100.00,97.00
5,Umbra,Campaign_5,2024-12-01,2024-12-31,"Age 40-65,Finance,UK",728x90,50.00,50.00
"""

USERS_CSV = """UserID,Age,Gender,Location,Interests,SignupDate
1,24,Male,India,"Gaming,Sports",2023-01-05
2,35,Female,USA,Travel,2022-07-19
3,41,Non-Binary,USA,"Health, Finance",2021-03-02
4,29,Female,UK,,2024-02-11
"""

EVENTS_CSV = """EventID,CampaignName,Ignored,UserID,Device,Timestamp,BidAmount,AdCost,WasClicked,ClickTimestamp,AdRevenue
00000000-0000-4000-8000-000000000001,Campaign_1,a|b,1,Mobile,2024-11-30T23:47:11,60,50,True,2024-11-30T23:47:30,99
00000000-0000-4000-8000-000000000002,Campaign_1,a|b,1,Mobile,2024-11-30T23:47:12,4,3,True,2024-11-30T23:47:40,6
00000000-0000-4000-8000-000000000003,Campaign_1,a,2,Mobile,2024-12-05T08:00:00,4,3,False,,0
00000000-0000-4000-8000-000000000004,Campaign_1,a,2,Desktop,2024-12-06 09:00:00,4,3,true,,0
00000000-0000-4000-8000-000000000005,Campaign_2,a,1,Desktop,2024-12-10T10:00:00,5,4,True,2024-12-10T10:00:09,5
00000000-0000-4000-8000-000000000006,Campaign_2,a,3,Mobile,2024-12-11T11:00:00,5,4,True,2024-12-11T11:00:05,2.5
00000000-0000-4000-8000-000000000007,3,a,3,TV|Box,2024-12-12T12:00:00,5,4.5,False,,0.5
00000000-0000-4000-8000-000000000008,Campaign_4,a,2,Mobile,2025-01-15T13:00:00,2,1,True,2025-01-15T13:00:02,4
{00000000-0000-4000-8000-00000000000A},Campaign_4,a,4,Desktop,2024-12-20T14:00:00,3,2,False,,0
"""


def write_fixture(folder, campaigns=CAMPAIGNS_CSV, users=USERS_CSV, events=EVENTS_CSV):
    """Write the three CSV exports into ``folder`` and return their paths."""
    paths = {}
    for name, text in (("campaigns", campaigns), ("users", users), ("ad_events", events)):
        sub = folder / name
        sub.mkdir(parents=True, exist_ok=True)
        path = sub / f"{name}.csv"
        path.write_text(text)
        paths[name] = str(path)
    return paths
