"""Schemas of the star schema and its raw landing tables.

``AdEvents`` is the fact table (one row per impression; a click is a flag on
it).  ``Users`` and ``Campaigns`` are its dimensions and ``UsersInterests``
lists each user's declared interests.  The schema is fixed, never inferred.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 6)

USERS = T.StructType([
    T.StructField("UserID", T.LongType(), False),
    T.StructField("Age", T.IntegerType(), False),
    T.StructField("Gender", T.StringType(), False),
    T.StructField("Location", T.StringType(), False),
])

USERS_INTERESTS = T.StructType([
    T.StructField("UserID", T.LongType(), False),
    T.StructField("Interest", T.StringType(), False),
])

CAMPAIGNS = T.StructType([
    T.StructField("CampaignID", T.LongType(), False),
    T.StructField("AdvertiserName", T.StringType(), False),
    T.StructField("CampaignName", T.StringType(), False),
    T.StructField("CampaignStartDate", T.DateType(), False),
    T.StructField("CampaignEndDate", T.DateType(), False),
    T.StructField("AdSlotSize", T.StringType(), False),
    T.StructField("Budget", MONEY, False),
    T.StructField("RemainingBudget", MONEY, False),
    T.StructField("TargetAgeMin", T.IntegerType(), False),
    T.StructField("TargetAgeMax", T.IntegerType(), False),
    T.StructField("TargetInterest", T.StringType(), False),
    T.StructField("TargetLocation", T.StringType(), False),
])

AD_EVENTS = T.StructType([
    T.StructField("EventID", T.StringType(), False),
    T.StructField("UserID", T.LongType(), False),
    T.StructField("CampaignID", T.LongType(), False),
    T.StructField("Timestamp", T.TimestampNTZType(), False),
    T.StructField("Device", T.StringType(), False),
    T.StructField("BidAmount", MONEY, False),
    T.StructField("AdCost", MONEY, False),
    T.StructField("WasClicked", T.BooleanType(), False),
    T.StructField("ClickTimestamp", T.TimestampNTZType(), True),
    T.StructField("AdRevenue", MONEY, False),
])

TABLES = {
    "Campaigns": CAMPAIGNS,
    "Users": USERS,
    "UsersInterests": USERS_INTERESTS,
    "AdEvents": AD_EVENTS,
}

# Primary keys of the four tables.
PRIMARY_KEYS = {
    "Campaigns": ["CampaignID"],
    "Users": ["UserID"],
    "UsersInterests": ["UserID", "Interest"],
    "AdEvents": ["EventID"],
}

# Length limits in Unicode code points, as declared for the stored columns.
LENGTH_LIMITS = {
    "AdvertiserName": 50,
    "CampaignName": 30,
    "AdSlotSize": 11,
    "TargetInterest": 15,
    "TargetLocation": 50,
    "Location": 30,
    "Interest": 20,
    "Device": 10,
}

# Accepted gender spellings; the last two are one value, stored as Non_Binary.
GENDERS = ["Male", "Female", "Non-Binary", "Non_Binary"]

# Data columns of the raw landing tables (all text).
RAW_CAMPAIGN_COLUMNS = ["CampaignID", "AdvertiserName", "CampaignName",
                        "CampaignStartDate", "CampaignEndDate",
                        "TargetingCriteria", "AdSlotSize", "Budget",
                        "RemainingBudget"]
RAW_USER_COLUMNS = ["UserID", "Age", "Gender", "Location", "Interests",
                    "SignupDate"]
RAW_EVENT_COLUMNS = ["EventID", "UserID", "CampaignName", "Device",
                     "Timestamp", "BidAmount", "AdCost", "WasClicked",
                     "ClickTimestamp", "AdRevenue"]
