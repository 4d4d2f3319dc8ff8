"""Ad analytics on Spark.

Turns raw campaign, user and impression exports into a typed star schema
(Campaigns, Users, UsersInterests, AdEvents), checks keys and constraints as
distributed jobs, and reports on a recent window of impressions.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
