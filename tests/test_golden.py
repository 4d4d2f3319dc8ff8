"""Reports on a small hand-checked dataset read from CSV exports."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adstar.operators import normalize as N
from adstar.operators import reports as R
from adstar.schemas import RAW_CAMPAIGN_COLUMNS, RAW_USER_COLUMNS
from adstar.sources.csv import read_event_text_files, read_quoted_csv
from tests.fixtures import write_fixture


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    paths = write_fixture(tmp_path_factory.mktemp("golden"))
    campaigns = N.normalize_campaigns(read_quoted_csv(spark, paths["campaigns"], RAW_CAMPAIGN_COLUMNS))
    users = N.normalize_users(read_quoted_csv(spark, paths["users"], RAW_USER_COLUMNS))
    interests = N.normalize_user_interests(users)
    events = N.normalize_event_lines(read_event_text_files(spark, paths["ad_events"]), users, campaigns)
    return N.StarSchema(campaigns, users, interests, events)


@pytest.fixture(scope="module")
def window(star):
    return R.latest_events(star.events.table)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_table_counts(star, window):
    assert star.campaigns.table.count() == 5
    assert star.users.table.count() == 4
    assert star.interests.table.count() == 6
    assert star.events.table.count() == 9
    assert window.count() == 8


def test_untrimmed_interests_and_empty_interest(star):
    got = set(rows(star.interests.table))
    assert (3, " Finance") in got and (4, "") in got


def test_event_fields(star):
    e7 = star.events.table.where(F.col("EventID") == "00000000000040008000000000000007").first()
    assert e7["CampaignID"] == 3 and e7["Device"] == "TV;Box"
    assert star.events.table.where(F.col("EventID") == "0000000000004000800000000000000a").count() == 1


def test_campaign_performance(window):
    assert rows(R.campaign_performance(window)) == [(2, 100.0), (4, 50.0), (1, 33.3333)]


def test_cost_efficiency(window, star):
    got = rows(R.cost_efficiency(window, star.campaigns.table))
    assert got == [(" USA", 3.0, 1500.0), ("India", 6.5, 3500.0)]


def test_advertiser_spending(window, star):
    got = rows(R.advertiser_spending(window, star.campaigns.table))
    assert got == [("ACME", Decimal("17.000000")), ("Globex", Decimal("4.500000")),
                   ("Initech", Decimal("3.000000"))]


def test_regional_analysis(window, star):
    got = rows(R.regional_analysis(window, star.users.table))
    assert got == [("India", Decimal("11.000000")), ("USA", Decimal("7.000000")),
                   ("UK", Decimal("0E-6"))]


def test_user_engagement(window):
    assert rows(R.user_engagement(window)) == [(1, 2), (2, 1), (3, 1)]


def test_budget_consumption(window, star):
    got = sorted(rows(R.budget_consumption(window, star.campaigns.table)))
    assert got == [(1, Decimal("9.000000"), Decimal("10.000000")),
                   (3, Decimal("4.500000"), Decimal("5.000000"))]


def test_device_performance(window):
    assert sorted(rows(R.device_performance(window))) == [("Desktop", 33.3333), ("Mobile", 75.0)]


def test_line_numbers_follow_the_files(spark, tmp_path):
    paths = write_fixture(tmp_path)
    lines = read_event_text_files(spark, paths["ad_events"]).orderBy("line_no").collect()
    assert [r["line_no"] for r in lines] == list(range(10))
    assert lines[0]["line"].startswith("EventID,")
    users = read_quoted_csv(spark, paths["users"], RAW_USER_COLUMNS).orderBy("line_no").collect()
    assert [(r["UserID"], r["line_no"]) for r in users] == [("1", 1), ("2", 2), ("3", 3), ("4", 4)]
