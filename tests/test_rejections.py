"""Each kind of bad raw row is rejected or reported (one change at a time).

The rows are made up for the tests."""

import pytest

from adstar.operators import normalize as N
from adstar.schemas import RAW_CAMPAIGN_COLUMNS, RAW_USER_COLUMNS
from adstar.sources.csv import read_event_text_files, read_quoted_csv
from tests.fixtures import CAMPAIGNS_CSV, EVENTS_CSV, USERS_CSV, write_fixture

GOOD_EVENT = ("00000000-0000-4000-8000-0000000000ff,Campaign_1,a,1,Mobile,"
              "2024-12-05T08:00:00,4,3,False,,0")


def load(spark, tmp_path, campaigns=CAMPAIGNS_CSV, users=USERS_CSV, events=EVENTS_CSV):
    paths = write_fixture(tmp_path, campaigns, users, events)
    raw_c = read_quoted_csv(spark, paths["campaigns"], RAW_CAMPAIGN_COLUMNS)
    raw_u = read_quoted_csv(spark, paths["users"], RAW_USER_COLUMNS)
    c, u = N.normalize_campaigns(raw_c), N.normalize_users(raw_u)
    e = N.normalize_event_lines(read_event_text_files(spark, paths["ad_events"]), u, c)
    return raw_c, raw_u, c, u, e


@pytest.mark.parametrize("row", [
    GOOD_EVENT.replace("00000000-0000-4000-8000-0000000000ff", "xyz"),
    GOOD_EVENT.replace("2024-12-05T08:00:00", ""),
    GOOD_EVENT.replace(",3,False", ",abc,False"),
    "00000000-0000-4000-8000-0000000000ff,Campaign_1,a,1,Mobile",
    GOOD_EVENT.replace(",1,Mobile", ",99,Mobile"),
    GOOD_EVENT.replace("Campaign_1", "Campaign_99"),
    GOOD_EVENT.replace("Campaign_1", "campaign_1"),
])
def test_bad_event_is_rejected(spark, tmp_path, row):
    *_, e = load(spark, tmp_path, events=EVENTS_CSV + row + "\n")
    assert e.table.where("EventID = '000000000000400080000000000000ff'").count() == 0
    assert e.rejected.where("line_no = 10").count() == 1
    assert e.table.count() == 9


def test_good_extra_event_is_kept(spark, tmp_path):
    *_, e = load(spark, tmp_path, events=EVENTS_CSV + GOOD_EVENT + "\n")
    assert e.table.count() == 10


def test_repeated_event_id_keeps_first_line(spark, tmp_path):
    second = GOOD_EVENT.replace(",4,3,", ",4,1,")
    *_, e = load(spark, tmp_path, events=EVENTS_CSV + GOOD_EVENT + "\n" + second + "\n")
    row = e.table.where("EventID = '000000000000400080000000000000ff'").collect()
    assert len(row) == 1 and float(row[0]["AdCost"]) == 3.0


def test_repeated_interest_is_one_row(spark, tmp_path):
    users = USERS_CSV + '5,30,Male,UK,"Gaming,gaming,Gáming, Gaming",2024-01-01\n'
    _, _, _, u, _ = load(spark, tmp_path, users=users)
    got = sorted(r["Interest"] for r in N.normalize_user_interests(u).table.where("UserID = 5").collect())
    assert got == [" Gaming", "Gaming"]
