"""Every job with reference SQL returns the same rows as DuckDB running that
SQL over the same Parquet tables (the smallest scale and the odd dataset)."""

import os

import pytest

from adstar import jobs
from adstar.operators.reference_sql import available, reference_sql
from tests.compare import assert_same_rows

# Jobs that write tables are covered in test_plans.
WRITING = {"load_dataset", "cascade_delete", "events_by_day_table", "upsert_campaigns",
           "incremental_event_load"}
NAMES = [n for n in available() if n not in WRITING]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, dataset, name):
    data_dir = os.path.join(data_root, dataset)
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, reference_sql(name))
