"""The report suite and ad-hoc SQL over the star schema.

The suite materialises the reporting window once as a table, runs the seven
reports over that table, writes each result as CSV with a header, and drops
the window table at the end.  Reading the saved window lets every report
start from the same files instead of re-running normalisation seven times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adstar.operators import reports as R
from adstar.sources.warehouse import job_folder, write_counted

WINDOW_TABLE = "ad_events_latest"


def save_window(spark: SparkSession, events: DataFrame, table: str = WINDOW_TABLE,
                anchor: str = R.DEFAULT_ANCHOR, months: int = R.DEFAULT_MONTHS) -> DataFrame:
    """Save the reporting window as a table and return what was stored.

    Every run writes a fresh folder and points the table to it, so a table that
    another session left behind is never in the way.  The folder is read back by
    its path: a temporary view may hide the table's name.
    """
    path = job_folder(spark, "window")
    (R.latest_events(events, anchor, months).write.mode("overwrite").option("path", path)
     .saveAsTable(f"{spark.catalog.currentDatabase()}.{table}"))
    return spark.read.parquet(path)


def drop_window(spark: SparkSession, table: str = WINDOW_TABLE) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {spark.catalog.currentDatabase()}.{table}")


def run_report_suite(spark: SparkSession, events: DataFrame, campaigns: DataFrame,
                     users: DataFrame, out_dir: str, window_table: str = WINDOW_TABLE
                     ) -> list[tuple[str, int, int]]:
    """Build the window once, write the seven reports under ``out_dir`` and
    drop the window.  Returns (report, seq, rows_written) in suite order."""
    window = save_window(spark, events, window_table)
    try:
        results = R.window_reports(window, campaigns, users)
        out = []
        for seq, name in enumerate(R.REPORT_ORDER, start=1):
            rows = write_counted(results[name], f"{out_dir}/{name}",
                                 fmt="csv", header="true")
            out.append((name, seq, rows))
        return out
    finally:
        drop_window(spark, window_table)


def suite_summary(spark: SparkSession, rows: list[tuple[str, int, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "report string, seq int, rows_written bigint")


def register_views(tables: dict[str, DataFrame], window: DataFrame | None = None) -> None:
    """Expose the star schema (and optionally the window) to SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    if window is not None:
        window.createOrReplaceTempView(WINDOW_TABLE)


# Example analyst query: click-through rate by device and event day in the
# window, computed in SQL over the registered views.
DEFAULT_ADHOC_SQL = """
SELECT Device, to_date(Timestamp) AS day, count(*) AS impressions,
       count_if(WasClicked) AS clicks,
       try_divide(count_if(WasClicked) * 100.0, count(*)) AS ctr
FROM ad_events_latest
GROUP BY Device, to_date(Timestamp)
"""


def adhoc_sql(spark: SparkSession, tables: dict[str, DataFrame], window: DataFrame,
              sql: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """Run analyst SQL (Spark dialect) over Campaigns, Users, UsersInterests,
    AdEvents and ad_events_latest."""
    register_views(tables, window)
    return spark.sql(sql)
