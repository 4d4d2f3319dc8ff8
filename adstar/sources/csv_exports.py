"""Whole CSV files of campaigns and users, one file per row.

``csv_exports`` holds ``file_name`` and ``content``.  Files are cut into records
and fields by Spark's own functions, so the work spreads over the files, and
after that over the records.  The repetitions in the patterns are possessive:
they never step back, and a field may be of any length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A field that starts with a quote runs to its closing quote or the end of the file.
QUOTED = r'(?:"((?:[^"]++|"")*+)(?:"|\z))?+'
RECORD = rf"(?:{QUOTED}[^,\n]*+,)*+{QUOTED}[^,\n]*+(?:\n|\z)"
#: Every field follows a comma; one is put before the first.
FIELD = rf",{QUOTED}((?:[^,\r\n]|\r(?!\n))*+)"


def split_exports(exports: DataFrame, folder: str, columns: list[str],
                  store: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Records of the files under ``folder``, named by each file's own header.

    Returns the records as a raw landing table (``columns`` as text,
    ``source_file`` and ``line_no``, the record's place after the header) and
    those that do not fit their header (``line`` and ``reason``).  Columns that a
    header lacks are null.  Empty lines are skipped; a file without a record
    gives none.  Cutting the files is most of the work: with ``store`` it is done
    once, otherwise again for each use of the two results.
    """
    records = F.filter(F.regexp_extract_all("content", F.lit(RECORD), F.lit(0)),
                       lambda r: ~r.isin("", "\n", "\r\n"))

    def fields(record: Column) -> Column:
        text = F.concat(F.lit(","), record)
        return F.zip_with(F.regexp_extract_all(text, F.lit(FIELD), F.lit(1)),
                          F.regexp_extract_all(text, F.lit(FIELD), F.lit(2)),
                          lambda quoted, plain: F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), plain))

    # Dealt out, as many files may lie in one part of the stored table.  The header is
    # read before the records are spread, or each of them would carry the whole file.
    files = (exports.where(F.startswith("file_name", F.lit(f"{folder}/"))).repartition("file_name")
             .select(F.col("file_name").alias("source_file"), records.alias("records"))
             .withColumn("names", F.transform(fields(F.get("records", F.lit(0))), F.trim)))
    named = (files.select("source_file", "names", F.posexplode("records").alias("line_no", "line"))
             .where("line_no > 0").withColumn("fields", fields(F.col("line"))))
    repeated = F.size(F.array_distinct("names")) < F.size("names")
    reason = (F.when(repeated, "file header repeats a column")
              .when(F.size("names") != F.size("fields"), "field count differs from header"))
    checked = named.select(
        *[F.get("fields", F.array_position("names", name).cast("int") - 1).alias(name) for name in columns],
        "source_file", F.col("line_no").cast("bigint").alias("line_no"), "line", reason.alias("reason"))
    if store is not None:
        checked = store(checked)
    return (checked.where(F.col("reason").isNull()).select(*columns, "source_file", "line_no"),
            checked.where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason"))
