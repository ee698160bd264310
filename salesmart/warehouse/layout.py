"""Clustered file layout for tables read by date range.

Rows are range-partitioned and sorted on the date, and files are placed in
one directory per year.  A date-range read then prunes whole directories by
year and skips row groups by the Parquet min/max statistics of the date, so
it touches only files that can hold matching rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _year_column(date_col: str) -> str:
    return f"{date_col}_year"


def write_clustered(df: DataFrame, path: str, date_col: str, files_per_year: int | None = None) -> None:
    """Write ``df`` to ``path`` clustered on ``date_col``.

    The table is replaced if it exists.  NULL dates go to the default
    partition directory.
    """
    year = _year_column(date_col)
    out = df.withColumn(year, F.year(date_col))
    # The range key continues past the date with a hash of the row and of the
    # task that read it, so a date holding much of the table is cut into
    # several files instead of one write task, and even identical copies
    # spread once they come from different tasks.  The hash is deterministic,
    # so a retried task writes the same rows.
    spread = F.xxhash64(*out.columns, F.spark_partition_id())
    keys = [F.col(date_col), spread]
    ranged = out.repartitionByRange(files_per_year, *keys) if files_per_year else out.repartitionByRange(*keys)
    ranged.sortWithinPartitions(date_col).write.mode("overwrite").partitionBy(year).parquet(path)


def read_clustered(
    spark: SparkSession,
    path: str,
    start: _dt.date | None = None,
    end: _dt.date | None = None,
    date_col: str = "sales_date",
) -> DataFrame:
    """Read a clustered table, optionally only the dates in ``[start, end]``.

    The range filter is stated on both the year directory and the date, so
    the scan lists only matching directories and pushes the date bounds to
    the Parquet reader.
    """
    year = _year_column(date_col)
    df = spark.read.parquet(path)
    if start is not None:
        df = df.where((F.col(year) >= start.year) & (F.col(date_col) >= F.lit(start)))
    if end is not None:
        df = df.where((F.col(year) <= end.year) & (F.col(date_col) <= F.lit(end)))
    return df.drop(year)
