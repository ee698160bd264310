"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.warehouse.store import fresh_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder; any path Spark can read."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(frame: DataFrame, label: str) -> DataFrame:
    """The frame written to the session's shared work folder and read back.

    This cuts the lineage: later stages read the files, which outlive any
    executor, instead of computing the frame again.
    """
    path = fresh_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def whole_text(name: str = "text") -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def join_statistics(rows: DataFrame, statistics: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join rows with one row of statistics per key, however common a key is.

    The extra equality on a hash of the keys makes Spark shuffle both sides
    for the join itself instead of reusing the partitioning of the aggregate
    below it.  Adaptive execution can then split a key that holds a large
    share of the rows over many tasks.
    """
    part = F.pmod(F.hash(*keys), F.lit(1 << 20))
    left = rows.withColumn("_part", part)
    right = statistics.withColumn("_part", part)
    return left.join(right, [*keys, "_part"], how).drop("_part")


def hashed_sample(rows: DataFrame, most: int, *key: str) -> DataFrame:
    """About ``most`` rows, or all if there are fewer, chosen by a hash of their key.

    Each row is chosen on its own from the number of rows, so nothing is
    sorted or gathered, and a rerun takes the same rows.  The limit only acts
    when very many rows share one key.
    """
    share = min(1.0, most / max(rows.count(), 1))
    place = F.pmod(F.xxhash64(*key, F.lit(3)), F.lit(1 << 40))
    return rows.filter(place < int(share * (1 << 40))).limit(2 * most)
