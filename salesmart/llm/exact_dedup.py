"""Exact deduplication by progressive refinement.

Texts are told apart by the cheapest evidence that does it: first their
length, then a hash of length and first characters, and only where both are
shared the SHA-256 of the whole text.  The first two steps each leave one bit
for each of many buckets: whether at least two texts fall in it.  The number of
buckets grows with the number of texts, and the bits, 64 to a row, are small
enough to broadcast.  Two values that fall in one bucket by chance only cost a
full hash.

At ``MOST_BUCKETS`` the bits take some 64 MB, the most that is sent to each
executor.  Well beyond a hundred million texts, chance therefore lets more texts
through to the full hash.  That is cheaper than the exact alternative, which
would shuffle every text to find out which need no hash.

:func:`mark_copies` shuffles digests, ids and the columns it is told to carry;
:func:`drop_copies` carries whole rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import join_statistics, whole_text

MOST_BUCKETS = 1 << 27


def _buckets_for(rows: int) -> int:
    """A power of two of at least eight buckets a row, up to ``MOST_BUCKETS``."""
    return min(MOST_BUCKETS, max(64, 1 << (8 * rows).bit_length()))


def _shared(rows: DataFrame, bucket: str) -> DataFrame:
    """Which buckets hold at least two rows: one bit each, 64 buckets to a row."""
    shared = rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    bit = F.expr(f"shiftleft(1L, cast({bucket} & 63 as int))")
    return F.broadcast(shared.groupBy(F.shiftright(bucket, 6).alias(f"{bucket}_word")).agg(F.bit_or(bit).alias(f"{bucket}_bits")))


def _with_bits(rows: DataFrame, bits: DataFrame, bucket: str) -> DataFrame:
    """The rows with ``<bucket>_shared``: whether another row falls in the same bucket."""
    joined = rows.withColumn(f"{bucket}_word", F.shiftright(bucket, 6)).join(bits, f"{bucket}_word", "left")
    shared = F.coalesce(F.expr(f"getbit({bucket}_bits, cast({bucket} & 63 as int)) = 1"), F.lit(False))
    return joined.withColumn(f"{bucket}_shared", shared).drop(f"{bucket}_word", f"{bucket}_bits")


def mark_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: list[str] | None = None, prefix_chars: int = 64
) -> DataFrame:
    """Each row with the group of equal texts it belongs to.

    Returns one row per input row: ``row`` (a struct of the columns in
    ``carry``; all of them by default), ``keep_id`` (the largest id among
    equal texts), ``group_size`` (rows with that text), ``kept`` (whether the
    row carries ``keep_id``) and ``repeats`` (rows that share both text and
    ``keep_id``).

    A null text equals the empty text.  A row without an id is kept only when
    no row with that text has one.  Rows repeated under one id are all marked
    kept; :func:`drop_copies` leaves one of them.  An empty table gives an
    empty result.
    """
    text = whole_text(text_col)
    buckets = F.lit(_buckets_for(docs.count()))

    def by_length(frame: DataFrame) -> DataFrame:
        return frame.withColumn("_length", F.pmod(F.length(text).cast("long"), buckets))

    def by_prefix(frame: DataFrame) -> DataFrame:
        start: Column = F.xxhash64(F.length(text), F.substring(text, 1, prefix_chars))
        return frame.withColumn("_prefix", F.pmod(start, buckets))

    plain = docs.select(F.struct(*(carry or docs.columns)).alias("row"), F.col(id_col).alias("_id"), F.col(text_col).alias(text_col))
    only_text = docs.select(text_col)
    lengths = _shared(by_length(only_text), "_length")
    prefixes = _shared(by_prefix(_with_bits(by_length(only_text), lengths, "_length").filter("_length_shared")), "_prefix")

    rows = _with_bits(_with_bits(by_prefix(by_length(plain)), lengths, "_length"), prefixes, "_prefix")
    alone = F.concat_ws("-", F.lit("alone"), F.xxhash64("_id", "_prefix", "_length"))
    full = F.when(F.col("_length_shared") & F.col("_prefix_shared"), F.sha2(text, 256))
    rows = rows.select("row", "_id", full.isNotNull().alias("_hashed"), F.coalesce(full, alone).alias("_key"))

    groups = (
        rows.filter("_hashed")
        .groupBy("_key", "_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("_key")
        .agg(F.sum("n").alias("group_size"), F.max(F.struct("_id", "n")).alias("last"))
        .filter("group_size > 1")
    )
    marked = join_statistics(rows, groups, ["_key"])
    grouped = F.col("group_size").isNotNull()
    keep_id = F.when(grouped, F.col("last._id")).otherwise(F.col("_id"))
    return marked.select(
        "row",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("_id").eqNullSafe(keep_id).alias("kept"),
        F.coalesce("last.n", F.lit(1)).cast("long").alias("repeats"),
        "_key",
        "_hashed",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row of each group of equal texts: the one with the largest id."""
    kept = mark_copies(docs, id_col, text_col).filter("kept")
    single = kept.filter("repeats = 1")
    repeated = kept.filter("repeats > 1").dropDuplicates(["_key"])
    return single.unionByName(repeated).select("row.*")
