"""Mixing sources to target weights by Poisson replication.

Each document is repeated a number of times drawn from a Poisson distribution
whose mean is the repetition rate of its source: the documents the source
should have in the mixture, divided by those it has.  The draw inverts the
distribution at a hash of the document, so a rerun gives the same mixture, and
no document needs to know of any other.  The repeated documents are then dealt
out by another hash, which mixes all sources over all files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST_DRAW = 16.0  # higher means are sums of draws with at most this mean
TERMS = 80  # beyond this count a draw of the largest mean has a probability below 1e-30
BROADCAST_SOURCES = 100_000


def _uniform(*parts: Column) -> Column:
    """A number from 0 to 1 that depends on nothing but the values given."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") + 0.5) / float(1 << 53)


def poisson_count(mean: Column, *key: Column) -> Column:
    """The Poisson count of a mean at the point that the key's hash picks."""
    draws = F.greatest(F.ceil(mean / LARGEST_DRAW), F.lit(1)).cast("int")

    def one(part: Column) -> Column:
        start = F.struct(
            F.exp(-mean / draws).alias("term"), F.exp(-mean / draws).alias("below"), F.lit(0).alias("count"), _uniform(*key, part).alias("at")
        )

        def step(state: Column, k: Column) -> Column:
            term = state["term"] * mean / draws / k
            passed = (state["at"] > state["below"]).cast("int")
            return F.struct(term.alias("term"), (state["below"] + term).alias("below"), (state["count"] + passed).alias("count"), state["at"].alias("at"))

        return F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), start, step, lambda s: s["count"])

    return F.aggregate(F.sequence(F.lit(1), draws), F.lit(0), lambda total, part: total + one(part))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, total: int | None = None, temperature: float = 0.5) -> DataFrame:
    """``source`` and its mean number of repetitions.

    ``weights`` gives the share that each source should have; sources it does
    not name get none.  Without it, shares are in proportion to the source's
    size to the power of ``temperature``, which lifts small sources.  Shares
    are scaled to sum to one over the sources that have documents.  ``total``
    is the expected size of the mixture, by default that of the input.  A null
    source is a source of its own, which ``weights`` may name ``""``.
    """
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        share = F.pow("n", F.lit(temperature))
    else:
        share = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]), F.col("source")), F.lit(0.0))
    shares = sizes.withColumn("share", share.cast("double"))
    whole = shares.agg(F.sum("share"), F.sum("n")).first()
    wanted = (total if total is not None else whole[1] or 0) / (whole[0] or 1.0)
    return shares.select("source", (F.col("share") * wanted / F.col("n")).alias("rate"))


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, total: int | None = None, temperature: float = 0.5, seed: int = 0
) -> DataFrame:
    """The documents repeated to the target weights and shuffled, with their columns.

    Rows are drawn one by one: rows that repeat an id with another text are
    drawn apart, and exact repeats alike.  An empty table gives an empty one.
    """
    rates = repetition_rates(docs, weights, total, temperature)
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    key = [F.lit(seed), F.col("row.doc_id"), F.xxhash64("row.text")]
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce("source", F.lit("")).alias("source")).join(rates, "source")
    drawn = rows.select("row", F.xxhash64(*key).alias("key"), poisson_count(F.col("rate"), *key).alias("count")).filter("count > 0")
    repeated = drawn.select("row", "key", F.explode(F.sequence(F.lit(1), "count")).alias("copy"))
    placed = repeated.select("row", F.xxhash64(F.lit(seed + 1), "key", "copy").alias("place"))
    return placed.repartition("place").sortWithinPartitions("place").select("row.*")
