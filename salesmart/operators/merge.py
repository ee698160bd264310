"""Merging a later sales extract into the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import schemas as S
from salesmart.operators import validation

MERGE_KEY = ["sls_ord_num", "sls_prd_key"]


def by_order(sales: DataFrame) -> DataFrame:
    """Sales lines with all lines of an order in one partition, kept for several passes.

    Merging an extract and counting orders then need not move the lines again.
    Release them with ``unpersist()``.
    """
    return sales.select(*S.SALES_COLUMNS).repartition(MERGE_KEY[0]).persist()


def _join_keys(base: DataFrame, update: DataFrame, how: str) -> DataFrame:
    """Lines of ``base`` with (``left_semi``) or without (``left_anti``) a line of the same key in ``update``.

    The join is on the order number alone, so lines that :func:`by_order`
    has placed stay where they are.  A NULL key part never matches.
    """
    order, product = MERGE_KEY
    keys = update.groupBy(F.col(order).alias("_order")).agg(F.collect_set(product).alias("_products"))
    same = (F.col(order) == F.col("_order")) & F.array_contains("_products", F.col(product))
    return base.select(*S.SALES_COLUMNS).join(keys, same, how)


def upsert(base: DataFrame, valid_update: DataFrame) -> DataFrame:
    """Replace base rows whose key the update carries, and add the update rows.

    Every base row whose key is not a key of the update is kept, repeats
    included; a NULL key part never matches, so such rows are always kept.
    Each distinct update row is added once.  Applying the same update to the
    result again gives the same table.

    The anti join shuffles both sides on the order number (or broadcasts the
    update side when Spark measures it small), so a hot product does not
    concentrate the work.
    """
    update = valid_update.select(*S.SALES_COLUMNS).distinct()
    return _join_keys(base, update, "left_anti").unionByName(update)


def merge_changes(base: DataFrame, valid_update: DataFrame) -> DataFrame:
    """The lines that :func:`upsert` takes out of ``base`` and adds to it, without comparing the whole tables.

    One row per distinct changed line, with the number of its occurrences
    ``removed`` or ``added``; a line that the update repeats unchanged is none.
    """
    update = valid_update.select(*S.SALES_COLUMNS).distinct()
    replaced = _join_keys(base, update, "left_semi")
    both = replaced.withColumn("change", F.lit(-1)).unionByName(update.withColumn("change", F.lit(1)))
    changed = both.groupBy(*S.SALES_COLUMNS).agg(F.sum("change").alias("change")).where("change <> 0")
    return changed.select(
        *S.SALES_COLUMNS, F.greatest(-F.col("change"), F.lit(0)).alias("removed"), F.greatest("change", F.lit(0)).alias("added")
    )


def upsert_extract(base: DataFrame, extract: DataFrame) -> DataFrame:
    """Validate ``extract`` and merge its loadable lines into ``base``."""
    return upsert(base, validation.accepted(extract))
