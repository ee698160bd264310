"""A Merkle tree over documents, with a witness for each of them.

Documents of a source are the leaves of its tree, and the roots of the sources
are the leaves of the tree above.  Three neighbours (fewer at the end) are
hashed into one node, level by level.  A document's witness is the list of its
neighbours' hashes on the way up; with it, the root can be recomputed from the
document alone.

Trees grow by appending.  Leaves are appended in order to blocks of 3**7 that
Spark spreads over its tasks; a subtree that still waits for siblings carries
the unfinished witnesses of its leaves, and each completed run of siblings
extends them.  The roots of the blocks are then appended to further blocks in
the same way, until each tree has one root.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.ordering import running_totals
from salesmart.llm.tables import join_statistics, stored

ARITY = 3
BLOCK_LEVELS = 7
DIGEST_CHARS = 64
WITNESS = pa.list_(pa.field("element", pa.string()))

c = F.col


class OpenSubtrees:
    """A tree of up to ``height`` levels above its leaves, which are appended from left to right."""

    def __init__(self, height: int):
        self.waiting: list[list[tuple[str, list[list[str]]]]] = [[] for _ in range(height + 1)]
        self.witnesses: list[list[str]] = []

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._attach(0, digest, self.witnesses[-1:])

    def _attach(self, level: int, digest: str, witnesses: list[list[str]]) -> None:
        """Put a finished subtree beside its siblings, with the witnesses of its leaves."""
        self.waiting[level].append((digest, witnesses))
        if len(self.waiting[level]) == ARITY and level + 1 < len(self.waiting):
            self._complete(level)

    def _complete(self, level: int) -> None:
        siblings, self.waiting[level] = self.waiting[level], []
        digests = [digest for digest, _ in siblings]
        for place, (_, witnesses) in enumerate(siblings):
            others = "".join(digests[:place] + digests[place + 1 :])
            for witness in witnesses:
                witness.append(others)
        node = hashlib.sha256("".join(digests).encode()).hexdigest()
        self._attach(level + 1, node, [witness for _, below in siblings for witness in below])

    def root(self) -> str:
        """Complete what still waits, and return the digest at the top."""
        for level in range(len(self.waiting) - 1):
            if self.waiting[level]:
                self._complete(level)
        return self.waiting[-1][0][0]


def _height(leaves: int) -> int:
    levels, reach = 0, 1
    while reach < leaves:
        levels, reach = levels + 1, reach * ARITY
    return levels


def _grow(nodes: DataFrame, most: int, levels: int) -> DataFrame:
    """Add the root and the witness to the nodes of trees with up to ``most`` nodes each.

    ``nodes`` holds ``_tree``, ``_place``, ``_count`` and ``_node``.
    """
    span = ARITY**levels

    def append_block(table: pa.Table) -> pa.Table:
        """The nodes of one block with their witnesses inside it and the block's root."""
        table = table.sort_by("_place")
        tree = OpenSubtrees(min(levels, _height(table["_count"][0].as_py())))
        for digest in table["_node"].to_pylist():
            tree.append(digest)
        roots = pa.array([tree.root()] * len(table), pa.string())
        return table.append_column("_top", roots).append_column("_witness", pa.array(tree.witnesses, WITNESS))

    blocks = nodes.withColumn("_block", F.floor(c("_place") / span))
    schema = T.StructType([*blocks.schema, T.StructField("_top", T.StringType()), T.StructField("_witness", T.ArrayType(T.StringType()))])
    appended = stored(blocks.groupBy("_tree", "_block").applyInArrow(append_block, schema), "subtrees")
    if most <= span:
        return appended.withColumnRenamed("_top", "_root").drop("_block")
    tops = appended.where(c("_place") % span == 0).select(
        "_tree", c("_block").alias("_place"), F.ceil(c("_count") / span).alias("_count"), c("_top").alias("_node")
    )
    above = _grow(tops, -(-most // span), levels).select("_tree", c("_place").alias("_block"), "_root", c("_witness").alias("_above"))
    joined = appended.join(stored(above, "block-witnesses"), ["_tree", "_block"])
    return joined.withColumn("_witness", F.concat("_witness", "_above")).drop("_above", "_top", "_block")


def _plant(rows: DataFrame, order: list[str], levels: int) -> DataFrame:
    """Build one tree for each value of ``_tree`` over its rows' ``_node`` in the given order."""
    placed = running_totals(rows.withColumn("_one", F.lit(1)), ["_tree"], order, "_one", "_place", "_count").drop("_one")
    placed = stored(placed, "leaves")
    most = placed.agg(F.max("_count")).first()[0] or 0
    return _grow(placed, most, levels)


def leaf_digest(*values: Column) -> Column:
    """SHA-256, as lowercase hex, of values written as length in bytes, colon and text; ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def build_manifest(
    docs: DataFrame, columns: list[str], id_col: str = "doc_id", source_col: str = "source", carry: dict[str, Column] | None = None, levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Each document's leaf, its places and witnesses in both trees, and the roots above it.

    ``columns`` are hashed into the leaf, in this order.  Leaves of a source
    ascend by id, rows without one first; rows with equal ids ascend by leaf,
    and equal rows each have a leaf of their own.  Sources ascend by their
    UTF-8 bytes, the null source first.  No documents give no rows.

    Returns ``doc_id``, ``leaf``, ``place``, ``witness``, ``subroot``,
    ``source_place``, ``source_witness``, ``root`` and the expressions over
    the documents in ``carry``.  A witness has one text per level: the joined
    digests of the siblings, from left to right.
    """
    extra = carry or {}
    leaves = docs.select(
        c(id_col).alias("_id"),
        F.coalesce(F.concat(F.lit("="), c(source_col).cast("string")), F.lit("")).alias("_tree"),
        leaf_digest(*map(c, columns)).alias("_node"),
        *[value.alias(f"_carry_{name}") for name, value in extra.items()],
    )
    trees = _plant(leaves, ["_id", "_node"], levels)
    roots = trees.where("_place = 0").select(F.lit("").alias("_tree"), c("_tree").alias("_source"), c("_root").alias("_node"))
    top = _plant(roots, ["_source"], levels).select(
        c("_source").alias("_tree"), c("_place").alias("source_place"), c("_witness").alias("source_witness"), c("_root").alias("root")
    )
    return join_statistics(trees, stored(top, "source-witnesses"), ["_tree"]).select(
        c("_id").alias("doc_id"),
        c("_node").alias("leaf"),
        c("_place").alias("place"),
        c("_witness").alias("witness"),
        c("_root").alias("subroot"),
        "source_place",
        "source_witness",
        "root",
        *[c(f"_carry_{name}").alias(name) for name in extra],
    )


def fold(node: Column, place: Column, witness: Column) -> Column:
    """The root above a node, recomputed from its place and witness."""

    def climb(at: Column, siblings: Column) -> Column:
        before = (at["place"] % ARITY * DIGEST_CHARS).cast("int")
        joined = F.concat(siblings.substr(F.lit(1), before), at["node"], siblings.substr(before + 1, F.lit(ARITY * DIGEST_CHARS)))
        return F.struct(F.sha2(joined, 256).alias("node"), F.floor(at["place"] / ARITY).alias("place"))

    return F.aggregate(witness, F.struct(node.alias("node"), place.cast("long").alias("place")), climb)["node"]


def folded_root(leaf: Column) -> Column:
    """The root of a manifest's row as recomputed from ``leaf``; it equals ``root`` only for the original leaf."""
    return fold(fold(leaf, c("place"), c("witness")), c("source_place"), c("source_witness"))


def proof_digest() -> Column:
    """SHA-256 of the digests in both witnesses of a manifest's row, from the leaf upwards."""
    return F.sha2(F.array_join(F.concat("witness", "source_witness"), ""), 256)
