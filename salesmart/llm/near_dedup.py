"""Near-duplicate classes by consistent weighted sampling over TF-IDF shingles.

Each text is a set of five-word shingles with TF-IDF weights.  Improved
consistent weighted sampling draws ``BANDS * ROWS`` samples of it, such that
two texts share a sample with the probability of their weighted Jaccard
similarity.  Every other band takes all shingles as equal in weight.  Texts
that share all samples of a band meet in a bucket, where the similarity itself
is computed.  Pairs that reach the threshold in weighted Jaccard similarity are
linked, and so are those that reach it in plain Jaccard similarity: the weights
make what a large group of copies shares count less, and without the plain
check its members would drift apart as the group grows.  Linked texts form a
class.

Work is bounded however large a group of copies is.  Equal texts are one text
from the start.  A bucket is cut into blocks of bounded size, each compared
inside one task, which returns a spanning set of links and never all pairs.
Blocks are cut differently in each band, so one group soon becomes one class;
texts of large buckets that are still in different classes are then compared
across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.rolling import mix, text_chunks, word_shingles
from salesmart.llm.tables import join_statistics, stored, whole_text

WORDS = 5
BANDS, ROWS = 12, 4
DF_BITS = 18  # document frequencies are counted in this many hashed cells
LEVELS, STEP, ONE = 20, 0.25, 14  # weights are rounded to powers of e**STEP; level ONE is weight 1
TABLE_BITS = 16
BLOCK_BYTES = 4 << 20


class _Sampler:
    """Turns texts into weighted shingles and weighted shingles into samples."""

    def __init__(self, frequencies: np.ndarray, n_texts: int):
        # Many rare shingles share a cell; what a usual cell holds is taken off, so
        # the frequency of a common shingle stands out in a corpus of any size.
        own = np.maximum(frequencies - np.median(frequencies), 1)
        idf = 1 + np.log((n_texts + 1) / np.minimum(own + 1, n_texts + 1))
        self.log_idf = np.log(idf / idf.max()).astype(np.float32)

    def shingles(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct shingles as (text number, 48-bit hash, weight level), ordered by text and hash."""
        key, count = distinct_shingles(data, bounds)
        weight = self.log_idf[(key & np.uint64((1 << DF_BITS) - 1)).astype(np.int64)] + np.log1p(np.log(count))
        level = np.clip(np.rint(weight / STEP) + ONE, 0, LEVELS - 1).astype(np.int64)
        return (key >> np.uint64(48)).astype(np.int64), key & np.uint64((1 << 48) - 1), level

    @staticmethod
    def draws(seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
        """The sampling scheme: one multiplier for each sample, and a table by weight level and hash.

        The upper half of a table entry orders the shingles of a text, the
        lower half tells apart the weight intervals in which a shingle counts
        as the same sample.
        """
        random = np.random.default_rng(seed)
        size = 1 << TABLE_BITS
        r, c, beta = random.gamma(2, 1, size), random.gamma(2, 1, size), random.random(size)
        log_weight = ((np.arange(LEVELS) - ONE) * STEP)[:, None]
        t = np.floor(log_weight / r + beta)
        order = (np.log(c) - r * (t - beta) - r).astype(np.float32).view(np.int32)
        order = np.where(order < 0, ~order, order ^ np.int32(-(2**31))).astype(np.uint32).astype(np.uint64)
        interval = (t.astype(np.int64) * 0x9E3779B1).astype(np.uint64) & np.uint64(0xFFFFFFFF)
        multipliers = random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
        return multipliers.astype(np.uint32), ((order << np.uint64(32)) | interval).ravel()


def distinct_shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys (text number in the upper 16 bits, hash below) and how often each occurs."""
    runs, text = word_shingles(data, bounds, WORDS)
    key = np.sort((text.astype(np.uint64) << np.uint64(48)) | (runs >> np.uint64(16)))
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    return key[first], np.diff(np.append(first, len(key)))


def _frequencies(texts: DataFrame) -> np.ndarray:
    """How many texts hold a shingle of each hashed cell; a table of fixed size."""
    parts, cells = 1 << 6, (1 << DF_BITS) >> 6

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << DF_BITS, np.int64)
        for batch in batches:
            for _, _, data, bounds in text_chunks(batch.column(0)):
                key, _ = distinct_shingles(data, bounds)
                total += np.bincount((key & np.uint64((1 << DF_BITS) - 1)).astype(np.int64), minlength=1 << DF_BITS)
        if total.any():
            counts = [c.tobytes() for c in total.reshape(parts, cells)]
            yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(counts)], ["part", "counts"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in group["counts"])
        return pd.DataFrame({"part": group["part"].iloc[:1], "counts": [total.tobytes()]})

    shape = "part int, counts binary"
    counted = texts.select("text").mapInArrow(count, shape)
    # Summed in two steps, so that no task gathers the tables of all partitions.
    some = counted.groupBy("part", F.pmod(F.spark_partition_id(), F.lit(256))).applyInPandas(add, shape)
    total = np.zeros((parts, cells), np.int64)
    for row in some.groupBy("part").applyInPandas(add, shape).collect():
        total[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return total.ravel()


def _buckets(texts: DataFrame, sampler: _Sampler) -> DataFrame:
    """``node`` and the band hashes of each text that has words."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers, table = sampler.draws()
        for batch in batches:
            for row, end, data, bounds in text_chunks(batch.column(1)):
                text, key, level = sampler.shingles(data, bounds)
                if not len(text):
                    continue
                starts = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
                short = (key >> np.uint64(8)).astype(np.uint32)
                offsets = (level << TABLE_BITS).astype(np.int64), np.int64(ONE << TABLE_BITS)
                bands = np.zeros((len(starts), BANDS), np.uint64)
                for k, multiplier in enumerate(multipliers):
                    m = short * multiplier
                    m ^= m >> np.uint32(15)
                    band = k // ROWS
                    drawn = np.minimum.reduceat(table[offsets[band % 2] + (m >> np.uint32(32 - TABLE_BITS))] ^ m, starts)
                    bands[:, band] = mix(bands[:, band] + (drawn & np.uint64(0xFFFFFFFF)) + np.uint64(k + 1))
                nodes = batch.column(0).slice(row, end - row).take(pa.array(text[starts]))
                lists = pa.ListArray.from_arrays(np.arange(len(starts) + 1, dtype=np.int32) * BANDS, bands.ravel().view(np.int64))
                yield pa.RecordBatch.from_arrays([nodes, lists], ["node", "bands"])

    return texts.select("node", "text").mapInArrow(sample, "node string, bands array<long>")


def _vectors(texts: DataFrame, sampler: _Sampler) -> DataFrame:
    """``node`` with its distinct shingles and their weight levels, as bytes."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_chunks(batch.column(1)):
                text, key, level = sampler.shingles(data, bounds)
                cut = np.searchsorted(text, np.arange(end - row + 1))
                short, level = (key >> np.uint64(16)).astype(np.uint32), level.astype(np.uint8)
                pairs = list(zip(cut[:-1], cut[1:], strict=True))
                columns = [[short[a:b].tobytes() for a, b in pairs], [level[a:b].tobytes() for a, b in pairs]]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), *map(pa.array, columns)], ["node", "shingles", "levels"])

    return texts.select("node", "text").mapInArrow(weigh, "node string, shingles binary, levels binary")


def similar_pairs(shingles: list[np.ndarray], weights: list[np.ndarray], classes: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Pairs whose Jaccard similarity, weighted or not, reaches the threshold and that join different classes; a spanning set of them."""
    sizes = np.array([len(s) for s in shingles])
    starts = np.cumsum(sizes) - sizes
    _, cell = np.unique(np.concatenate(shingles), return_inverse=True)
    weight = np.concatenate(weights)
    total = np.add.reduceat(weight, starts)
    own = np.zeros(cell.max() + 1, np.float32)
    classes, links = classes.copy(), []
    for x in range(1, len(sizes)):
        if (classes[:x] == classes[x]).all():
            continue
        mine = slice(starts[x], starts[x] + sizes[x])
        own[cell[mine]] = weight[mine]
        met = own[cell[: starts[x]]]
        shared = np.add.reduceat(np.minimum(met, weight[: starts[x]]), starts[:x])
        common = np.add.reduceat((met > 0).astype(np.int32), starts[:x])
        own[cell[mine]] = 0
        alike = shared >= (threshold - 1e-6) * (total[:x] + total[x] - shared)
        alike |= common >= (threshold - 1e-6) * (sizes[:x] + sizes[x] - common)
        for y in np.flatnonzero(alike):
            if classes[y] != classes[x]:
                links.append((x, int(y)))
                classes[classes == classes[y]] = classes[x]
    return links


def _links(members: DataFrame, vectors: DataFrame, group: list[str], threshold: float) -> DataFrame:
    """Links found among the members (``node``, ``class``) of each group."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("node", ignore_index=True)
        shingles = [np.frombuffer(b, np.uint32) for b in rows["shingles"]]
        weights = [np.exp((np.frombuffer(b, np.uint8).astype(np.float32) - ONE) * STEP) for b in rows["levels"]]
        found = similar_pairs(shingles, weights, pd.factorize(rows["class"])[0], threshold)
        return pd.DataFrame({"a": rows["node"].iloc[[x for x, _ in found]].array, "b": rows["node"].iloc[[y for _, y in found]].array})

    return members.join(vectors, "node").groupBy(*group).applyInPandas(compare, "a string, b string")


def connected_classes(links: DataFrame, label: str = "classes") -> DataFrame:
    """``node`` and ``root`` (its smallest connected node) for links ``a``, ``b``.

    Alternates large-star and small-star steps, each of which points nodes at
    the smallest neighbour, until nothing changes.  Only minima are gathered
    per node, so a node with very many links is no burden to one task.
    """

    def toward_least(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        return join_statistics(edges, least, ["a"], "inner")

    edges, before = stored(links.filter("a <> b"), label), None
    while True:
        both = edges.union(edges.select("b", "a")).distinct()
        large = toward_least(both).filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
        small = toward_least(down)
        pointed = small.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b").union(small.select("a", "least"))
        edges = stored(pointed.distinct(), label)
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return found.union(edges.select(F.col("b"), F.col("b"))).distinct()


def _across_blocks(members: DataFrame, blocks: str = "n_blocks") -> DataFrame:
    """Pairs of blocks to compare in buckets of several blocks that still hold several classes.

    The rows outside a bucket's largest class meet every block of it; rows of
    the largest class need not meet each other.
    """
    sizes = members.groupBy("bucket", "class").agg(F.count(F.lit(1)).alias("n"), F.max(blocks).alias("blocks"))
    main = sizes.groupBy("bucket").agg(F.max(F.struct("n", "class")).alias("main"), F.sum("n").alias("all"), F.max("blocks").alias("blocks"))
    main = main.filter("all > main.n").select(
        "bucket", F.col("main.class").alias("main"), F.ceil((F.col("all") - F.col("main.n")) * F.col("blocks") / F.col("all")).cast("int").alias("others")
    )
    rows = join_statistics(members.filter(f"{blocks} > 1"), main, ["bucket"], "inner")
    as_other = F.pmod(F.xxhash64("node", F.lit(2)), F.col("others")).cast("int")
    every_other = F.explode(F.sequence(F.lit(0), F.col("others") - 1))
    every_block = F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1))
    keep = ["node", "class", "bucket"]
    right = rows.select(*keep, every_other.alias("other"), "block")
    left = rows.filter("class <> main").select(*keep, as_other.alias("other"), every_block.alias("block"))
    return right.union(left)


def near_duplicates(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``class_id``, ``class_size``, ``kept`` and ``node`` for each row.

    ``class_id`` is the largest id of the class; the row that carries it is
    kept.  ``node`` is the MD5 of the text.  Null texts count as empty, and
    all texts without words are equal only to their own copies.  Rows without
    an id join a class but are kept only when no row of it has an id; rows
    repeated under one id with one text are all marked alike.
    """
    plain = docs.select(F.col(id_col).alias("doc_id"), F.md5(whole_text(text_col).cast("binary")).alias("node"), whole_text(text_col).alias("text"))
    # Equal texts count once, so exact copies do not change how others are judged.
    frequencies = _frequencies(plain.select("node", "text").dropDuplicates(["node"]))
    sampler = _Sampler(frequencies, plain.select("node").distinct().count())
    bands = _buckets(plain, sampler).groupBy("node").agg(F.first("bands").alias("bands"))
    met = bands.select("node", F.posexplode("bands").alias("band", "value")).select("node", F.xxhash64("band", "value").alias("bucket"))
    met = stored(met, "near-buckets")
    crowded = met.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = stored(join_statistics(met, crowded, ["bucket"], "inner"), "near-members")

    # Only texts that met another one are needed again.  Their hashes are written first, so
    # Spark knows their size: it sends them to the texts if they are few and shuffles if not.
    code = F.xxhash64("node").alias("code")
    needed = stored(members.select(code).distinct(), "near-needed")
    again = plain.select("*", code).join(needed, "code", "left_semi").dropDuplicates(["node"])
    vectors = stored(_vectors(again, sampler), "near-vectors")

    weight = vectors.select("node", (F.length("shingles") + F.lit(64)).alias("bytes"))
    sizes = members.join(weight, "node").groupBy("bucket").agg(F.ceil(F.sum("bytes") / block_bytes).alias("n_blocks"))
    block = F.pmod(F.xxhash64("node", "bucket"), F.col("n_blocks")).cast("int")
    members = join_statistics(members.drop("n"), sizes, ["bucket"], "inner").withColumn("block", block)
    members = stored(members, "near-blocks")
    links = stored(_links(members.withColumn("class", F.col("node")), vectors, ["bucket", "block"], threshold), "near-links")
    classes = connected_classes(links)
    large = members.filter("n_blocks > 1")
    if not large.isEmpty():
        large = large.join(classes, "node", "left").withColumn("class", F.coalesce("root", "node"))
        more = _links(_across_blocks(large), vectors, ["bucket", "other", "block"], threshold)
        classes = connected_classes(links.union(more))

    rows = join_statistics(plain.select("doc_id", "node"), classes, ["node"]).withColumn("root", F.coalesce("root", "node"))
    groups = rows.groupBy("root").agg(F.max("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    kept = F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")
    return join_statistics(rows, groups, ["root"]).select("doc_id", "class_id", "class_size", kept, "node")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents with one of each class of near-duplicates: the one with the largest id.

    Rows that share both id and text stay together; exact deduplication
    beforehand leaves one of them.
    """
    dropped = near_duplicates(docs, threshold).filter("not kept").select(F.col("doc_id").alias("_id"), F.col("node").alias("_node")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.md5(F.coalesce("row.text", F.lit("")).cast("binary")) == F.col("_node"))
    return rows.join(dropped, same, "left_anti").select("row.*")
