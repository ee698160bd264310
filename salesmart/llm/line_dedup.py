"""Reversible line deduplication with cuckoo filters over exact reference counts.

The index keeps, for each line key, the documents that refer to it.  From
these references come the exact counts, and from the counts one cuckoo filter
per shard of the keys that enough documents share.  A filter answers most
lookups with "not shared" from a few bytes per key, and, unlike a Bloom
filter, can forget: when documents are inserted or deleted, only the keys they
hold are counted again, and those that cross the limit are added to or removed
from the filters.  A filter may err towards "shared", so what it lets through
is settled by the exact counts.  When the shared keys outgrow the filters, these
are built again with more shards, so none ever fills up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.spans import let
from salesmart.llm.tables import join_statistics, stored, whole_text

SLOTS = 4
KICKS = 200
SHARD_KEYS = 1 << 18  # keys that one filter is made for
TASK_LINES = 500_000  # lines that meet a filter in one task
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FILTER_SHAPE = "shard int, slots binary, overflow binary"
KEY = ["key_1", "key_2"]


class CuckooFilter:
    """A set of 128-bit keys with insertion, deletion and rare false hits.

    Keys that find no place after ``KICKS`` moves go to an overflow list, so
    the filter never misses a key that it holds.
    """

    def __init__(self, slots: np.ndarray, overflow: np.ndarray | None = None):
        self.slots = slots.reshape(-1, SLOTS)
        self.overflow = list(overflow) if overflow is not None else []

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        return cls(np.zeros(SLOTS << max(4, (2 * keys // SLOTS).bit_length()), np.uint32))

    def _places(self, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        print_ = (two.astype(np.uint64) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        first = (one.astype(np.uint64) >> np.uint64(20)) & np.uint64(len(self.slots) - 1)
        return print_, first, self._other(first, print_)

    def _other(self, place, print_):
        return place ^ ((np.uint64(print_) * np.uint64(0x5BD1E995) >> np.uint64(7)) & np.uint64(len(self.slots) - 1))

    def insert(self, one: np.ndarray, two: np.ndarray) -> None:
        for mark, *places in zip(*self._places(one, two), strict=True):
            place = places[0]
            for kick in range(KICKS):
                free = [p for p in (places if not kick else [place]) if not self.slots[p].all()]
                if free:
                    self.slots[free[0], np.flatnonzero(self.slots[free[0]] == 0)[0]] = mark
                    break
                slot = kick % SLOTS
                mark, self.slots[place, slot] = self.slots[place, slot], mark
                place = self._other(place, mark)
            else:
                self.overflow.append(mark)

    def delete(self, one: np.ndarray, two: np.ndarray) -> None:
        """Remove keys that were inserted before."""
        for mark, *places in zip(*self._places(one, two), strict=True):
            for place in places:
                if len(at := np.flatnonzero(self.slots[place] == mark)):
                    self.slots[place, at[0]] = 0
                    break
            else:
                self.overflow.remove(mark)

    def holds(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        mark, first, second = self._places(one, two)
        found = (self.slots[first] == mark[:, None]).any(axis=1) | (self.slots[second] == mark[:, None]).any(axis=1)
        return found | np.isin(mark, self.overflow) if self.overflow else found


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_key(line: Column, least: int) -> Column:
    """The 128-bit key of a line: blanks at its ends and the case of A to Z do not count.  Null for short lines."""
    plain = F.translate(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), UPPER, LOWER)

    def key(plain: Column) -> Column:
        return F.when(F.length(plain) >= least, F.struct(F.xxhash64(plain).alias("key_1"), F.xxhash64(F.lit(1), plain).alias("key_2")))

    return let(plain, key)


def _without_lines(text: Column, places: Column) -> Column:
    """The text without the lines at the given places; null where either is null."""

    def cut(text: str | None, places) -> str | None:
        if text is None or places is None:
            return None
        places = set(places)
        return "\n".join(line for n, line in enumerate(text.split("\n")) if n not in places)

    @F.pandas_udf("string")
    def remove(texts: pd.Series, dropped: pd.Series) -> pd.Series:
        return pd.Series([cut(*x) for x in zip(texts, dropped, strict=True)], dtype=object)

    return remove(text, places)


@dataclass(frozen=True)
class LineIndex:
    """References, exact counts and filters of the lines of a set of documents.

    ``insert`` and ``delete`` return a new index and leave this one as it was,
    so an update can be undone or repeated.  ``room`` is the number of shared
    keys that the present filters were made for.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    least_characters: int = 20
    least_documents: int = 3
    shard_keys: int = SHARD_KEYS
    room: int = 0
    filter_bytes: int = 64 << 20

    @property
    def shards(self) -> int:
        return max(1, -(-self.room // self.shard_keys))

    @classmethod
    def build(cls, docs: DataFrame, **settings) -> LineIndex:
        """An index of the documents' lines; ``doc_id`` and ``text`` are read."""
        spark = docs.sparkSession
        references = spark.createDataFrame([], "key_1 long, key_2 long, doc_id long")
        counts = spark.createDataFrame([], "key_1 long, key_2 long, n_docs long, keep_id long")
        return cls(references, counts, spark.createDataFrame([], FILTER_SHAPE), **settings).insert(docs)

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with further documents; those it already holds change nothing."""
        key = F.explode(F.array_distinct(F.transform(_lines(whole_text()), lambda x: _line_key(x, self.least_characters))))
        found = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("key"))
        found = found.filter("key is not null").select("key.*", "doc_id").distinct()
        new = found if self.references.isEmpty() else found.join(self.references, [*KEY, "doc_id"], "left_anti")
        new = stored(new, "line-references")
        return self._updated(self.references.union(new), new)

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """The index without the documents whose ``doc_id`` is given."""
        gone = doc_ids.select("doc_id").distinct()
        left = stored(self.references.join(gone, "doc_id", "left_anti").select(*KEY, "doc_id"), "line-references")
        return self._updated(left, self.references.join(gone, "doc_id", "left_semi"))

    def _updated(self, references: DataFrame, touched: DataFrame) -> LineIndex:
        """Counts and filters brought up to date for the keys of the touched references."""
        first = self.counts.isEmpty()
        keys = touched.select(*KEY).distinct()
        affected = references if first else references.join(keys, KEY, "left_semi")
        now = affected.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keep_id"))
        untouched = self.counts if first else self.counts.join(keys, KEY, "left_anti")
        counts = stored(untouched.unionByName(now), "line-counts")

        def shared(frame: DataFrame) -> DataFrame:
            return frame.filter(F.col("n_docs") >= self.least_documents).select(*KEY)

        index, filters, n_shared = replace(self, references=references, counts=counts), self.filters, shared(counts).count()
        if n_shared > self.room:
            index, filters = replace(index, room=n_shared + n_shared // 2), filters.limit(0)
            changes = shared(counts).withColumn("added", F.lit(True))
        else:
            added = shared(counts).join(shared(self.counts), KEY, "left_anti").withColumn("added", F.lit(True))
            removed = shared(self.counts).join(shared(counts), KEY, "left_anti").withColumn("added", F.lit(False))
            changes = added.union(removed)
        changes = changes.withColumn("shard", F.pmod("key_1", F.lit(index.shards)).cast("int"))
        size = index.room // index.shards

        def change(filters: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
            if not len(keys):
                return filters
            new = keys[keys["added"]]
            if len(filters):
                row = filters.iloc[0]
                cuckoo = CuckooFilter(np.frombuffer(row["slots"], np.uint32).copy(), np.frombuffer(row["overflow"], np.uint32))
            else:
                cuckoo = CuckooFilter.sized_for(size)
            old = keys[~keys["added"]]
            cuckoo.delete(old["key_1"].to_numpy(), old["key_2"].to_numpy())
            cuckoo.insert(new["key_1"].to_numpy(), new["key_2"].to_numpy())
            overflow = np.array(cuckoo.overflow, np.uint32)
            return pd.DataFrame({"shard": keys["shard"].iloc[:1], "slots": [cuckoo.slots.tobytes()], "overflow": [overflow.tobytes()]})

        filters = filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(change, FILTER_SHAPE)
        return replace(index, filters=stored(filters, "line-filters"))

    def _maybe_shared(self, lines: DataFrame) -> DataFrame:
        """The lines that the filters let through.

        Filters of up to ``filter_bytes`` are sent to every executor.  Larger ones
        stay where they are, and the lines are shuffled to the filter of their
        shard; a shard with very many lines is split over several tasks.
        """
        if (self.filters.agg(F.sum(F.length("slots") + F.length("overflow"))).first()[0] or 0) > self.filter_bytes:
            return self._shuffled_to_filters(stored(lines, "line-places"))
        sent = {r["shard"]: (bytes(r["slots"]), bytes(r["overflow"])) for r in self.filters.collect()}
        sent, shards = lines.sparkSession.sparkContext.broadcast(sent), self.shards

        @F.pandas_udf("boolean")
        def holds(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            filters = {k: CuckooFilter(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)) for k, (a, b) in sent.value.items()}
            for one, two in batches:
                one, two = one.to_numpy(), two.to_numpy()
                out, shard = np.zeros(len(one), bool), one % shards
                for k, cuckoo in filters.items():
                    mine = np.flatnonzero(shard == k)
                    out[mine] = cuckoo.holds(one[mine], two[mine])
                yield pd.Series(out)

        return lines.filter(holds("key_1", "key_2"))

    def _shuffled_to_filters(self, lines: DataFrame) -> DataFrame:
        def let_through(lines: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            if not len(filters) or not len(lines):
                return lines.iloc[:0][columns]
            cuckoo = CuckooFilter(np.frombuffer(filters["slots"].iloc[0], np.uint32), np.frombuffer(filters["overflow"].iloc[0], np.uint32))
            return lines.loc[cuckoo.holds(lines["key_1"].to_numpy(), lines["key_2"].to_numpy()), columns]

        columns = lines.columns
        placed = lines.withColumn("shard", F.pmod("key_1", F.lit(self.shards)).cast("int"))
        pieces = placed.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / TASK_LINES).cast("int").alias("pieces"))
        piece = F.pmod(F.xxhash64("_id", "place"), F.col("pieces")).cast("int")
        placed = join_statistics(placed, pieces, ["shard"], "inner").withColumn("piece", piece).drop("pieces")
        filters = self.filters.join(pieces, "shard").withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        return placed.groupBy("shard", "piece").cogroup(filters.groupBy("shard", "piece")).applyInPandas(let_through, lines.schema)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Each row without the lines that it shares and is not the last to hold.

        A line whose key at least ``least_documents`` documents of the index
        hold stays only in the one with the largest id.  Returns ``row`` (a
        struct of the columns other than the text), ``n_lines``,
        ``n_dropped`` and ``text``.  A null or empty text has one empty line.
        Rows without an id are not counted as documents and lose shared
        lines; rows repeated under one id are treated alike.
        """
        identity = [F.xxhash64(F.col("doc_id").cast("long")).alias("_id"), F.xxhash64(whole_text()).alias("_text")]
        keys = F.transform(_lines(whole_text()), lambda x: _line_key(x, self.least_characters))
        # The hashes are taken before the lines are spread out, so no line carries its whole text along.
        lines = docs.select(*identity, keys.alias("keys")).select("_id", "_text", F.posexplode("keys").alias("place", "key"))
        lines = lines.filter("key is not null").select("_id", "_text", "place", "key.*")
        shared = self.counts.filter(F.col("n_docs") >= self.least_documents).select(*KEY, F.xxhash64("keep_id").alias("_keep"))
        lost = join_statistics(self._maybe_shared(lines), shared, KEY, "inner").filter("_id <> _keep")
        lost = lost.groupBy("_id", "_text").agg(F.collect_set("place").alias("dropped"))

        others = [c for c in docs.columns if c != "text"]
        rows = docs.select(F.struct(*others).alias("row"), whole_text().alias("text"), *identity).join(lost, ["_id", "_text"], "left")
        changed = F.col("dropped").isNotNull()
        return rows.select(
            "row",
            F.size(_lines(F.col("text"))).cast("long").alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
            F.when(changed, _without_lines(F.when(changed, F.col("text")), F.col("dropped"))).otherwise(F.col("text")).alias("text"),
        )
