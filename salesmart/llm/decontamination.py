"""Benchmark decontamination by q-gram filtering and banded alignment.

A benchmark item is cut into overlapping passages.  A passage of ``m``
characters that occurs in a text with at most ``k`` edits shares at least
``m - q + 1 - k * q`` q-grams with it, all near one diagonal (text position
less passage position).  Shared q-grams are therefore counted in overlapping
diagonal bands; only bands that reach the bound are kept, and an alignment
within the band counts the edits of each.

Every text is searched whole, where it lies: only the benchmark travels.  It
is sent in blocks of bounded size, one pass over the texts each, so it may be
of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.rolling import run_hashes
from salesmart.llm.tables import whole_text

Q = 9
PASSAGE, STRIDE = 60, 10  # characters; a copied part of an item is found if it is as long as both together
WHOLE = 2 * PASSAGE  # items up to this length are also searched for in one piece, where more edits may lie close together
EDIT_SHARE = 0.08
BLOCK_CHARACTERS = 1_500_000
CHUNK_CHARACTERS = 1 << 20
FILTER_BITS = 22
ONE_EDIT = 1 << 20


def _symbols(text: str) -> np.ndarray:
    """Code points, with letters A to Z in lower case and white space as blanks."""
    c = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    c[(c >= 65) & (c <= 90)] += 32
    c[(c >= 9) & (c <= 13)] = 32
    return c


def align(passages: np.ndarray, lengths: np.ndarray, regions: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewest edits that turn each passage into a part of its region, and where that part starts and ends.

    Cell ``d`` of a row stands for the diagonal ``d``, of which there are
    ``width``.  A value holds the edits above ``ONE_EDIT`` and the start below.
    """
    steps = np.arange(width, dtype=np.int64) * ONE_EDIT
    cost = np.tile(np.arange(width, dtype=np.int64), (len(passages), 1))
    best = cost.copy()
    for i in range(passages.shape[1]):
        differs = regions[:, i : i + width] != passages[:, i, None]
        new = cost + differs * ONE_EDIT
        new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + ONE_EDIT)
        cost = np.minimum.accumulate(new - steps, axis=1) + steps
        best = np.where((lengths == i + 1)[:, None], cost, best)
    last = best.argmin(axis=1)
    value = best[np.arange(len(best)), last]
    return value // ONE_EDIT, value % ONE_EDIT, lengths + last


class PassageIndex:
    """The passages of a block of benchmark items, by q-gram.  An item without an id is one of its own."""

    def __init__(self, items: list[tuple[int | None, str]]):
        # Items go by their place in the list; texts that share an id are one item.
        first_place: dict[int, int] = {}
        places = [place if item is None else first_place.setdefault(item, place) for place, (item, _) in enumerate(items)]
        self.ids = pd.array([item for item, _ in items], "Int64")
        cuts = [(place, _symbols(text)) for place, (_, text) in zip(places, items, strict=True) if text and len(text) >= Q]
        passages = []
        for item, symbols in cuts:
            last = max(0, len(symbols) - PASSAGE)
            passages += [(item, symbols[s : s + PASSAGE]) for s in sorted({*range(0, last, STRIDE), max(0, last - PASSAGE), last})]
            if PASSAGE < len(symbols) <= WHOLE:
                passages.append((item, symbols))
        self.items = np.array([item for item, _ in passages], np.int64)
        self.lengths = np.array([len(p) for _, p in passages], np.int64)
        self.edits = np.minimum((self.lengths * EDIT_SHARE).astype(np.int64), (self.lengths - Q) // Q)
        self.least = self.lengths - Q + 1 - self.edits * Q
        self.symbols = np.zeros((len(passages), WHOLE), np.uint32)
        for row, (_, p) in enumerate(passages):
            self.symbols[row, : len(p)] = p
        if not passages:
            return
        joined = np.concatenate([p for _, p in passages])
        first = np.cumsum(self.lengths) - self.lengths
        passage = np.repeat(np.arange(len(passages)), self.lengths - Q + 1)
        place = np.concatenate([np.arange(n - Q + 1) for n in self.lengths])
        grams = run_hashes(joined, first[passage] + place, first[passage] + place + Q)
        order = np.argsort(grams, kind="stable")
        self.passage, self.place = passage[order], place[order]
        self.grams, self.starts, self.counts = np.unique(grams[order], return_index=True, return_counts=True)
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.known[self.grams >> np.uint64(64 - FILTER_BITS)] = True

    def search(self, texts: list[str]) -> pd.DataFrame:
        """``row``, ``item_id``, ``start``, ``end`` and ``edits`` of the passages found in a list of texts."""
        found, begin, size = [], 0, 0
        for row, text in enumerate(texts):
            size += len(text)
            if size >= CHUNK_CHARACTERS or row == len(texts) - 1:
                found.append(self._search(texts[begin : row + 1]).assign(row=lambda f, begin=begin: f["row"] + begin))
                begin, size = row + 1, 0
        found = pd.concat(found) if found else self._search([])
        return found.assign(item_id=self.ids[found["item_id"].to_numpy()])

    def _search(self, texts: list[str]) -> pd.DataFrame:
        # The gap keeps the diagonals of one text apart from those of the next.
        gap = 4 * WHOLE
        symbols = _symbols(("\0" * gap).join(["", *texts, ""])) if len(self.items) and texts else np.zeros(0, np.uint32)
        names = ["row", "item_id", "start", "end", "edits"]
        none = pd.DataFrame({n: np.zeros(0, np.int64) for n in names})
        if len(symbols) < Q:
            return none
        at = np.arange(len(symbols) - Q + 1)
        grams = run_hashes(symbols, at, at + Q)
        at = np.flatnonzero(self.known[grams >> np.uint64(64 - FILTER_BITS)])
        slot = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        real = self.grams[slot] == grams[at]
        at, slot = at[real], slot[real]
        counts = self.counts[slot]
        entry = np.repeat(self.starts[slot] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        passage, place = self.passage[entry], self.place[entry]
        diagonal = np.repeat(at, counts) - place
        regions = []
        for shift in (0, 1):  # bands of twice the edits, overlapping by half
            half = self.edits[passage] + 1
            band = (diagonal + shift * half) // (2 * half)
            key = (passage * (len(symbols) + 1) + band) * WHOLE + place
            shared, n = np.unique(np.unique(key) // WHOLE, return_counts=True)
            full = n >= self.least[shared // (len(symbols) + 1)]
            p, band = np.divmod(shared[full], len(symbols) + 1)
            regions.append(np.stack([p, band * 2 * (self.edits[p] + 1) - shift * (self.edits[p] + 1)], axis=1))
        regions = np.unique(np.concatenate(regions), axis=0)
        if not len(regions):
            return none
        p, low = regions.T
        most = int(self.edits.max())
        low = np.clip(low - most, 0, None)
        width = 4 * most + 4
        padded = np.concatenate([symbols, np.zeros(WHOLE + width, np.uint32)])
        text_start = np.cumsum([gap, *(len(t) + gap for t in texts)])[:-1]
        out = []
        for a in range(0, len(p), 2048):
            part, start = p[a : a + 2048], low[a : a + 2048]
            cells = padded[start[:, None] + np.arange(WHOLE + width)]
            edits, first, last = align(self.symbols[part], self.lengths[part], cells, width)
            row = np.searchsorted(text_start, start + first, "right") - 1
            row = np.where(row < 0, 0, row)
            good = edits <= self.edits[part]
            columns = [row, self.items[part], start + first - text_start[row], start + last - text_start[row], edits]
            out.append(pd.DataFrame(dict(zip(names, columns, strict=True)))[good])
        out = pd.concat(out)
        return out.groupby(["row", "item_id"], as_index=False).agg(start=("start", "min"), end=("end", "max"), edits=("edits", "sum")) if len(out) else none


def _indexes(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """The benchmark in blocks of at most about BLOCK_CHARACTERS."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARACTERS) or 1
    for block in range(blocks):
        mine = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block
        yield PassageIndex([tuple(r) for r in items.filter(mine).collect()])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which benchmark items each document holds, and where.

    Returns a row for each row of ``docs`` and item found in it: ``doc_id``,
    ``item_id``, ``start`` and ``end`` (code points), and ``edits`` (summed
    over the passages found).  An item without an id is found like any other,
    with a null ``item_id``.  Null texts count as empty.  Items of fewer than
    ``Q`` characters are too short to be told from ordinary text and are not
    searched for; without items the result is empty.
    """
    shape = "doc_id long, item_id long, start long, end long, edits long"
    result = None
    for index in _indexes(benchmark):
        sent = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = sent.value.search(list(batch["text"]))
                ids = batch["doc_id"].astype("Int64").array[found["row"].to_numpy()]
                yield found.assign(doc_id=ids)[["doc_id", "item_id", "start", "end", "edits"]]

        found = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInPandas(search, shape)
        result = found if result is None else result.union(found)
    return result


def _is_clean(text: Column, index: Broadcast) -> Column:
    """Whether a text holds no passage of a block of the benchmark."""

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        out = np.ones(len(texts), bool)
        out[index.value.search(list(texts))["row"].to_numpy()] = False
        return pd.Series(out)

    return clean(text)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns."""
    for index in _indexes(benchmark):
        docs = docs.filter(_is_clean(whole_text(), docs.sparkSession.sparkContext.broadcast(index)))
    return docs
