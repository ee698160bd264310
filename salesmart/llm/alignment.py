"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text into tokens, known by the byte offsets where they
end.  Offsets where a token of either ends cut the text into groups; tokens
whose bytes overlap are linked.  The common offsets are found by a galloping
intersection: each end in the shorter list is searched for in the longer one,
by steps that double and then by halving.  The ranks found on the way say
which tokens overlap.

Texts are worked on in pieces between which both tokenizers always end a token
(see :mod:`salesmart.llm.pieces`), each distinct piece once.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.pieces import BOUNDARY, PieceValues, byte_ends, byte_level_tokens, calls
from salesmart.llm.tables import join_statistics, stored, whole_text

BATCH_LINKS = 1 << 20
BROADCAST_PAIRS = 1_000_000  # about 50 MB once broadcast
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"

c = F.col


def gallop(shorter: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value of an ascending list: how many values of the longer one are less, and whether one is equal.

    All searches run at once.  Each starts at the value's own share of the
    list and goes up or down in doubling steps, then halves what it enclosed.
    """
    size = len(longer)
    fenced = np.concatenate([[-1], longer, [np.iinfo(np.int64).max]])
    high = np.arange(len(shorter)) * size // max(len(shorter), 1) + 1
    low = high - 1
    step = 1
    while (above := fenced[low] >= shorter).any():
        low = np.where(above, np.maximum(low - step, 0), low)
        step *= 2
    step = 1
    while (below := fenced[high] < shorter).any():
        high = np.where(below, np.minimum(high + step, size + 1), high)
        step *= 2
    while (high - low > 1).any():
        middle = (low + high) // 2
        less = fenced[middle] < shorter
        low, high = np.where(less, middle, low), np.where(less, high, middle)
    return low, fenced[high] == shorter


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and groups of two tokenizations of the same bytes, given where their tokens end.

    The first two arrays are the positions of linked tokens, whose byte ranges
    overlap.  The other two say how many tokens of each lie up to the end of
    each group, an offset where both end a token.
    """
    if len(a_ends) > len(b_ends):
        b, a, to_b, to_a = align(b_ends, a_ends)
        return a, b, to_a, to_b
    ranks, common = gallop(a_ends, b_ends)
    # A token overlaps those between the rank of the end before it and that of its own end.
    first = np.concatenate([[0], (ranks + common)[:-1]])
    times = ranks + 1 - first
    a = np.repeat(np.arange(len(a_ends)), times)
    b = np.arange(len(a)) + np.repeat(first - np.cumsum(times) + times, times)
    return a, b, np.flatnonzero(common) + 1, ranks[common] + 1


def _describe(call: list[str], a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, names: list[str]) -> Iterator[tuple]:
    """Counts, groups and linked id pairs of each piece of a call, given the ids and ends of its tokens.

    ``names`` holds each id as text, followed by a comma, a bar and a semicolon in turn.
    """
    link_a, link_b, to_a, to_b = align(a_ends, b_ends)
    pairs = (b[link_b] << 32 | a[link_a]).tobytes()
    # The tokens of a group stand together: first those of A, then those of B.
    a_group = np.searchsorted(to_a, np.arange(len(a)), "right")
    b_group = np.searchsorted(to_b, np.arange(len(b)), "right")
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.concatenate([[0], to_b])[a_group]] = 3 * a
    codes[np.arange(len(b)) + to_a[b_group]] = 3 * b
    codes[to_a + np.concatenate([[0], to_b[:-1]]) - 1] += 1
    codes[to_a + to_b - 1] += 2
    shown = [names[code] for code in codes.tolist()]

    ends = byte_ends(call)
    counts = [np.searchsorted(x, ends) + 1 for x in (a_ends, b_ends, a_ends[to_a - 1])]
    n_a = n_b = n_groups = 0
    for next_a, next_b, next_groups in zip(*(x.tolist() for x in counts), strict=True):
        # A group of m and n tokens has m + n - 1 links.
        links = pairs[8 * (n_a + n_b - n_groups) : 8 * (next_a + next_b - next_groups)]
        yield next_a - n_a, next_b - n_b, next_groups - n_groups, "".join(shown[n_a + n_b : next_a + next_b]), links
        n_a, n_b, n_groups = next_a, next_b, next_groups


def _piece_tokens(model) -> list[bytes]:
    """The bytes of each id of a sentence-piece model."""
    found = []
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        found.append(bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return found


def _aligner(byte_path: str, piece_path: str) -> PieceValues:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(byte_path), SentencePieceProcessor(model_file=piece_path)
    first.no_truncation()
    first.no_padding()
    first.encode_special_tokens = True
    a_bytes, b_bytes = byte_level_tokens(first), _piece_tokens(second)
    if any(len(BOUNDARY.split(token.decode(errors="replace"))) > 1 for token in b_bytes):
        raise ValueError(f"{piece_path} has tokens that hold a word and a blank after it")
    a_lengths, b_lengths = np.array([*map(len, a_bytes)]), np.array([*map(len, b_bytes)])
    names = [f"{i}{mark}" for i in range(max(len(a_bytes), len(b_bytes))) for mark in ",|;"]
    # The model puts a blank before each text.  A word put there takes it, and is cut off again.
    lead = len(second.encode("a"))

    def derive(pieces: list[str]) -> Iterator[tuple | None]:
        for call in calls(pieces):
            yield from describe(call)

    def describe(call: list[str]) -> Iterator[tuple | None]:
        text = "".join(call)
        a = first.encode_batch_fast([text], add_special_tokens=False)[0].ids
        b = second.encode("a" + text)[lead:]
        if b"".join([a_bytes[i] for i in a]) == text.encode() == b"".join([b_bytes[i] for i in b]):
            a, b = np.array(a, np.int64), np.array(b, np.int64)
            yield from _describe(call, a, b, np.cumsum(a_lengths[a]), np.cumsum(b_lengths[b]), names)
        elif len(call) > 1:
            for piece in call:
                yield from describe([piece])
        else:  # the tokens do not spell the piece
            yield None

    return PieceValues(derive)


def _summary(pieces: list[tuple | None]) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
    """What the pieces of one text come to; nothing if one of them is not spelt by its tokens."""
    if not pieces or None in pieces:
        pieces = [(0, 0, 0, "", b"")]
    n_a, n_b, n_groups, groups, pairs = zip(*pieces, strict=True)
    distinct, times = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_counts=True)
    return sum(n_a), sum(n_b), sum(n_groups), "".join(groups)[:-1], distinct, times


def _batch(ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    n_a, n_b, n_groups, groups, pairs, times = zip(*rows, strict=True)
    ends = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in pairs])]).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x), t)) for x, t in ((pairs, pa.int64()), (times, pa.int32()))]
    counts = [pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups, [int(x.sum()) for x in times])]
    return pa.RecordBatch.from_arrays([ids, *counts, pa.array(groups, pa.string()), *lists], ["doc_id", *[x.split()[0] for x in ALIGNED.split(", ")]])


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level tokenizer file (A) and a sentence-piece model (B) over each text.

    Both see the text with a blank before it; special tokens inside it are
    plain text.  ``groups`` lists the token ids as ``a1,a2|b1;a3|b2,b3``;
    ``pairs`` holds each linked pair of ids once (B's id times 2**32 plus A's)
    and ``times`` how often.  Null and empty texts, and texts that either
    tokenizer changes, have no tokens.  Repeated rows each have a result.
    Both files must lie at the same paths on every machine.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_path, piece_path)
        for batch in batches:
            start, rows, size = 0, [], 0
            texts: Iterable[str] = (f" {t}" if (t := text.as_py()) else "" for text in batch.column(1))
            for pieces in aligner.of(texts):
                rows.append(_summary(pieces))
                size += rows[-1][0] + rows[-1][1] + 1
                if size >= BATCH_LINKS:
                    yield _batch(batch.column(0).slice(start, len(rows)), rows)
                    start, rows, size = start + len(rows), [], 0
            if rows:
                yield _batch(batch.column(0).slice(start, len(rows)), rows)

    selected = docs.select(c(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    return selected.mapInArrow(run, f"doc_id {selected.schema['doc_id'].dataType.simpleString()}, {ALIGNED}")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """How many links of all texts hold each pair of ids, and whether no other A id has more with the same B id."""
    counts = aligned.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(c("pairs").alias("pair")).agg(F.sum("times").alias("count"))
    most = counts.groupBy(F.shiftright("pair", 32).alias("b")).agg(F.max("count").alias("most"))
    return counts.join(most, F.shiftright("pair", 32) == c("b")).select("pair", "count", (c("count") == c("most")).alias("best"))


def rate_links(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Replace each text's pairs by ``n_best``, its links that are the most common for their B id, and ``count_sum``.

    The table of counted pairs is broadcast while it has at most
    ``broadcast_pairs`` rows; a larger one is joined by shuffling.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = stored(count_pairs(rows), "pair-counts")
    links = rows.select("_row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    rated = links.join(F.broadcast(counts), "pair") if counts.count() <= broadcast_pairs else join_statistics(links, counts, ["pair"])
    sums = rated.groupBy("_row").agg(
        F.sum(F.when(c("best"), c("times")).otherwise(0)).alias("n_best"), F.sum(c("times") * c("count")).alias("count_sum")
    )
    found = rows.drop("pairs", "times").join(sums, "_row", "left").drop("_row")
    return found.withColumns({name: F.coalesce(name, F.lit(0).cast("long")) for name in ("n_best", "count_sum")})
