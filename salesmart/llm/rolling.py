"""Hashes of words and character runs of many texts at once, in numpy.

A polynomial hash modulo 2**64 has an odd base, whose powers can be inverted,
so the hash of any run of symbols is a difference of two prefix sums times one
inverse power.  Whole batches of texts are hashed without a loop over them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return table(BASE), table(pow(BASE, -1, 1 << 64))


def run_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of ``symbols[start:end]`` for each pair of ``starts`` and ``ends``."""
    power, inverse = _powers(1 << max(20, int(len(symbols)).bit_length()))
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * power[: len(symbols)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit hash over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_chunks(texts: pa.Array, most_texts: int = 1 << 15) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about CHUNK_BYTES: first row, end row, UTF-8 bytes, and where each text starts and ends."""
    if not len(texts):
        return
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, row + 1), row + most_texts, len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_shingles(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, and the number of the text that each is from.

    Words are what white space separates, compared as they are.  A text with
    fewer words has one run, of all its words; one without words has none.
    """
    solid = np.zeros(len(data) + 1, bool)
    solid[:-1] = data > 32
    before = np.zeros(len(data) + 1, bool)
    before[1:] = solid[:-1]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    starts = np.flatnonzero(solid & (~before | first))
    ends = np.flatnonzero(before & (~solid | first))
    hashes = run_hashes(data, starts, ends)
    text = np.searchsorted(bounds, starts, "right") - 1
    count = np.bincount(text, minlength=len(bounds) - 1)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    runs = np.zeros(len(hashes), np.uint64)
    place = np.arange(len(hashes)) - (np.cumsum(count) - count)[text]
    for k in range(words):
        inside = place + k < count[text]
        runs = runs * np.uint64(BASE) + np.where(inside, padded[k : k + len(hashes)], np.uint64(k))
    whole = (place + words <= count[text]) | (place == 0)
    return mix(runs[whole]), text[whole]
