"""Token ids of documents as ORC files that can be read by stripe and searched by document.

Each row of the files is one document: its id, the number and the CRC-32 of
its token ids, and the ids themselves.  ORC stores the ids with its run-length
encoding of integers.  Documents lie in ascending order of their id, so the
row indexes (least and greatest id of every thousand rows) and the Bloom
filters let a search skip almost all files, stripes and row groups, while a
full read takes stripes in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.ordering import running_totals
from salesmart.llm.pieces import PieceValues, byte_level_tokens, encode_pieces
from salesmart.llm.tables import whole_text

ROW_GROUP = 1000  # documents per entry of the row index
BATCH_BYTES = 8 << 20
KEPT_BYTES = 96 << 20  # of pieces with their ids, in each Python worker
CONTENT = "n_tokens long, ids_crc32 long, token_ids array<int>"


def _batches(ids: pa.Array, encoded: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
    """Record batches of documents and their encoded ids, cut by size."""
    start, held, size = 0, [], 0

    def batch() -> pa.RecordBatch:
        counts = np.array([len(x) // 4 for x in held], np.int64)
        ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(held), "<i4"), pa.int32())
        sums = pa.array([zlib.crc32(x) for x in held], pa.int64())
        lists = pa.ListArray.from_arrays(pa.array(ends), values)
        return pa.RecordBatch.from_arrays([ids.slice(start, len(held)), pa.array(counts), sums, lists], ["doc_id", "n_tokens", "ids_crc32", "token_ids"])

    for one in encoded:
        held.append(one)
        size += len(one)
        if size >= BATCH_BYTES:
            yield batch()
            start, held, size = start + len(held), [], 0
    if held:
        yield batch()


@lru_cache(maxsize=1)
def _piece_ids(tokenizer_path: str, changed_ns: int) -> PieceValues:
    """The ids of pieces by a tokenizer file, kept for all tasks of a Python worker until the file changes."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    lengths = np.array([len(t) for t in byte_level_tokens(tokenizer)])

    def ids(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    return PieceValues(lambda new: encode_pieces(new, ids, lengths), KEPT_BYTES)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts with a byte-level tokenizer file and write their ids, ``end_id`` last, to ``path``.

    A null or empty text has only the end id.  Rows without an id come first;
    rows with equal ids are ordered by number of tokens, then by checksum.
    Special tokens inside a text are encoded as the tokenizer does by default.
    ``path`` must not exist yet; the tokenizer file must lie at the same path
    on every machine.
    """
    last = np.array([end_id], "<i4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _piece_ids(tokenizer_path, os.stat(tokenizer_path).st_mtime_ns)
        for batch in batches:
            texts = (text.as_py() for text in batch.column(1))
            yield from _batches(batch.column(0), (b"".join([*found, last]) for found in pieces.of(texts)))

    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    encoded = rows.repartitionByRange("doc_id").mapInArrow(encode, f"doc_id {id_type}, {CONTENT}")
    options = {"orc.create.index": "true", "orc.row.index.stride": str(ROW_GROUP), "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01"}
    encoded.sortWithinPartitions("doc_id", "n_tokens", "ids_crc32").write.options(**options).orc(path)


def read_token_files(spark: SparkSession, path: str, id_type: T.DataType | str = "long") -> DataFrame:
    """The documents of token files.  A filter on ``doc_id`` reads only row groups that may hold it."""
    name = id_type if isinstance(id_type, str) else id_type.simpleString()
    return spark.read.schema(f"doc_id {name}, {CONTENT}").orc(path)


def token_ranges(files: DataFrame) -> DataFrame:
    """Where each document lies in the row of all token ids: its id, start, length and checksum.

    Length and checksum come from the ids as read.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            ends = lists.offsets.to_numpy()
            values = memoryview(np.ascontiguousarray(lists.values.to_numpy(), "<i4")).cast("B")
            sums = [zlib.crc32(values[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            counts = pa.array(np.diff(ends).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, pa.array(sums, pa.int64())], ["doc_id", "n_tokens", "ids_crc32"])

    id_type = files.schema["doc_id"].dataType.simpleString()
    found = files.select("doc_id", "token_ids").mapInArrow(measure, f"doc_id {id_type}, n_tokens long, ids_crc32 long")
    placed = running_totals(found, [], ["doc_id", "n_tokens", "ids_crc32"], "n_tokens", "start", "all_tokens")
    return placed.select("doc_id", "start", "n_tokens", "ids_crc32")
