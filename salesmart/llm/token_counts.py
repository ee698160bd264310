"""Token counts of whole texts with a published tokenizer.

Texts are encoded in Arrow batches and only lengths come back.  A text is
split at blanks and line ends, which is safe for tokenizers that drop white
space: no token spans them.  The distinct pieces of a batch are encoded in
calls of about equal size in bytes, so one long text neither fills a call of
its own nor delays the others, and the counts of frequent pieces are kept
between batches up to a fixed number.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import whole_text

CALL_BYTES = 1 << 18
KEPT_PIECES = 400_000


def _encode_lengths(tokenizer, pieces: list[str]) -> Iterator[tuple[str, int]]:
    """The token count of each piece, encoded in calls of about CALL_BYTES."""
    call, size = [], 0
    for piece in pieces:
        call.append(piece)
        size += len(piece) + 8
        if size >= CALL_BYTES:
            yield from zip(call, map(len, tokenizer.encode_batch_fast(call, add_special_tokens=False)), strict=True)
            call, size = [], 0
    if call:
        yield from zip(call, map(len, tokenizer.encode_batch_fast(call, add_special_tokens=False)), strict=True)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text, for a tokenizer file that drops white space.

    The file must lie at the same path on every machine.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known: dict[str, int] = {}
        for texts in batches:
            counts = []
            for start in range(0, len(texts), 256):
                split = [t.replace("\n", " ").split(" ") for t in texts.iloc[start : start + 256]]
                new = set().union(*split).difference(known)
                if len(known) + len(new) > KEPT_PIECES:
                    known, new = {}, set().union(*split)
                known.update(_encode_lengths(tokenizer, sorted(new)))
                counts += [sum(map(known.__getitem__, pieces)) for pieces in split]
            yield pd.Series(counts, dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, UTF-8 bytes, tokens and whether the tokens exceed ``limit``, for each row.

    A null text counts as empty and has no tokens.  Repeated rows each get
    their own result, and other columns are not read.
    """
    text = whole_text(text_col)
    counted = docs.select(
        F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, tokenizer_path).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
