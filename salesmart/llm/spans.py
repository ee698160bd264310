"""Places of regular-expression matches in texts, as column expressions.

Spark can list the matches of a pattern and the pieces between them, but not
where they are.  Both lists together give the places: a match starts after all
pieces and matches before it.  The running sums are taken in blocks, so a text
with very many matches costs little more for each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_sums(values: Column) -> Column:
    """For each value of an array, the sum of those before it."""

    def total(block: Column) -> Column:
        return F.aggregate(block, F.lit(0).cast("long"), lambda a, x: a + x)

    def before(values: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int"))
        sums = F.transform(blocks, lambda b: total(F.slice(values, b * BLOCK + 1, BLOCK)))
        first = F.lit(0).cast("long")
        starts = F.aggregate(sums, F.array(first), lambda a, s: F.array_append(a, F.element_at(a, -1) + s))
        return let(
            starts,
            lambda starts: F.transform(
                values,
                lambda _, i: F.get(starts, F.floor(i / BLOCK).cast("int")) + total(F.slice(values, i - i % BLOCK + 1, i % BLOCK)),
            ),
        )

    return let(values, before)


def matches(text: Column, pattern: str, context: int = 0) -> Column:
    """The leftmost non-overlapping matches of a pattern, in order.

    An array of structs: ``start`` (code points from 0), ``text``, and up to
    ``context`` characters ``before`` and ``after``, which end at the next
    match.  The pattern must not match the empty text.
    """
    expression = F.lit(pattern)

    def place(found: Column) -> Column:
        def build(pieces: Column) -> Column:
            lengths = F.transform(found, lambda m, i: (F.length(m) + F.length(F.get(pieces, i))).cast("long"))
            return let(
                running_sums(lengths),
                lambda sums: F.transform(
                    found,
                    lambda m, i: F.struct(
                        (F.get(sums, i) + F.length(F.get(pieces, i))).alias("start"),
                        m.alias("text"),
                        F.right(F.get(pieces, i), F.lit(context)).alias("before"),
                        F.left(F.get(pieces, i + 1), F.lit(context)).alias("after"),
                    ),
                ),
            )

        return let(F.split(text, pattern, -1), build)

    return let(F.regexp_extract_all(text, expression, F.lit(0)), place)


def digest(spans: Column) -> Column:
    """``kind:start:end`` of each span in the order of start and rank, joined by commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def spans_of(found: Column, kind: str, rank: int) -> Column:
    """The places of matches as structs ``start``, ``end``, ``kind`` and ``rank``."""
    return F.transform(
        found,
        lambda m: F.struct(
            m["start"].cast("long").alias("start"),
            (m["start"] + F.length(m["text"])).cast("long").alias("end"),
            F.lit(kind).alias("kind"),
            F.lit(rank).alias("rank"),
        ),
    )


def without_overlap(added: Column, base: Column) -> Column:
    """The added spans that share no character with a base span."""
    return F.filter(added, lambda a: ~F.exists(base, lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"])))
