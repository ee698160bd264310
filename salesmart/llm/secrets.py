"""Secret scans: credential formats, and character models of random strings.

Known formats are found by pattern.  Other secrets are told from ordinary
identifiers by two first-order Markov models of characters: one learnt from
the values that the known formats have shown to be secret, one from the words
and identifiers of texts without any.  A string counts as a secret when the
first model explains it better by a given log-likelihood ratio.

Everything runs as column expressions on the rows of the corpus; the models
are a table of fixed size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.spans import digest, let, matches, spans_of, without_overlap
from salesmart.llm.tables import hashed_sample, whole_text

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"

# Characters of the models: letters by case, all digits as one, all signs as one.
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = LETTERS + "0-"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of each pair of symbols, in thousandths; ``None`` when nothing was learnt."""

    ratios: tuple[int, ...] | None


def _folded(text: Column) -> Column:
    return F.translate(text, "123456789+/_=.", "000000000-----")


def _pairs(text: Column) -> Column:
    """Numbers of the pairs of neighbouring symbols in a string."""
    places = F.transform(F.split(_folded(text), ""), lambda c: F.instr(F.lit(SYMBOLS), c) - 1)
    places = F.filter(places, lambda p: p >= 0)
    return let(places, lambda p: F.transform(F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0))), lambda x, i: F.get(p, i) * len(SYMBOLS) + x))


def base_spans(text: Column) -> Column:
    """Assignments, access keys and hexadecimal strings, each leftmost and non-overlapping within its kind."""
    # The pattern takes values of any length first, so a short value still uses up its text.
    assign = F.filter(matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["text"], ASSIGN, 1)) >= 12)
    found = [spans_of(assign, "assign", 0), spans_of(matches(text, ACCESS), "access", 1), spans_of(matches(text, HEX), "hex", 2)]
    return F.when(text.rlike(f"{ASSIGN}|{ACCESS}|{HEX}"), F.concat(*found)).otherwise(F.filter(found[0], lambda _: F.lit(False)))


def train_randomness(docs: DataFrame, most_documents: int = 1000) -> RandomnessModel:
    """Learn both models from labelled samples.

    The secrets come from about ``most_documents`` texts that hold a known
    format, the ordinary strings from about as many others.  Without samples
    of either kind there is no model, and only known formats are found.
    """
    text = F.col("text")
    known = text.rlike(f"{ASSIGN}|{ACCESS}|{HEX}")
    texts = docs.select("doc_id", whole_text().alias("text"))
    secret = hashed_sample(texts.filter(known), most_documents, "doc_id")
    values = F.concat(F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(1)), F.regexp_extract_all("text", F.lit(f"{ACCESS}|{HEX}"), F.lit(0)))
    plain = hashed_sample(texts, most_documents, "doc_id").filter(~known)
    words = F.regexp_extract_all("text", F.lit("[A-Za-z0-9+/_=-]{5,}"), F.lit(0))
    samples = secret.select(F.lit(True).alias("secret"), F.explode(F.filter(values, lambda v: F.length(v) >= 12)).alias("value"))
    samples = samples.union(plain.select(F.lit(False).alias("secret"), F.explode(words).alias("value")))
    pairs = samples.select("secret", F.explode(_pairs(F.col("value"))).alias("pair"))
    counts = {(r["secret"], r["pair"]): r["count"] for r in pairs.groupBy("secret", "pair").count().collect()}
    if len({secret for secret, _ in counts}) < 2:
        return RandomnessModel(None)
    size = len(SYMBOLS)

    def log_share(secret: bool, pair: int) -> float:
        row = sum(counts.get((secret, pair - pair % size + k), 0) for k in range(size))
        return math.log((counts.get((secret, pair), 0) + 0.5) / (row + 0.5 * size))

    return RandomnessModel(tuple(round(1000 * (log_share(True, p) - log_share(False, p))) for p in range(size * size)))


def random_spans(text: Column, model: RandomnessModel, least_ratio: float = 15.0) -> Column:
    """Strings of at least 16 characters that look random by the log-likelihood ratio."""
    if model.ratios is None:
        return F.filter(spans_of(matches(text, CANDIDATE), "random", 3), lambda _: F.lit(False))
    ratios = F.lit(list(model.ratios))

    def ratio(value: Column) -> Column:
        return F.aggregate(_pairs(value), F.lit(0).cast("long"), lambda total, pair: total + F.get(ratios, pair))

    return spans_of(F.filter(matches(text, CANDIDATE), lambda m: ratio(m["text"]) >= int(1000 * least_ratio)), "random", 3)


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """``doc_id``, ``base`` and ``added`` spans (start, end, kind, rank) of each row's whole text.

    Added spans do not overlap those of known formats.  A null text counts as
    empty and has none; repeated rows are each searched.
    """
    found = docs.select("doc_id", whole_text().alias("text"))
    found = found.select("doc_id", base_spans(F.col("text")).alias("base"), random_spans(F.col("text"), model).alias("added"))
    return found.select("doc_id", "base", without_overlap(F.col("added"), F.col("base")).alias("added"))


def span_report(found: DataFrame, counted: tuple[str, ...]) -> DataFrame:
    """Spans as text: a count of each base kind, the base spans' SHA-256, and all spans."""

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, counted), F.sha2(digest(F.col("base")), 256).alias("base_sha256"), digest(F.concat("base", "added")).alias("spans"))
