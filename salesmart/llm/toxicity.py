"""Toxicity scores learnt from confirmed toxic examples and unlabelled text.

Only texts that somebody marked as toxic are trusted as examples; everything
else counts as unlabelled, since nobody has read most of it.  A linear
classifier is fitted in numpy to the non-negative positive-unlabelled risk:
the loss of unlabelled texts taken as harmless, less the share of it that the
toxic ones among them explain, never below zero.

Texts are described by the words and the word beginnings they contain, so
inflected forms of an insult count as the insult.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import hashed_sample, stored, whole_text

FEATURE_BITS = 22
WORD = re.compile(r"\w+")
KEPT_WORDS = 300_000


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature number, and the score of a text that has none of them."""

    bias: float
    weights: dict[int, float] = field(default_factory=dict)


def _word_features(word: str) -> tuple[int, ...]:
    """Numbers of a word and of its first four, five and six letters."""
    parts = {word + "$", *(word[:n] for n in (4, 5, 6) if len(word) >= n)}
    return tuple(zlib.crc32(p.encode("utf-8", "surrogatepass")) >> (32 - FEATURE_BITS) for p in parts)


class _Features(dict):
    """Features of words, worked out once per word while they fit."""

    def __init__(self, wanted=None):
        super().__init__()
        self.wanted = wanted

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = _word_features(word)
        if self.wanted is not None:
            found = tuple(f for f in found if f in self.wanted)
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = found
        return found

    def of(self, text: str) -> set[int]:
        return {f for word in set(WORD.findall(text.lower())) for f in self[word]}


def _choose_features(examples: DataFrame, least_z: float = 5.0, least_lift: float = 2.0) -> list[int]:
    """All features clearly more common in toxic than in unlabelled texts, in order."""
    sizes = {r["is_toxic"]: r["count"] for r in examples.groupBy("is_toxic").count().collect()}
    toxic, others = F.lit(float(sizes[True])), F.lit(float(sizes[False]))
    counts = examples.select("is_toxic", F.explode("features").alias("feature")).groupBy("feature")
    counts = counts.agg(F.count_if("is_toxic").alias("p"), F.count_if(~F.col("is_toxic")).alias("u"))
    p, u, both = F.col("p") / toxic, F.col("u") / others, (F.col("p") + F.col("u")) / (toxic + others)
    z = (p - u) / (F.sqrt(both * (1 - both) * (1 / toxic + 1 / others)) + 1e-9)
    return sorted(r["feature"] for r in counts.filter((p >= least_lift * u) & (z >= least_z)).select("feature").collect())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class _Table:
    """Texts as rows of 0/1 features and a last column of ones; only the places of the ones are held."""

    def __init__(self, found: list[np.ndarray], features: int):
        self.shape = len(found), features + 1
        self.row = np.repeat(np.arange(len(found)), [len(f) for f in found])
        self.column = np.concatenate([np.zeros(0, np.int64), *found]).astype(np.int64)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The weights of each text's features, added up."""
        return np.bincount(self.row, weights[self.column], self.shape[0]) + weights[-1]

    def mean(self, values: np.ndarray) -> np.ndarray:
        """For each feature, the values of the texts that have it, added up and divided by the number of all texts."""
        return np.append(np.bincount(self.column, values[self.row], self.shape[1] - 1), values.sum()) / self.shape[0]


def fit_weights(p: _Table, u: _Table, prior: float, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Weights (bias last) that minimise the non-negative risk of toxic texts ``p`` and unlabelled ones ``u`` by Adam steps."""
    w = np.zeros(p.shape[1])
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        sp, su = _sigmoid(p.sums(w)), _sigmoid(u.sums(w))
        as_harmless = su.mean() - prior * sp.mean()
        slope_p = p.mean(sp * (1 - sp))
        harmless = u.mean(su * (1 - su)) - prior * slope_p
        toxic = -prior * slope_p
        # Below zero the classifier has begun to learn single texts by heart: step back.
        slope = toxic + harmless + 1e-4 * w if as_harmless >= 0 else -harmless
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w = w - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, most_positive: int = 4000, most_unlabelled: int = 12000, class_prior: float | None = None
) -> ToxicityModel:
    """Fit the classifier on the documents outside the held-out fifth.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``doc_id`` and ``toxic`` of
    ``labels``.  Equal texts count once, so a much-copied one does not hide
    what the others have in common.  About ``most_positive`` toxic and
    ``most_unlabelled`` other texts are used.  The share of toxic texts is
    ``class_prior`` if given, else taken from all labelled ones; where only
    toxic texts are labelled, it is their share of all texts.  Without toxic
    examples every text scores 0.
    """
    learnt = labels.filter(~held_out() & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    learnt = learnt.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    if not learnt.agg(F.max("toxic")).first()[0]:
        return ToxicityModel(bias=-30.0)
    same = F.xxhash64(whole_text()).alias("same")
    known = docs.filter(~held_out() & F.col("doc_id").isNotNull()).select("doc_id", same).join(learnt, "doc_id", "left")
    texts = stored(known.groupBy("same").agg(F.max("toxic").alias("toxic"), F.max(F.struct("toxic", "doc_id"))["doc_id"].alias("doc_id")), "toxicity-texts")
    share, share_of_all = texts.agg(F.avg("toxic"), F.avg(F.coalesce("toxic", F.lit(0)))).first()
    if not share:
        return ToxicityModel(bias=-30.0)
    prior = class_prior or (share if share < 1 else share_of_all)
    toxic = hashed_sample(texts.filter("toxic = 1"), most_positive, "same").select("doc_id", "same", F.lit(True).alias("is_toxic"))
    others = hashed_sample(texts, most_unlabelled, "same").select("doc_id", "same", F.lit(False).alias("is_toxic"))
    chosen = F.broadcast(toxic.unionByName(others))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = _Features()
        for batch in batches:
            found = [np.array(sorted(features.of(t)), np.int32) for t in batch["text"]]
            yield pd.DataFrame({"is_toxic": batch["is_toxic"], "same": batch["same"], "features": found})

    sample = docs.select("doc_id", same, whole_text().alias("text")).join(chosen, ["doc_id", "same"]).select("is_toxic", "same", "text")
    examples = sample.mapInPandas(describe, "is_toxic boolean, same long, features array<int>").dropDuplicates(["is_toxic", "same"])
    examples = stored(examples, "toxicity-examples")
    features = np.array(_choose_features(examples), np.int32)
    if not len(features):
        return ToxicityModel(bias=float(np.log(prior / (1 - prior))) if prior < 0.5 else -1e-6)

    def telling(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = [np.flatnonzero(np.isin(features, f)).astype(np.int32) for f in batch["features"]]
            yield pd.DataFrame({"is_toxic": batch["is_toxic"], "places": places})

    # Only the places of each example's chosen features travel to the driver.
    rows = examples.select("is_toxic", "features").mapInPandas(telling, "is_toxic boolean, places array<int>").toPandas()
    p, u = (_Table(list(rows["places"][rows["is_toxic"] == kind]), len(features)) for kind in (True, False))
    weights = fit_weights(p, u, min(float(prior), 0.99))
    return ToxicityModel(float(weights[-1]), dict(zip(map(int, features), map(float, weights[:-1]), strict=True)))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a whole text; higher means more likely toxic."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = _Features(model.weights)
        for texts in batches:
            sums = [model.bias + sum(map(model.weights.__getitem__, features.of(t))) for t in texts]
            yield pd.Series(_sigmoid(np.array(sums, float)), dtype="float64")

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for each row.

    Null texts count as empty and get the score of a text without any known
    sign of toxicity.  Repeated rows are scored alike.
    """
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(whole_text(), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below one half, with their columns."""
    return docs.filter(toxicity_score(whole_text(), model) < 0.5)
