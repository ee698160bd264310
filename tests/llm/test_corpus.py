"""Token counts, toxicity, decontamination, mixing and the pipeline.  All texts here are made up for the tests."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import toxicity
from salesmart.llm.decontamination import PassageIndex, align, drop_contaminated, find_benchmark_passages
from salesmart.llm.mixing import mix_sources, poisson_count, repetition_rates
from salesmart.llm.rolling import CHUNK_BYTES
from salesmart.llm.token_counts import count_tokens

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, rate double"


def frame(spark, rows):
    """Documents from (id, text, source), with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 0.5, 0.5) for i, t, s in rows], DOCS)


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["the", "on", "er", "ti", "an", "sh", "re"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_token_counts_are_those_of_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", None, "Hello, World!  it's", "a\x1cb c d\r\n\te", "<|endoftext|> x<|startoftext|>y", "é ́ İΣς", "x" * 20_000, "😀 1234", prose(1, 5000)]
    got = {r["doc_id"]: r for r in count_tokens(frame(spark, [(i, t, "s") for i, t in enumerate(texts)]), path).collect()}
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (got[i]["n_tokens"], got[i]["n_bytes"], got[i]["over_limit"]) == (n, len((text or "").encode()), n > 2048)


def test_toxicity_is_learnt_from_toxic_examples_alone(spark):
    rng = random.Random(7)
    rows = []
    for i in range(1500):
        toxic = i % 8 == 0
        insults = [rng.choice(["zonk", "blarg", "frumph"]) + rng.choice(["", "s", "ing"]) for _ in range(3)] if toxic else []
        rows.append((i, " ".join([prose(i, 60), *insults]), toxic))
    docs = frame(spark, [(i, t, "s") for i, t, _ in rows] + [(9000, None, "s"), (9001, "", "s"), (None, "zonk blarg frumphs zonks", "s")])
    labels = spark.createDataFrame([(i, 1, int(t)) for i, _, t in rows if i % 3], "doc_id long, quality int, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    held = [(got[i]["predicted"], int(t)) for i, _, t in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(got[i]["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, _, _ in rows)
    assert np.mean([p == t for p, t in held]) >= 0.98
    assert got[9000]["predicted"] == got[9001]["predicted"] == 0 and got[None]["predicted"] == 1
    assert {r["doc_id"] for r in toxicity.drop_toxic(docs, model).collect()} == {i for i, r in got.items() if r["score"] < 0.5}


def test_a_much_copied_toxic_text_does_not_hide_the_others(spark):
    copied = " ".join(f"{k:03d}copied" for k in range(240))
    rows = [(i, prose(i, 40) + (f" zonk blarg{i % 3}" if i % 8 == 0 else ""), int(i % 8 == 0)) for i in range(1200)]
    rows += [(2000 + i, copied, 1) for i in range(600)]
    docs = frame(spark, [(i, t, "s") for i, t, _ in rows])
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 5 < 2], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs.filter("doc_id < 2000"), toxicity.train_toxicity(docs, labels)).collect()
    assert np.mean([r["predicted"] == (r["doc_id"] % 8 == 0) for r in scored]) >= 0.99


def test_toxic_labels_alone_do_not_make_clean_texts_toxic(spark):
    rows = [(i, prose(i, 40) + (f" zonk blarg{i % 3}" if i % 8 == 0 else "")) for i in range(1200)]
    docs = frame(spark, [(i, t, "s") for i, t in rows])
    labels = spark.createDataFrame([(i, 1) for i, _ in rows if i % 8 == 0 and i % 7 < 5], "doc_id long, toxic int")
    for prior in (None, 0.125):
        scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels, class_prior=prior)).collect()
        assert np.mean([r["predicted"] == (r["doc_id"] % 8 == 0) for r in scored]) >= 0.98


def test_without_labels_nothing_is_toxic(spark):
    model = toxicity.train_toxicity(frame(spark, [(1, "a", "s")]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(frame(spark, [(1, "a", "s")]), model).first()["score"] < 1e-6


def edited(text: str, share: float, seed: int) -> str:
    rng, out = random.Random(seed), list(text)
    for at in rng.sample(range(len(out)), int(share * len(out))):
        out[at] = rng.choice(["", "q", out[at] + "z"])
    return "".join(out)


def test_benchmark_items_without_an_id_and_with_a_repeated_id_are_found(spark):
    texts = [prose(700 + k, 40) for k in range(4)]
    benchmark = spark.createDataFrame([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])], "item_id long, text string")
    docs = frame(spark, [(k, f"{prose(k, 50)} {text} {prose(k + 20, 50)}", "s") for k, text in enumerate(texts)] + [(9, " ".join(texts), "s"), (10, prose(99, 200), "s")])
    found = [(r["doc_id"], r["item_id"]) for r in find_benchmark_passages(docs, benchmark).collect()]
    assert Counter(found) == Counter([(0, None), (1, None), (2, 7), (3, 7), (9, None), (9, None), (9, 7)])
    assert [r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()] == [10]


def test_passages_are_found_with_edits_and_clean_texts_are_not(spark):
    items = [(k, prose(1000 + k, 30 + 10 * k)) for k in range(6)] + [(90, "tiny"), (91, None)]
    rows = [(k, prose(k, 200) + " " + edited(items[k][1], 0.04, k).upper() + " " + prose(50 + k, 100), "s") for k in range(6)]
    rows += [(10 + k, prose(200 + k, 400), "s") for k in range(30)] + [(50, None, "s"), (51, "", "s"), (52, items[0][1], "s")]
    rows.append((53, prose(60, CHUNK_BYTES // 8) + " " + items[5][1], "s"))
    docs, benchmark = frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in find_benchmark_passages(docs, benchmark).collect()}
    assert set(got) == {*((k, k) for k in range(6)), (52, 0), (53, 5)}
    assert (got[52, 0]["start"], got[52, 0]["end"], got[52, 0]["edits"]) == (0, len(items[0][1]), 0)
    text = dict((i, t) for i, t, _ in rows)[53]
    assert text[got[53, 5]["start"] : got[53, 5]["end"]] == items[5][1]
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {*range(10, 40), 50, 51}
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0


def test_excerpts_of_a_long_item_are_found_at_every_offset():
    item = prose(5000, 70)
    parts = [item.split()[at : at + n] for n in (15, 20, 30) for at in range(70 - n + 1)]
    texts = [" ".join([prose(k, 20), *part, prose(900 + k, 20)]) for k, part in enumerate(parts)]
    found = PassageIndex([(1, item)]).search([*texts, prose(6000, 500)])
    assert set(found["row"]) == set(range(len(parts)))


def fewest_edits(passage: str, region: str) -> int:
    """Plain dynamic programme: the passage against any part of the region."""
    row = [0] * (len(region) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(region, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_alignment_is_exact_within_its_band():
    rng = random.Random(8)
    for seed in range(40):
        passage = "".join(rng.choices("abc", k=30))
        region = "".join(rng.choices("abc", k=6)) + edited(passage, 0.1, seed)
        region = (region + "".join(rng.choices("abc", k=60)))[: 30 + 13]
        codes = [np.frombuffer(t.encode("utf-32-le"), np.uint32)[None] for t in (passage, region + "\0" * 0)]
        edits, start, end = align(codes[0], np.array([30]), np.concatenate([codes[1], np.zeros((1, 1), np.uint32)], axis=1), 14)
        assert edits[0] == fewest_edits(passage, region)
        assert fewest_edits(passage, region[start[0] : end[0]]) == edits[0]


def test_poisson_counts_have_the_right_distribution(spark):
    ids = spark.range(20000)
    for mean in (0.3, 2.0, 50.0):
        counts = [r[0] for r in ids.withColumn("m", ids.id * 0 + mean).selectExpr("id", "m").select(poisson_count(_col("m"), _col("id"))).collect()]
        assert np.mean(counts) == pytest.approx(mean, rel=0.03) and np.var(counts) == pytest.approx(mean, rel=0.06)


def _col(name):
    from pyspark.sql import functions as F

    return F.col(name)


def test_mixture_has_the_target_shares_and_is_repeatable(spark):
    rows = [(i, f"t{i}", "big" if i % 10 else "small") for i in range(6000)] + [(9999, "none", None)]
    docs = frame(spark, rows)
    mixed = mix_sources(docs, {"big": 3, "small": 1, "absent": 5}, total=8000)
    assert mixed.columns == docs.columns
    first = [r["doc_id"] for r in mixed.collect()]
    sources = Counter("small" if i % 10 == 0 else "big" for i in first)
    assert sources["big"] == pytest.approx(6000, rel=0.05) and sources["small"] == pytest.approx(2000, rel=0.07)
    assert 9999 not in first and first != sorted(first)
    assert sorted(first) == sorted(r["doc_id"] for r in mix_sources(docs.repartition(7), {"big": 3, "small": 1}, total=8000).collect())
    assert {r["source"] for r in repetition_rates(docs).collect()} == {"big", "small", ""}
    assert mix_sources(docs.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, scratch):
    import corpus_pipeline

    clean = [(i, prose(i, 80), f"s{i % 3}") for i in range(200)]
    item = prose(999, 40)
    rows = [*clean, (300, clean[5][1], "s1"), (301, clean[6][1] + " more", "s1"), (302, prose(77, 50) + " " + item, "s2"), (303, None, "s0")]
    frame(spark, rows).drop("score", "rate").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns, name
    expected = ({i for i, _, _ in clean} - {5, 6}) | {300, 301, 303}
    assert {r["doc_id"] for r in kept.collect()} == expected
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()} <= expected
