"""Exact, near-duplicate and line deduplication against brute force over small made-up texts."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import exact_dedup, line_dedup, near_dedup
from salesmart.llm.exact_dedup import drop_copies, mark_copies
from salesmart.llm.line_dedup import CuckooFilter, LineIndex
from salesmart.llm.near_dedup import connected_classes, drop_near_duplicates, near_duplicates

DOCS = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, text_hash string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)]


def frame(spark, rows):
    """Documents from (id, text) pairs, with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "clash", "clash") for i, t in rows], DOCS)


ODD = [(1, "same"), (2, "same"), (3, None), (4, ""), (5, "x"), (None, "x"), (None, "only"), (6, "six"), (6, "six"), (7, "a" * 100_000), (8, "a" * 99_999 + "b")]


def test_equal_texts_share_the_largest_id(spark):
    got = {(r["row"]["doc_id"], r["row"]["text"]): r for r in mark_copies(frame(spark, ODD)).collect()}
    assert (got[1, "same"]["keep_id"], got[1, "same"]["group_size"], got[1, "same"]["kept"]) == (2, 2, False)
    assert (got[3, None]["keep_id"], got[4, ""]["kept"]) == (4, True)
    assert (got[None, "x"]["keep_id"], got[None, "x"]["kept"], got[None, "only"]["kept"]) == (5, False, True)
    assert got[7, "a" * 100_000]["group_size"] == 1 and got[8, "a" * 99_999 + "b"]["kept"]


def test_one_row_of_each_text_stays_with_its_columns(spark):
    docs = frame(spark, ODD)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, len(r["text"] or "")) for r in kept.collect()) == [(0, 4), (2, 4), (4, 0), (5, 1), (6, 3), (7, 100_000), (8, 100_000)]
    assert drop_copies(docs.limit(0)).count() == 0


def test_common_text_lengths_and_prefixes_do_not_merge_texts(spark):
    rows = [(i, "p" * 80 + f"{i // 3:05d}") for i in range(300)]
    got = mark_copies(frame(spark, rows)).collect()
    assert all(r["keep_id"] == r["row"]["doc_id"] // 3 * 3 + 2 and r["group_size"] == 3 for r in got)


def test_only_texts_with_a_shared_length_and_beginning_are_hashed(spark, monkeypatch):
    rows = [(i, "x" * (i % 50) + " ".join(words(i, 40))) for i in range(2000)] + [(5000 + i, " ".join(words(i, 40))) for i in range(0, 2000, 50)]
    docs = frame(spark, rows)
    last = {t: i for i, t in rows}
    hashed = []
    for most in (exact_dedup.MOST_BUCKETS, 64):
        monkeypatch.setattr(exact_dedup, "MOST_BUCKETS", most)
        got = mark_copies(docs, carry=["doc_id"]).collect()
        assert {r["row"]["doc_id"]: r["keep_id"] for r in got} == {i: last[t] for i, t in rows}
        hashed.append(sum(r["_hashed"] for r in got))
    assert 80 <= hashed[0] <= 400 and hashed[1] > 1500


def shingle_similarity(a: str, b: str) -> float:
    a, b = ({tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in (a.split(), b.split()))
    return len(a & b) / len(a | b)


@pytest.fixture(scope="module")
def copied():
    """Texts in groups of copies with one changed word (similarity 0.87) or fifteen (about 0.3), and texts of their own."""
    rng, rows = random.Random(5), []
    for group in range(12):
        base = words(group, 150)
        for _ in range(rng.choice([2, 3, 12])):
            text = list(base)
            for at in rng.sample(range(5, 145), 15 if rng.random() < 0.2 else 1):
                text[at] = "changed" + str(rng.random())
            rows.append((len(rows), " ".join(text)))
    return rows + [(len(rows) + k, " ".join(words(100 + k, 120))) for k in range(20)]


def true_classes(rows):
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in rows:
        for j, b in rows:
            if i < j and shingle_similarity(a, b) >= 0.8:
                parent[root(i)] = root(j)
    groups = defaultdict(set)
    for i, _ in rows:
        groups[root(i)].add(i)
    return {frozenset(g) for g in groups.values()}


@pytest.mark.parametrize("block_bytes", [near_dedup.BLOCK_BYTES, 1500])
def test_near_copies_form_the_classes_of_brute_force(spark, copied, block_bytes):
    """Also with blocks so small that groups must be joined across them."""
    got = defaultdict(set)
    for r in near_duplicates(frame(spark, copied), block_bytes=block_bytes).collect():
        got[r["class_id"]].add(r["doc_id"])
    assert {frozenset(g) for g in got.values()} == true_classes(copied)
    assert all(k == max(g) for k, g in got.items())


def test_a_group_of_a_third_of_all_texts_is_one_class(spark):
    """Each pair of the group has a similarity of 0.83, but the words they share are common."""
    base = words(1, 100)
    rows = [(i, " ".join(base + words(1000 + i, 10) if i < 300 else words(1000 + i, 60))) for i in range(900)]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(frame(spark, rows)).collect()}
    assert got == {i: max(i, 299) for i in range(900)}


def test_exact_copies_do_not_change_how_common_shingles_are(spark, monkeypatch):
    seen = []
    sampler = near_dedup._Sampler
    monkeypatch.setattr(near_dedup, "_Sampler", lambda *a: seen.append(a) or sampler(*a))
    rows = [(i, " ".join(words(i, 30))) for i in range(5)]
    for docs in (rows, rows + [(10 + i, rows[0][1]) for i in range(20)]):
        near_duplicates(frame(spark, docs))
    assert (seen[0][0] == seen[1][0]).all() and seen[0][1] == seen[1][1] == 5


@pytest.mark.parametrize("rare_per_cell", [0, 500])
def test_rare_shingles_outweigh_common_ones(rare_per_cell):
    """Also where so many rare shingles share a cell that none is empty."""
    rng = np.random.default_rng(1)
    n_texts, counts = 100_000, rng.poisson(rare_per_cell, 1 << near_dedup.DF_BITS)
    counts[:3] += [50_000, 2_000, 0]
    half, some, rare = np.exp(near_dedup._Sampler(counts, n_texts).log_idf[:3])
    assert rare > 1.5 * some and some > 1.5 * half


def test_texts_alike_in_what_is_rare_are_linked_by_weight(spark):
    """Two texts share a rare passage and differ in phrases that very many texts hold; plain similarity is 0.7."""
    common = [" ".join(words(500 + k, 5)) for k in range(4)]
    shared = words(1, 60)
    pair = [(0, " ".join([common[0], common[1], *shared])), (1, " ".join([*shared, common[2], common[3]]))]
    others = [(10 + i, " ".join([common[0], common[1], *words(1000 + i, 40), common[2], common[3]])) for i in range(400)]
    a, b = (t for _, t in pair)
    assert shingle_similarity(a, b) < 0.8
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(frame(spark, pair + others)).collect()}
    assert got == {0: 1, 1: 1, **{i: i for i, _ in others}}


def test_one_document_of_each_near_copy_class_stays(spark, copied):
    docs = frame(spark, copied)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {max(g) for g in true_classes(copied)}


def test_near_duplicates_of_odd_rows(spark):
    got = {(r["doc_id"], r["class_id"], r["class_size"]) for r in near_duplicates(frame(spark, ODD)).collect()}
    assert {(1, 2, 2), (3, 4, 2), (None, 5, 2), (None, None, 1), (6, 6, 2), (7, 7, 1)} <= got
    assert near_duplicates(frame(spark, ODD).limit(0)).count() == 0


def test_weighted_similarity_counts_shared_weight():
    a, b = np.array([1, 2, 3], np.uint32), np.array([2, 3, 4], np.uint32)
    heavy, light = np.array([1, 8, 8], np.float32), np.array([8, 8, 1], np.float32)
    assert near_dedup.similar_pairs([a, b], [heavy, light], np.array([0, 1]), 16 / 18) == [(1, 0)]
    assert near_dedup.similar_pairs([a, b], [heavy, light], np.array([0, 1]), 0.9) == []
    assert near_dedup.similar_pairs([a, b], [heavy, light], np.array([0, 0]), 0.5) == []


def test_long_chains_and_stars_are_one_class(spark):
    links = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)] + [("hub", f"s{i}") for i in range(50)]
    got = defaultdict(set)
    for r in connected_classes(spark.createDataFrame(links, "a string, b string")).collect():
        got[r["root"]].add(r["node"])
    assert {k: len(v) for k, v in got.items()} == {"c000": 61, "hub": 51}


def line_key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


def without_shared_lines(rows, least=20):
    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders[line_key(line)].add(i)

    def stays(i, line):
        key = line_key(line)
        return len(key) < least or len(holders[key]) < 3 or max(holders[key]) == i

    return {i: "\n".join(line for line in (t or "").split("\n") if stays(i, line)) for i, t in rows}


def lines_of(n: int) -> str:
    rng = random.Random(n)
    pool = [f"Shared line number {k:04d} É" for k in range(30)] + ["short", "", "  ", "SHARED line number 0001 É\t", "one\x0bword that is long enough"]
    return "\n".join(rng.choices(pool, k=rng.randint(0, 12)) + [f"a line that only document {n} holds"])


def texts(deduplicated) -> dict:
    return {r["row"]["doc_id"]: r["text"] for r in deduplicated.collect()}


def test_lines_shared_by_three_documents_stay_in_the_last(spark):
    rows = [(i, lines_of(i)) for i in range(60)] + [(60, None), (61, ""), (62, "\n\n")]
    docs = frame(spark, rows)
    index = LineIndex.build(docs)
    expected = without_shared_lines(rows)
    assert texts(index.deduplicate(docs)) == expected
    for r in index.deduplicate(docs).collect():
        text = dict(rows)[r["row"]["doc_id"]] or ""
        assert r["n_lines"] == text.count("\n") + 1


def test_lines_are_shuffled_to_filters_too_large_to_send(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "TASK_LINES", 20)
    rows = [(i, lines_of(i)) for i in range(60)] + [(60, None), (None, lines_of(3)), (7, lines_of(7))]
    docs = frame(spark, rows)
    index = LineIndex.build(docs, shard_keys=8, filter_bytes=0)
    assert index.shards > 3
    keys = index.counts.select("key_1", "key_2", "n_docs", F.lit(1).alias("_id"), F.col("key_2").alias("place"))
    passed = index._maybe_shared(keys)
    assert passed.filter("n_docs >= 3").count() == keys.filter("n_docs >= 3").count() > 20
    assert passed.filter("n_docs < 3").count() <= 2 < keys.filter("n_docs < 3").count()

    def result(index):
        return sorted((r["row"]["doc_id"] or -1, r["n_dropped"], r["text"]) for r in index.deduplicate(docs).collect())

    assert result(index) == result(LineIndex.build(docs))


def test_filters_grow_with_the_shared_lines(spark):
    few = frame(spark, [(i, "one line that three hold") for i in range(3)])
    many = frame(spark, [(10 + i, "\n".join(f"shared line of many {k:05d}" for k in range(400))) for i in range(3)])
    index = LineIndex.build(few, shard_keys=100)
    grown = index.insert(many)
    assert index.shards == 1 and grown.shards == 7
    assert grown.filters.count() == 7 and grown.filters.filter("length(overflow) > 0").count() == 0
    assert {r["n_dropped"] for r in grown.deduplicate(many).collect()} == {0, 400}


def test_insertions_and_deletions_are_reversible(spark):
    rows = [(i, lines_of(i)) for i in range(40)]
    first, second = rows[:25], rows[25:]
    index = LineIndex.build(frame(spark, first))
    both = index.insert(frame(spark, second))
    assert texts(both.deduplicate(frame(spark, rows))) == without_shared_lines(rows)
    undone = both.delete(frame(spark, second))
    assert texts(undone.deduplicate(frame(spark, first))) == without_shared_lines(first)
    assert sorted(undone.counts.collect()) == sorted(index.counts.collect())


def test_cuckoo_filter_forgets_only_what_is_deleted():
    rng = np.random.default_rng(1)
    one, two = rng.integers(-(2**63), 2**63, (2, 3000))
    cuckoo = CuckooFilter.sized_for(300)  # too small, so some keys overflow
    cuckoo.insert(one[:2000], two[:2000])
    assert cuckoo.overflow and cuckoo.holds(one[:2000], two[:2000]).all()
    assert cuckoo.holds(one[2000:], two[2000:]).mean() < 0.01
    cuckoo.delete(one[:1000], two[:1000])
    assert cuckoo.holds(one[1000:2000], two[1000:2000]).all()
    assert cuckoo.holds(one[:1000], two[:1000]).mean() < 0.01


def test_text_digest_of_marked_copies_is_sha256(spark):
    """The key that groups equal texts is their SHA-256."""
    marked = mark_copies(frame(spark, [(1, "é\n"), (2, "é\n")])).collect()
    assert {r["_key"] for r in marked} == {hashlib.sha256("é\n".encode()).hexdigest()}
