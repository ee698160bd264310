"""Token files, the manifest of documents and the alignment of tokenizers, against plain versions.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm.alignment import align, align_tokenizers, gallop, rate_links
from salesmart.llm.manifest import ARITY, OpenSubtrees, build_manifest, fold, folded_root, leaf_digest
from salesmart.llm.ordering import running_totals
from salesmart.llm.pieces import BOUNDARY, PieceValues, cut
from salesmart.llm.token_files import ROW_GROUP, read_token_files, token_ranges, write_token_files
from salesmart.warehouse.store import fresh_folder

# Extra columns have names that the operators use inside.
DOCS = "doc_id long, text string, source string, start long, pair long, _tree string"
TEXTS = [
    "", None, "one two  three\n\nfour ", "  lead", "\n", " ", "tab\tand\r\nreturn;\r\n x", "<|endoftext|> a<s> b</s>", "naïve café 東京都 と 大阪", "under▁score",
    "😀 mixed 1234567 'll it's", "x" * 30_000, "東京" * 5000, "nul\x00 byte \x1c sep　wide\xa0blank", "one two  three\n\nfour ", "word " * 20_000,
]
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")


def frame(spark, rows):
    return spark.createDataFrame([(i, t, s, 7, 7, "x") for i, t, s in rows], DOCS)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_running_totals_with_one_group_of_most_rows_ties_and_nulls(spark):
    rng = random.Random(1)
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randint(0, 5)}", rng.choice([None, *range(50)]), rng.randint(0, 9)) for _ in range(3000)]
    got = running_totals(spark.createDataFrame(rows, "g string, at long, n long"), ["g"], ["at"], "n", "before", "total").collect()
    assert sorted((r["g"], r["at"] or -1, r["n"]) for r in got) == sorted((g, a or -1, n) for g, a, n in rows)
    for group in {g for g, _, _ in rows}:
        ordered = sorted((r for r in got if r["g"] == group), key=lambda r: (r["before"], r["before"] + r["n"]))
        ats = [-1 if r["at"] is None else r["at"] for r in ordered if r["n"]]
        assert ats == sorted(ats)
        total = 0
        for r in ordered:
            assert r["before"] == total
            total += r["n"]
        assert {r["total"] for r in ordered} == {total}


def test_pieces_are_derived_once_and_forgotten_when_they_fill_the_memory():
    derived = []
    cache = PieceValues(lambda new: [derived.append(p) or p for p in new], kept_bytes=2000)
    texts = ["a b\nc ", "", "a b", " ".join(f"w{i}" for i in range(100)), "a b"]
    assert ["".join(v) for v in cache.of(texts)] == texts
    assert len(derived) == len(set(derived))
    assert ["".join(v) for v in cache.of(texts)] == texts and cache.size <= 4 * 7000


def test_frequent_pieces_are_kept_when_others_fill_the_memory():
    derived = []
    cache = PieceValues(lambda new: [derived.append(p) or p for p in new], kept_bytes=20_000)
    for i in range(40):
        text = "often " + " ".join(f"w{i}-{j}" for j in range(50))
        assert ["".join(v) for v in cache.of([text])] == [text]
        assert len(cache.known) + len(cache.older) < 400
    assert derived.count("often") == 1


def test_texts_are_cut_before_blanks_and_line_ends_after_words():
    rng = random.Random(2)
    texts = [*filter(None, TEXTS), *("".join(rng.choices(" \n\tab\0", [5, 3, i % 2, 4, 4, i % 3 / 9], k=30)) for i in range(500))]
    assert [*map(cut, texts)] == [*map(BOUNDARY.split, texts)]


@needs_tokenizers
def test_token_files_hold_the_tokens_of_the_library(spark):
    from tokenizers import Tokenizer

    texts = TEXTS + [" ".join(random.Random(i).choices(["Alpha", "beta", "gamma7", "it's", "\n", "…"], k=300)) for i in range(40)]
    docs = [(3 * i % 997, t, "s") for i, t in enumerate(texts)]
    path = fresh_folder(spark, "token-files")
    write_token_files(frame(spark, docs).repartition(3), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    files = read_token_files(spark, path)
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t, _ in docs}
    assert {r["doc_id"]: r["token_ids"] for r in files.collect()} == want

    start, ranges = 0, {r["doc_id"]: r for r in token_ranges(files).collect()}
    for i in sorted(want):
        assert tuple(ranges[i]) == (i, start, len(want[i]), zlib.crc32(np.array(want[i], "<u4").tobytes()))
        start += len(want[i])


@needs_tokenizers
def test_a_search_by_document_skips_row_groups(spark):
    path = fresh_folder(spark, "token-files")
    docs = spark.range(0, 40_000, 2).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    found = read_token_files(spark, path).where("doc_id = 20002")
    assert [r["doc_id"] for r in found.collect()] == [20002]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().get("numOutputRows").get().value() <= ROW_GROUP


@needs_tokenizers
def test_token_files_of_rows_without_id_repeated_rows_and_no_rows(spark):
    rows = [(None, "a b", "s"), (4, "c", "s"), (4, "c", "s"), (4, None, "s"), (None, None, "s")]
    for docs, want in ((rows, [(None, 0, 1), (None, 1, 3), (4, 4, 1), (4, 5, 2), (4, 7, 2)]), ([], [])):
        path = fresh_folder(spark, "token-files")
        write_token_files(frame(spark, docs), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
        got = token_ranges(read_token_files(spark, path)).select("doc_id", "start", "n_tokens").collect()
        assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def plain_tree(nodes):
    """Root of a tree, and each leaf's siblings as (before, after) per level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + ARITY] for i in range(0, len(nodes), ARITY)]
        for k, path in enumerate(paths):
            run, place = runs[at[k] // ARITY], at[k] % ARITY
            path.append("".join(run[:place] + run[place + 1 :]))
            at[k] //= ARITY
        nodes = [sha(*run) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("size", [1, 2, 3, 4, 9, 10, 26, 27])
def test_appended_subtrees_give_root_and_witnesses(size):
    leaves = [sha(str(i)) for i in range(size)]
    root, paths = plain_tree(leaves)
    tree = OpenSubtrees(next(h for h in range(9) if ARITY**h >= size))
    for leaf in leaves:
        tree.append(leaf)
    assert (tree.root(), tree.witnesses) == (root, paths)


def plain_leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_plain_tree_whatever_the_size_of_blocks(spark, levels):
    rows = [(i, t, s) for i, (t, s) in enumerate(zip(TEXTS * 3, [None, "b", "b", "é", "b", "a", ""] * 7, strict=False))]
    columns = ["doc_id", "source", "text"]
    changed = leaf_digest(F.col("doc_id"), F.col("source"), F.concat("text", F.lit("!")))
    found = build_manifest(frame(spark, rows), columns, carry={"leaf_of_changed": changed}, levels=levels)
    found = found.withColumns({"same": folded_root(F.col("leaf")), "changed": folded_root(F.col("leaf_of_changed"))})
    got = {r["doc_id"]: r for r in found.collect()}
    assert len(got) == len(rows)

    sources = sorted({s for _, _, s in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([plain_leaf((i, s, t)) for i, t, x in rows if x == s]) for s in sources}
    root, above = plain_tree([trees[s][0] for s in sources])
    for s in sources:
        for (i, text), path in zip([(i, t) for i, t, x in rows if x == s], trees[s][1], strict=True):
            r = got[i]
            assert (r["leaf"], r["subroot"], r["root"]) == (plain_leaf((i, s, text)), trees[s][0], root)
            assert (r["witness"], r["source_witness"]) == (path, above[sources.index(s)])
            assert r["same"] == root and (text is None or r["changed"] != root)


def test_manifest_of_repeated_rows_rows_without_id_and_no_rows(spark):
    rows = [(1, "a", "s"), (1, "a", "s"), (None, None, "s"), (None, "b", None), (1, "A", "s")]
    got = build_manifest(frame(spark, rows), ["doc_id", "text"]).withColumn("same", folded_root(F.col("leaf"))).collect()
    assert len(got) == 5 and all(r["same"] == r["root"] for r in got) and len({r["root"] for r in got}) == 1
    leaves = [plain_leaf((None, None)), *sorted(plain_leaf((1, t)) for t in "aaA")]
    assert {r["subroot"] for r in got} == {plain_tree(leaves)[0], plain_leaf((None, "b"))}
    assert build_manifest(frame(spark, []), ["doc_id", "text"]).count() == 0


def test_a_witness_at_another_place_does_not_lead_to_the_root(spark):
    leaves = [sha(str(i)) for i in range(3)]
    row = spark.range(1).select(*[fold(F.lit(leaves[1]), F.lit(p), F.array(F.lit(leaves[0] + leaves[2]))).alias(f"p{p}") for p in range(3)]).first()
    assert row["p1"] == sha(*leaves) and row["p0"] != row["p1"] != row["p2"]


def test_galloping_finds_all_common_values_and_overlaps():
    rng = random.Random(5)
    for _ in range(300):
        end = rng.randint(1, 200)
        a, b = (sorted({end, *rng.sample(range(1, end + 1), rng.randint(0, end // rng.choice([1, 2, 20])))}) for _ in "ab")
        shorter, longer = sorted((a, b), key=len)
        ranks, common = gallop(np.array(shorter), np.array(longer))
        assert [*zip(ranks, common)] == [(sum(x < v for x in longer), v in longer) for v in shorter]
        link_a, link_b, to_a, to_b = align(np.array(a), np.array(b))
        links, groups = [*zip(link_a, link_b)], [*zip(to_a, to_b)]
        starts = [[0, *x[:-1]] for x in (a, b)]
        assert sorted(links) == [(i, j) for i in range(len(a)) for j in range(len(b)) if starts[0][i] < b[j] and starts[1][j] < a[i]]
        assert [a[i - 1] for i, _ in groups] == [b[j - 1] for _, j in groups] == sorted(set(a) & set(b))


@needs_tokenizers
@pytest.mark.parametrize("broadcast_pairs", [0, 1_000_000])
def test_alignment_equals_both_libraries_token_by_token(spark, broadcast_pairs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    rows = [(i if i % 5 else None, t, "s") for i, t in enumerate(TEXTS)] + [(99, "one two", "s")] * 2
    aligned = align_tokenizers(frame(spark, rows), *files)
    got = Counter(map(tuple, rate_links(aligned, broadcast_pairs).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()))

    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    found, counts = [], Counter()
    for i, text, _ in rows:
        whole = " " + (text or "")
        a = first.encode(whole, add_special_tokens=False).ids
        b = second.encode(text or "")
        parts = [bytes([int(second.id_to_piece(t)[3:-1], 16)]) if second.is_byte(t) else second.id_to_piece(t).replace("▁", " ").encode() for t in b]
        if not text or b"".join(parts) != whole.encode():
            found.append((i, 0, [], "", 0, 0))
            continue
        sizes = [len(first.id_to_token(t)) for t in a]  # one character stands for one byte
        link_a, link_b, to_a, to_b = align(np.cumsum(sizes), np.cumsum([*map(len, parts)]))
        pairs = [(a[x], b[y]) for x, y in zip(link_a, link_b)]
        counts.update(pairs)
        shown, x, y = [], 0, 0
        for to_x, to_y in zip(to_a, to_b):
            shown.append(",".join(map(str, a[x:to_x])) + "|" + ",".join(map(str, b[y:to_y])))
            x, y = to_x, to_y
        found.append((i, len(a), pairs, ";".join(shown), len(b), len(to_a)))
    most = Counter()
    for (_, b_id), n in counts.items():
        most[b_id] = max(most[b_id], n)
    want = Counter(
        (i, n_a, n_b, n_groups, len(pairs), sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs), groups)
        for i, n_a, pairs, groups, n_b, n_groups in found
    )
    assert got == want
    assert rate_links(align_tokenizers(frame(spark, []), *files)).count() == 0
