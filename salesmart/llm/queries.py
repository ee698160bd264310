"""Runnable corpus jobs: each takes a session and a folder of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.alignment import align_tokenizers, rate_links
from salesmart.llm.decontamination import find_benchmark_passages
from salesmart.llm.exact_dedup import mark_copies
from salesmart.llm.line_dedup import LineIndex
from salesmart.llm.link_trust import judge_urls
from salesmart.llm.mixing import mix_sources
from salesmart.llm.near_dedup import near_duplicates
from salesmart.llm.pii import find_personal_data, train_proposals
from salesmart.llm.secrets import find_secrets, span_report, train_randomness
from salesmart.llm.tables import read_table, whole_text
from salesmart.llm.token_counts import count_tokens
from salesmart.llm.token_files import read_token_files, token_ranges, write_token_files
from salesmart.llm.toxicity import score_toxicity, train_toxicity
from salesmart.warehouse.store import fresh_folder


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document holds, with their places and edits."""
    return find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document, as counts and places."""
    docs = read_table(spark, folder, "documents")
    return span_report(find_personal_data(docs, train_proposals(docs)), ("email", "ip", "card", "phone"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be crawled, by rule or by the standing of its host."""
    allow, block = ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/", "net/fr/"]
    return judge_urls(read_table(spark, folder, "pages"), allow, block)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document, as counts and places."""
    docs = read_table(spark, folder, "documents")
    return span_report(find_secrets(docs, train_randomness(docs)), ("assign", "access", "hex"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document by the word tokenizer in the folder that TOKENIZER_DIR names."""
    return count_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed to shares that follow the square root of each source's size."""
    return mix_sources(read_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its group of equal texts and the text's SHA-256."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.sha2(whole_text(), 256).alias("text_sha256"))
    marked = mark_copies(docs, carry=["doc_id", "text_sha256"])
    return marked.select("row.doc_id", "keep_id", "group_size", "kept", "row.text_sha256")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its class of near-duplicates."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("node")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, train_toxicity(docs, read_table(spark, folder, "labels")))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's lines before and after shared lines are dropped, with the SHA-256 of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = LineIndex.build(docs).deduplicate(docs)
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_token_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place among all token ids, read back from the token files written for them."""
    path = fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return token_ranges(read_token_files(spark, path))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document, and how common the linked pairs are."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    files = (os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_tokenizers(read_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return rate_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
