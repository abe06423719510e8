"""Corpus reports over a folder of tables: each applies one operator to a whole table.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame. Tokenizer files are read
from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import secret_scan
from logtally.llm.bpe import encoding_digests
from logtally.llm.decontamination import contaminated_documents
from logtally.llm.importance_sampling import importance_sample
from logtally.llm.line_dedup import without_repeated_lines
from logtally.llm.near_duplicates import near_duplicates
from logtally.llm.packing import packed
from logtally.llm.personal_data import fitted_selector, personal_data
from logtally.llm.quality_rules import quality_verdicts
from logtally.llm.repeated_passages import without_repeated_passages
from logtally.llm.source_divergence import source_divergences
from logtally.llm.token_counts import read_vocabulary, token_counts
from logtally.llm.vector_search import nearest_vectors
from logtally.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_tokenizer() -> str:
    """The content of the tokenizer file that encoding and packing use."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(spark, read_table(spark, tables_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages of 100 bytes, and a digest of the rest."""
    done = without_repeated_passages(spark, read_table(spark, tables_dir, "documents"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4,096 tokens."""
    return packed(spark, read_table(spark, tables_dir, "documents"), word_tokenizer())


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts by kind and the places of all."""
    found = secret_scan.secret_spans(spark, read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = [r.kind for r in secret_scan.BASE_RULES]
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s.kind.isin(*kinds))
    return found.select(
        F.col("doc_id").cast("long"), *[count(k) for k in kinds], F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans")
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of each document, and digests of its ids and of what they decode to."""
    return encoding_digests(read_table(spark, tables_dir, "documents"), word_tokenizer())


def line_deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text with every line kept only where it first occurs in the corpus."""
    done = without_repeated_lines(spark, read_table(spark, tables_dir, "documents"))
    return done.select("doc_id", "n_lines", "n_removed", "text")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and the places of all."""
    documents = read_table(spark, tables_dir, "documents")
    found = personal_data(documents, fitted_selector(documents))
    kinds = ["email", "ip", "card", "phone"]
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s.kind.isin(*kinds))
    return found.select("doc_id", *[count(k) for k in kinds], F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has under a unigram vocabulary."""
    return token_counts(read_table(spark, tables_dir, "documents"), read_vocabulary(tokenizer_file("piece_bpe_32k.model")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules measure in each document, and which documents they keep."""
    return quality_verdicts(spark, read_table(spark, tables_dir, "documents"), columns=["doc_id"])


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return nearest_vectors(spark, read_table(spark, tables_dir, "embeddings"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words look like the benchmark's."""
    return importance_sample(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain ten consecutive words of a benchmark item, and which items those are."""
    found = contaminated_documents(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    items = F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, "contaminated")


def source_wording(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the wording of each source is from the others of its language, and by which terms."""
    return source_divergences(spark, read_table(spark, tables_dir, "documents"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
