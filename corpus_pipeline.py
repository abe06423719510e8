"""Turns raw documents into packed training sequences, stage by stage.

Each stage works on all that the one before it kept. Its result is written as Parquet and read
back, so that a failed stage can be run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.line_dedup import without_repeated_lines
from logtally.llm.near_duplicates import near_duplicates
from logtally.llm.packing import packed
from logtally.llm.quality_rules import quality_verdicts
from logtally.llm.queries import word_tokenizer
from logtally.llm.secret_scan import masked, secret_spans
from logtally.llm.storage import stored
from logtally.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents that pass the quality rules."""
    good = quality_verdicts(spark, _carried(docs, "lang"), columns=["_doc", "text"]).where("kept")
    return good.select(*[F.col("text") if c == "text" else F.col("_doc")[c].alias(c) for c in docs.columns])


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every line only where it first occurs; a document that loses all its lines goes."""
    done = without_repeated_lines(spark, _carried(docs, "doc_id"))
    return _with_text(done.where("n_removed = 0 OR length(trim(text)) > 0"), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    kept = near_duplicates(spark, docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Credentials replaced by their kind in brackets."""
    found = secret_spans(spark, _carried(docs, "doc_id"))
    text = F.when(F.size("secrets") > 0, masked(F.col("secrets"), F.col("text"))).otherwise(F.col("text"))
    return _with_text(found.withColumn("text", text), docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences."""
    return packed(spark, docs, word_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secret scan", mask_secrets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the table of documents in ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), "corpus-pipeline")
    return docs


def _carried(docs: DataFrame, *used: str) -> DataFrame:
    """The text and other columns that a stage uses, and all but the text as ``_doc``, where no result can clash with them."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("_doc"), "text", *used)


def _with_text(done: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the new text, and ``n_chars``, if there, as it now is."""
    types = dict(docs.dtypes)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(types.get("n_chars", "long"))}
    return done.select(*[(new[c] if c in new else F.col("_doc")[c]).alias(c) for c in docs.columns])
