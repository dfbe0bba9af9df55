"""Prepares the documents table for training a language model, one stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.llm import language, lines, near, packing, secrets
from pagewright.llm.frames import DOCUMENT_COLUMNS, free_name, small_batches, staged, table
from pagewright.llm.tokens import default_ranks

COLUMNS = [f"`{c}`" for c in DOCUMENT_COLUMNS]


def _with_text(docs: DataFrame) -> DataFrame:
    """The columns of documents, with n_chars as the text now is."""
    return docs.select(*COLUMNS[:-1], F.char_length("text").cast("long").alias("n_chars"))


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a language, and those that two languages fit about equally well.

    The labels outside the held-out fifth teach the languages; a missing `lang` is filled in.
    """
    small_batches(spark)
    known = language.learn_languages(docs.where(language.learnable()))
    found = free_name(docs, "found")
    judged = docs.withColumn(found, language.predict_language(F.col("text"), known)).where(language.confident(F.col(found)))
    return judged.withColumn("lang", F.coalesce("lang", F.col(found)["lang"])).select(*COLUMNS)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that a source repeats on many of its pages; every document stays."""
    return _with_text(lines.drop_boilerplate(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each group of near copies."""
    return near.without_near_duplicates(docs).select(*COLUMNS)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts by their kind; every document stays."""
    small_batches(spark)
    return _with_text(docs.withColumn("text", secrets.mask_secrets(F.col("text"))))


def in_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document's tokens goes in training sequences of 2048 tokens."""
    capacity = packing.Capacity()
    return packing.pack(packing.token_pieces(docs, default_ranks(), capacity.tokens), capacity)


STAGES = [
    ("language_id", in_a_language),
    ("line_dedup", without_boilerplate),
    ("near_duplicates", without_near_copies),
    ("secret_scan", without_secrets),
    ("packing", in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over all documents; each stage's own result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
