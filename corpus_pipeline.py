"""From raw documents to packed training sequences, in stages that can run and be checked alone.

Each stage takes ``(spark, docs, root)``, with ``docs`` as the stage before left them, and returns a
DataFrame with the columns of the documents table; the last one returns pieces of sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeway.llm import language, line_dedup, mixing, near_dedup, packing
from mergeway.llm.tables import read_table, settle


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without letters and those unlike any language that the labelled ones are in."""
    found = language.identify_languages(docs, language.fit_languages(docs))
    return found.where("NOT lang_rejected").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts later copies of long passages; documents of which nothing is left go."""
    cut = line_dedup.remove_repeated_lines(docs)
    cut = cut.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles."""
    return near_dedup.keep_first_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats and leaves out documents so that sources reach their target weights."""
    return mixing.take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lays the tokens of all documents out in sequences of 1024."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("near copies", remove_near_copies),
    ("mix", mix_to_weights),
    ("pack", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``, each result written before the next stage reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
