"""Exact deduplication by content-defined chunk recipes.

Every text, white space removed, is cut where its own characters say so. A chunk's
identifier is a 128-bit digest, verified on this corpus: no two different chunks may
share one. A text's recipe is the ordered list of its chunk identifiers, so two texts are
equal exactly when their recipes are. Only recipes are grouped and joined; the text
itself moves once, as distinct chunks, for the verification.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeway.llm.tables import settle

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: A chunk ends after alternating letters of both alphabet halves, between 512 and 4096 characters on.
CHUNK = r"(?s).{512,4096}?(?<=[a-m][n-z][a-m][n-z][a-m][n-z])|.{1,4096}"


def squeezed(text: Column) -> Column:
    """The text without any white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def identifier(chunk: Column, seed: int) -> Column:
    return F.unhex(F.md5(F.concat(F.lit(f"{seed}:"), chunk)))


def colliding(texts: DataFrame, seed: int) -> DataFrame:
    """Identifiers that stand for more than one chunk text. Hot chunks combine before the shuffle."""
    distinct = (
        texts.select(F.explode(chunks(squeezed(F.col("text")))).alias("chunk"))
        .select(identifier(F.col("chunk"), seed).alias("id"), "chunk")
        .distinct()
    )
    return distinct.groupBy("id").count().where("count > 1")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Of equal texts the longest
    original stays, then the smallest ``doc_id``; a null id loses against any other, and of
    repeated rows exactly one stays. Null and empty texts form one group. An empty table
    gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    for seed in count():
        if colliding(texts, seed).limit(1).count() == 0:
            break
    recipes = settle(
        texts.select(
            "doc_id",
            F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
            squeezed(F.col("text")).alias("squeezed"),
        ).select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            "n_chars",
            F.sha2(F.col("squeezed"), 256).alias("text_sha256"),
            F.transform(chunks(F.col("squeezed")), lambda c: identifier(c, seed)).alias("recipe"),
        ),
        "chunk-recipes",
    )
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
    # Written once, so that the join deals both sides out anew and can split a recipe with very many copies.
    groups = settle(recipes.groupBy("recipe").agg(F.min(order).alias("best"), F.count("*").alias("group_size")), "recipe-groups")
    return recipes.join(groups, "recipe").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )
