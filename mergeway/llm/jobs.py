"""The operators applied to whole landed tables; each job takes ``(spark, root)`` and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeway.llm import archive, exact_dedup, filter_audit, language, line_dedup, mixing, near_dedup, neighbours, packing, pieces, pii, toxicity
from mergeway.llm.tables import read_table, settle
from mergeway.session import new_work_dir


def _remainder(of: int) -> Column:
    """The part of a document: CRC-32 of its id as text, modulo ``of``."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def _within(spans: Column, kinds: tuple[str, ...] | None = None) -> Column:
    found = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else spans
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def line_deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier place already holds."""
    return line_dedup.remove_repeated_lines(read_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; two of three parts of the labels teach, the third is held out."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(_remainder(3) != 1))
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 1024 tokens, piece by piece."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind and all places."""
    base = ("email", "ip", "card", "phone")
    found = pii.find_personal_data(read_table(spark, root, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, base), F.sha2(_within(F.col("spans"), base), 256).alias("base_sha256"), _within(F.col("spans")).alias("spans")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; four of five parts teach, the fifth is held out."""
    docs = read_table(spark, root, "documents")
    model = language.fit_languages(docs.where(_remainder(5) != 0))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_rejected").alias("rejected"),
    )


def exact_document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing.mix_sources(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def near_document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"), size=3, percent=85)


def archived_pages(spark: SparkSession, root: str, date: str = "2024-06-01T00:00:00Z") -> DataFrame:
    """All pages written to web archives, and what reading those gives for each."""
    path = new_work_dir(spark, "web-archives")
    archive.write_archives(archive.page_records(read_table(spark, root, "pages")), path, date)
    records = settle(
        archive.read_archives(spark, path).select(
            "page_id", "kind", "digest", "refers_to", F.octet_length("payload").cast("long").alias("bytes"), "found_digest"
        ),
        "archived-records",
    )
    originals = (
        records.join(records.where("kind = 'revisit'").select(F.col("refers_to").alias("page_id")).distinct(), "page_id", "left_semi")
        .where("kind = 'response'")
        .groupBy(F.col("page_id").alias("refers_to"), F.col("found_digest").alias("digest"))
        .agg(F.max("bytes").alias("full_bytes"))
    )
    revisit = F.col("kind") == "revisit"
    return records.join(originals, ["refers_to", "digest"], "left").select(
        "page_id",
        F.when(revisit, F.col("full_bytes")).otherwise(F.col("bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("digest")).otherwise(F.col("found_digest")).alias("payload_digest"),
        F.col("kind").alias("record_type"),
        "refers_to",
    )


def document_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document with an end id, and the text that they decode to, as digests."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return pieces.encode_texts(docs, model_file, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


#: Documents go if they are short, repeat few words, shout, or hold symbols of code and markup.
DOCUMENT_FILTERS = {
    "A": "words < 200",
    "B": "100 * distinct_words < 50 * words",
    "C": "100 * capitals > 2 * characters",
    "D": "symbols > 0",
}


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from each source in each of their 120 orders; E removes copies."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return filter_audit.filter_interactions(docs, labels, "source", DOCUMENT_FILTERS, "E")
