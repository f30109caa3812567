"""Language identification by nearest centroid.

A text is a vector of hashed letter n-grams, weighted by how rare each is among all learning
documents and normalised. Every language has several centroids, since one language's texts
differ in kind. The nearest centroid by cosine decides. A text is rejected when even that is
clearly further than from nearly all learning texts of its size. Nearness grows with the number of different
n-grams, so sizes are compared by that, and beginnings of learning texts stand for short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeway.llm.textscan import LOWER, blocks

WIDTH = 1 << 12
SIZES = (2, 3, 4)
ROWS = 256
#: Characters of the beginnings that show how near short texts lie.
STARTS = (8, 16, 32, 64, 128, 256, 512, 1024, 2048, 4096, 8192)
#: Every ASCII character that is no letter counts as a blank.
LETTERS = LOWER.copy()
LETTERS[[c for c in range(128) if not chr(c).isalpha()]] = 0x20


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed n-grams, a matrix for every few rows. n-grams of blanks alone don't count."""
    for _, data, rows in blocks(texts, 1 << 20):
        data = LETTERS[data].astype(np.uint32)
        hashed = []
        for n in SIZES:
            code = np.zeros(max(len(data) - n + 1, 0), np.uint32)
            for k in range(n):
                code = code * np.uint32(0x01000193) + data[k : k + len(code)]
            blank = np.uint32(0)
            for _ in range(n):
                blank = np.uint32((int(blank) * 0x01000193 + 0x20) & 0xFFFFFFFF)
            at = ((code * np.uint32(0x9E3779B1)) >> np.uint32(20)).astype(np.int64)
            hashed.append((at, code != blank))
        for first in range(0, len(rows) - 1, ROWS):
            some = rows[first : first + ROWS + 1]
            counts = np.zeros((len(some) - 1) * WIDTH, np.int64)
            for n, (at, real) in zip(SIZES, hashed, strict=True):
                a, b = some[0], max(min(some[-1], len(at)), some[0])
                row = np.repeat(np.arange(len(some) - 1), np.diff(some))[: b - a]
                inside = real[a:b] & (np.arange(a, b) + n <= some[1:][row])
                counts += np.bincount((row * WIDTH + at[a:b])[inside], minlength=len(counts))
            yield counts.reshape(-1, WIDTH)


def sizes(counts: np.ndarray) -> np.ndarray:
    """A class for each text by its number of different n-grams, two for each doubling."""
    return (2 * np.log2(np.maximum((counts > 0).sum(axis=1), 1))).astype(int)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids as rows of a matrix, the language of each, and for each size how near its texts must lie at least."""

    rarity: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        v = np.log1p(counts, dtype=np.float32) * self.rarity
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)

    def nearest(self, counts: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        near = self.vectors(counts) @ self.centroids.T
        best = near.argmax(axis=1)
        score = near[np.arange(len(best)), best]
        return [self.languages[i] for i in best], score.clip(0, 1), score < self.least[best, sizes(counts)]


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's texts hold each n-gram; the last entry counts the texts."""
    seen = np.zeros(WIDTH + 1, np.int64)
    for batch in batches:
        for counts in gram_counts(batch.column("text")):
            seen[:WIDTH] += (counts > 0).sum(axis=0)
            seen[WIDTH] += len(counts)
    yield pa.record_batch([pa.array(np.arange(WIDTH + 1)), pa.array(seen)], ["gram", "n"])


def _vectors(rarity: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(rarity, np.zeros((0, WIDTH)), [], np.zeros((0, 0)))
        for batch in batches:
            rows = [v.astype(np.float32).tobytes() for c in gram_counts(batch.column("text")) for v in model.vectors(c)]
            yield pa.record_batch([batch.column("lang"), batch.column("start"), pa.array(rows, pa.binary())], ["lang", "start", "vector"])

    return run


def _clusters(vectors: np.ndarray, most: int) -> np.ndarray:
    """Spherical k-means, started from vectors spread evenly over the sample."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(most, len(vectors))).astype(int)].copy()
    for _ in range(12):
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.array([vectors[own == k].mean(axis=0) if (own == k).any() else c for k, c in enumerate(centroids)])
    return centroids / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)


def _least_nearness(rarity: np.ndarray, centroids: np.ndarray, starts: pa.Array) -> np.ndarray:
    """For each size, seven tenths of the nearness that 98 of 100 beginnings of a language's texts reach."""
    near, size = [], []
    for n in STARTS:
        pieces = pc.utf8_slice_codeunits(starts, 0, n)
        for counts in gram_counts(pieces):
            vectors = LanguageModel(rarity, centroids, [], np.zeros((0, 0))).vectors(counts)
            near.append((vectors @ centroids.T).max(axis=1))
            size.append(sizes(counts))
    near, size = np.concatenate(near), np.concatenate(size)
    least = np.zeros(2 * WIDTH.bit_length())
    for k in range(1, len(least)):
        own = near[size == k]
        # Sizes with few texts take over the limit of the smaller ones.
        least[k] = 0.7 * np.quantile(own, 0.02) if len(own) >= 20 else least[k - 1]
    return least


def fit_languages(docs: DataFrame, clusters: int = 4, sample: int = 2000) -> LanguageModel | None:
    """A model from all of ``docs`` with a ``lang`` and a text that has letters; None if there are none.

    N-gram rarity counts every document. Centroids are clustered from about ``sample`` documents
    in all, the same number for each language.
    """
    known = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).where(
        F.col("lang").isNotNull() & has_letter(F.col("text"))
    )
    per_language = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not per_language:
        return None
    seen = known.select("text").mapInArrow(_document_counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    seen = {r["gram"]: r["n"] for r in seen.collect()}
    rarity = np.array([np.log((1 + seen[WIDTH]) / (1 + seen.get(g, 0))) for g in range(WIDTH)], np.float32) + np.float32(0.1)
    share = max(sample // len(per_language), 1)
    chance = F.create_map(*[F.lit(x) for k, n in per_language.items() for x in (k, min(1.0, share / n))])
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < F.element_at(chance, F.col("lang")) * (1 << 30)
    rows = known.where(drawn).select("lang", "text", F.substring("text", 1, STARTS[-1]).alias("start"))
    rows = rows.mapInArrow(_vectors(rarity), "lang string, start string, vector binary").toArrow()
    named = np.array(rows.column("lang").to_pylist(), object)
    centroids, languages, least = [], [], []
    for lang in sorted(set(named)):
        own_rows = rows.filter(pa.array(named == lang, pa.bool_()))
        vectors = np.array([np.frombuffer(v.as_buffer(), np.float32) for v in own_rows.column("vector")])
        found = _clusters(vectors, clusters)
        centroids.append(found)
        languages += [lang] * len(found)
        least += [_least_nearness(rarity, found, own_rows.column("start").combine_chunks())] * len(found)
    return LanguageModel(rarity, np.concatenate(centroids).astype(np.float32), languages, np.array(least))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (the cosine) and ``lang_rejected``; columns of these names are replaced.

    Whole texts are read. A text that is null or has no letter is ``und``, scores 0 and is rejected; so is
    every text without a model.
    """
    rest = docs.drop("lang_pred", "lang_score", "lang_rejected")

    # Only texts go to Python and only verdicts come back.
    @F.arrow_udf("struct<lang: string, score: double, rejected: boolean>")
    def verdict(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, letters in batches:
            silent = ~letters.to_numpy(zero_copy_only=False)
            names, scores, far = [], [], []
            for counts in gram_counts(texts) if model else ():
                name, score, reject = model.nearest(counts)
                names += name
                scores.append(score)
                far.append(reject)
            scores = np.concatenate(scores).astype(float) if scores else np.zeros(len(silent))
            far = np.concatenate(far) if far else np.ones(len(silent), bool)
            names = ["und" if s else n for s, n in zip(silent, names or ["und"] * len(silent), strict=True)]
            found = [pa.array(names, pa.string()), pa.array(np.where(silent, 0.0, scores)), pa.array(far | silent)]
            yield pa.StructArray.from_arrays(found, ["lang", "score", "rejected"])

    # Filters on the verdict mustn't work it out a second time.
    found = rest.withColumn("lang_pred", verdict.asNondeterministic()(F.col("text"), has_letter(F.col("text"))))
    fields = {"lang_pred": "lang", "lang_score": "score", "lang_rejected": "rejected"}
    return found.select(*[F.col(f"`{c}`") for c in rest.columns], *[F.col(f"lang_pred.{f}").alias(c) for c, f in fields.items()])
