"""Toxicity by weak supervision.

A lexicon of words and patterns of word beginnings votes on each labelled text; a voter speaks for
"toxic" or "clean", or abstains. A generative model estimates how accurate each voter is from
its agreement with the others, the given labels among them, and how strongly voters repeat each
other, so that a word and its own beginning don't count twice. Its posterior probabilities are the
labels that a linear classifier over many more terms then learns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeway.llm.tables import settle
from mergeway.llm.textscan import LOWER, blocks, distinct, mix, range_hashes, word_bounds

#: Words are runs of ASCII letters and of all characters beyond ASCII.
BETWEEN = np.array([c < 128 and not chr(c).isalpha() for c in range(256)])
#: Lengths in bytes of the word beginnings that serve as patterns.
BEGINNINGS = (4, 5, 6)
#: Terms count as telling from this log-likelihood ratio on; by chance, one in e^8 would.
SURPRISE = 8.0


def terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its words and of their beginnings."""
    for _, data, rows in blocks(texts):
        data = LOWER[data]
        starts, ends, first = word_bounds(data, rows, BETWEEN)
        found = [range_hashes(data, starts, ends)]
        for k, n in enumerate(BEGINNINGS, 1):
            # Another mix tells a beginning from a whole word of the same letters; short words have no beginning.
            begun = mix(range_hashes(data, starts, np.minimum(starts + n, ends)) + np.uint64(k))
            found.append(np.where(ends - starts > n, begun, found[0]))
        found = np.array(found)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            yield distinct(found[:, a:b].ravel())


@dataclass(frozen=True)
class ToxicityModel:
    """``known``: sorted term hashes; ``weight`` for each; the score is the logistic function of their sum and ``bias``."""

    known: np.ndarray
    weight: np.ndarray
    bias: float

    def score(self, found: np.ndarray) -> float:
        total = self.bias + (self.weight[held(self.known, found)].sum() if len(self.known) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def held(known: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Positions in ``known`` of those values that ``found`` holds. Both are sorted."""
    at = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
    return at[known[at] == found] if len(known) else at[:0]


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch, in how many toxic texts and in how many at all each term occurs."""
    for batch in batches:
        found = list(terms(batch.column("text")))
        toxic = np.repeat(batch.column("toxic").to_numpy(), [len(f) for f in found])
        every, which = np.unique(np.concatenate(found), return_inverse=True)
        counts = np.bincount(which, minlength=len(every)), np.bincount(which, toxic, len(every)).astype(np.int64)
        yield pa.record_batch([pa.array(every.view(np.int64)), *map(pa.array, counts)], ["term", "n", "toxic"])


def _likeness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key that copies of a text mostly share: its two least terms in a random order."""
    for batch in batches:
        keys = [np.sort(mix(f))[:2].sum(dtype=np.uint64) for f in terms(batch.column("text"))]
        yield pa.record_batch([batch.column("doc_id"), pa.array(np.array(keys, np.uint64).view(np.int64))], ["doc_id", "key"])


def _votes(known: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [held(known, f).astype(np.int32).tolist() for f in terms(batch.column("text"))]
            yield pa.record_batch([pa.array(rows, pa.list_(pa.int32())), batch.column("toxic")], ["terms", "toxic"])

    return run


def label_model(
    votes: np.ndarray, precision: np.ndarray, prior: float, given: np.ndarray, trust: float = 0.95, rounds: int = 10
) -> tuple[np.ndarray, np.ndarray]:
    """Posterior probability of "toxic" for each row of a 0/1 matrix of votes, and each voter's accuracy.

    A voter's accuracy is how often rows on which it speaks are toxic; above ``prior`` it speaks for
    "toxic", below for "clean". It is estimated from what the other voters say on these rows, each
    counted less the more it repeats this one, so no voter confirms itself. ``precision`` starts the
    estimate and later weighs as much as one row. In each row a vote's evidence is shared with the votes
    that speak there too, in proportion to their correlation within a class; agreeing on the class
    itself is no repetition. ``given`` labels (0 or 1) are a voter that
    speaks everywhere: a row they call toxic is so with probability ``trust``, and of the toxic rows they
    miss the rest.
    """
    chance = np.where(given > 0, trust, prior * (1 - trust))
    posterior, accuracy = chance.copy(), precision.astype(np.float32)
    speaks = np.flatnonzero(votes.any(axis=1)) if votes.size else np.zeros(0, int)
    if not len(speaks):
        return posterior, accuracy
    votes = votes[speaks].astype(np.float32)
    often = votes.sum(axis=0)
    own = votes.copy()
    for label in (0, 1):
        own[given[speaks] == label] -= votes[given[speaks] == label].sum(axis=0) / max((given == label).sum(), 1)
    spread = np.sqrt((own**2).sum(axis=0)) + 1e-9
    repeats = np.clip(own.T @ own / np.outer(spread, spread), 0, 1)
    np.fill_diagonal(repeats, 1)
    shares = votes / np.maximum(votes @ repeats, 1)
    start, base = np.log(prior / (1 - prior)), np.log(chance / (1 - chance))[speaks]
    for _ in range(rounds):
        accuracy = np.clip(accuracy, 0.002, 0.998)
        evidence = shares * (np.log(accuracy / (1 - accuracy)) - start)
        others = 1 / (1 + np.exp(-np.clip(base[:, None] + evidence @ (1 - repeats), -30, 30)))
        accuracy = ((others * votes).sum(axis=0) + precision) / (often + 1)
    accuracy = np.clip(accuracy, 0.002, 0.998)
    odds = base + shares @ (np.log(accuracy / (1 - accuracy)) - start)
    posterior[speaks] = 1 / (1 + np.exp(-odds))
    return posterior, accuracy


def _linear(rows: list[np.ndarray], target: np.ndarray, width: int, rounds: int = 1000, ridge: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels.

    Each weight's step follows from a bound on the curvature along it, so rare terms learn as fast as frequent ones.
    """
    where = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    what = np.concatenate(rows)
    # Toxic texts are few; both classes weigh the same.
    toxic = target > 0.5
    balance = np.where(toxic, 0.5 / max(toxic.mean(), 1e-9), 0.5 / max((~toxic).mean(), 1e-9)) / len(rows)
    size = np.array([len(r) + 1 for r in rows])
    bound = np.bincount(what, (balance * size)[where], width) / 4 + ridge
    weight, bias = np.zeros(width), 0.0
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(bias + np.bincount(where, weight[what], len(rows)), -30, 30)))
        error = balance * (guess - target)
        weight -= (np.bincount(what, error[where], width) + ridge * weight) / bound
        bias -= error.sum() / ((balance * size).sum() / 4)
    return weight, float(bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 40_000, voters: int = 600, features: int = 4000) -> ToxicityModel:
    """Learns from at most about ``sample`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1) and their texts.

    Rows without id or label don't count; a text that repeated rows call both is toxic. With no
    toxic or no clean example the model scores every text alike, by the share of toxic rows.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    total, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 3.0 if toxic else -3.0)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < min(1.0, sample / total) * (1 << 30))
    # The sample has a fixed bound, so it can be sent to every task; the texts aren't shuffled.
    texts = docs.selectExpr("cast(doc_id AS long) doc_id", "cast(text AS string) text").join(F.broadcast(drawn), "doc_id")
    # Copies count once; else the rare words of a text copied often would seem telling.
    keys = texts.select("doc_id", "text").mapInArrow(_likeness, "doc_id long, key long")
    single = settle(keys.groupBy("key").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct(), "toxicity-sample")
    texts = texts.join(F.broadcast(single), "doc_id").select("text", "toxic")

    counts = texts.mapInArrow(_term_counts, "term long, n long, toxic long").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    rate = toxic / total
    part, other = F.col("toxic") / F.col("n"), 1 - F.col("toxic") / F.col("n")
    # Log-likelihood ratio against the overall rate. A term by chance hardly reaches the limit.
    surprise = F.col("toxic") * F.when(part > 0, F.log(part / rate)).otherwise(0.0) + (F.col("n") - F.col("toxic")) * F.when(
        other > 0, F.log(other / (1 - rate))
    ).otherwise(0.0)
    best = (
        counts.select("term", ((F.col("toxic") + 1) / (F.col("n") + 1)).alias("precision"), surprise.alias("surprise"))
        .where(F.col("surprise") > SURPRISE)
        .orderBy(F.desc("surprise"), "term")
        .limit(features)
    )
    best = sorted(best.collect(), key=lambda r: r["term"] % (1 << 64))
    hashes = np.array([r["term"] for r in best], np.int64).view(np.uint64)
    precisions = np.array([r["precision"] for r in best])
    lexicon = sorted(range(len(best)), key=lambda i: -best[i]["surprise"])[:voters]

    spoken = texts.mapInArrow(_votes(hashes), "terms array<int>, toxic long").collect()
    rows, given = [np.array(r["terms"], np.int64) for r in spoken], np.array([r["toxic"] for r in spoken])
    place = np.full(len(hashes), -1)
    place[lexicon] = np.arange(len(lexicon))
    votes = np.zeros((len(rows), len(lexicon)), np.float32)
    for i, r in enumerate(rows):
        votes[i, place[r][place[r] >= 0]] = 1
    posterior, _ = label_model(votes, precisions[lexicon], rate, given)
    weight, bias = _linear(rows, posterior, len(hashes))
    return ToxicityModel(hashes, weight, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each row of ``docs`` (``doc_id``, ``text``), from the whole text.

    A null or empty text has no terms and gets the score of a text without any known term.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(found) for found in terms(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id AS long) doc_id", "cast(text AS string) text").mapInArrow(run, "doc_id long, score double")
