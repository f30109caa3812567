"""Approximate nearest neighbours with balanced posting lists.

Every vector goes to the list of its nearest centroid, and boundary vectors also to lists
nearly as near. Centroids come from halving a sample again and again, so lists are of
like length. They are few enough for memory, where a graph of near centroids leads each
vector to its lists. A query reads the lists whose centroids are not much further than its nearest,
up to a share of all lists: where vectors have no clusters, neighbours lie spread over that share at any table size.
Long lists are split into parts, and so are the queries that read them, so that no task
meets more than a bounded block of either.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergeway.llm.tables import settle

#: Vectors and queries that meet in one piece of work.
PART, QUERIES = 4096, 1024


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column of equal lengths, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / largest
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Centroids of equally large parts, each halved across the line between its two centres."""
    parts, random = [unit(sample)], np.random.default_rng(5)
    while len(parts) < lists and len(parts[0]) > 1:
        halves = []
        for part in parts:
            a, b = part[random.choice(len(part), 2, replace=False)] if len(part) > 1 else (part[0], part[0])
            for _ in range(8):
                order = np.argsort(part @ (a - b), kind="stable")
                a, b = part[order[len(order) // 2 :]].mean(axis=0), part[order[: len(order) // 2]].mean(axis=0) if len(order) > 1 else a
            halves += [part[h] for h in (order[: len(order) // 2], order[len(order) // 2 :]) if len(h)]
        parts = halves
    centres = np.array([p.mean(axis=0) for p in parts])
    return unit(np.unique(centres[np.abs(centres).max(axis=1) > 0], axis=0))


@dataclass(frozen=True)
class CentroidGraph:
    """Each centroid's nearest ones and a few distant ones, searched best first for many vectors at once."""

    centroids: np.ndarray
    edges: np.ndarray

    @staticmethod
    def of(centroids: np.ndarray, near: int = 16, far: int = 4) -> CentroidGraph:
        n, random = len(centroids), np.random.default_rng(9)
        edges = [np.argsort(-(centroids[i : i + 512] @ centroids.T), axis=1)[:, : near + 1] for i in range(0, n, 512)]
        return CentroidGraph(centroids, np.concatenate((np.concatenate(edges), random.integers(0, n, (n, far))), axis=1))

    def search(self, vectors: np.ndarray, width: int = 48) -> tuple[np.ndarray, np.ndarray]:
        """For each vector, the ids of near centroids and their distances, nearest first."""
        n, rows = len(self.centroids), np.arange(len(vectors))[:, None]
        width = min(width, n)
        best = np.tile(np.linspace(0, n - 1, width).astype(int), (len(vectors), 1))
        near = vectors @ self.centroids[best[0]].T
        seen = np.zeros((len(vectors), n), bool)
        seen[:, best[0]] = True
        opened = np.zeros((len(vectors), n), bool)
        while n > width:
            closed = np.where(opened[rows, best], -np.inf, near)
            at = closed.argmax(axis=1)
            if not np.isfinite(closed[rows[:, 0], at]).any():
                break
            node = best[rows[:, 0], at]
            opened[rows[:, 0], node] = True
            ahead = self.edges[node]
            closer = np.einsum("ij,ikj->ik", vectors, self.centroids[ahead])
            closer[seen[rows, ahead]] = -np.inf
            seen[rows, ahead] = True
            # An edge list may name a centroid twice; only its first mention counts.
            order = np.argsort(ahead, axis=1, kind="stable")
            twice = np.zeros_like(ahead, bool)
            np.put_along_axis(twice, order[:, 1:], np.diff(np.take_along_axis(ahead, order, 1), axis=1) == 0, 1)
            closer[twice] = -np.inf
            both, all_near = np.concatenate((best, ahead), axis=1), np.concatenate((near, closer), axis=1)
            top = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
            best, near = np.take_along_axis(both, top, 1), np.take_along_axis(all_near, top, 1)
        order = np.argsort(-near, axis=1, kind="stable")
        near = np.take_along_axis(near, order, 1)
        return np.take_along_axis(best, order, 1), np.sqrt(np.maximum(2 - 2 * near, 0))


    def rank(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like ``search``, for all centroids."""
        near = vectors @ self.centroids.T
        order = np.argsort(-near, axis=1, kind="stable")
        return order, np.sqrt(np.maximum(2 - 2 * np.take_along_axis(near, order, 1), 0))


def _listed(search, ratio: float, most: int, slack: float):
    """Adds to each row the lists whose distance is at most ``ratio`` times the nearest one's, and ``slack``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                some = batch.slice(first, 1024)
                ids, far = search(unit(matrix(some.column("embedding"))))
                chosen = far[:, :most] <= far[:, :1] * ratio + slack
                lists = [row[ok].tolist() for row, ok in zip(ids[:, :most], chosen, strict=True)]
                yield pa.record_batch([*some.columns, pa.array(lists, pa.list_(pa.int32()))], ["vec_id", "embedding", "lists"])

    return run


def _nearest(k: int):
    """The ``k`` nearest of a block of vectors for each of a block of queries, ties to the smaller id."""

    def cosines(q: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        # Sums row by row give equal vectors equal results, which a matrix product doesn't promise.
        return (vectors * q).sum(axis=1) / (np.sqrt((vectors**2).sum(axis=1)) * np.sqrt((q**2).sum()))

    def run(queries: pa.Table, block: pa.Table) -> pa.Table:
        out_q, out_v, out_s = [], [], []
        if queries.num_rows and block.num_rows:
            ids, vectors = block.column("vec_id").to_numpy(), matrix(block.column("embedding"))
            q_ids, q_vectors = queries.column("vec_id").to_numpy(), matrix(queries.column("embedding"))
            # Rows that repeat an id lie together and count as one, at their best.
            order = np.argsort(ids, kind="stable")
            ids, vectors = ids[order], vectors[order]
            each = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
            rough = unit(q_vectors) @ unit(vectors).T
            for q, vector, near in zip(q_ids, q_vectors, rough, strict=True):
                near[ids == q] = -np.inf
                least = np.partition(np.maximum.reduceat(near, each), -k)[-k] if len(each) > k else -2.0
                some = np.flatnonzero((near >= least - 1e-9) & np.isfinite(near))
                score = cosines(vector, vectors[some])
                top = np.lexsort((ids[some], -score))
                _, first = np.unique(ids[some][top], return_index=True)
                top = top[np.sort(first)[:k]]
                out_q += [q] * len(top)
                out_v.append(ids[some][top])
                out_s.append(score[top])
        columns = [np.array(out_q, np.int64), np.concatenate([np.zeros(0, np.int64), *out_v]), np.concatenate([np.zeros(0), *out_s])]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    return run


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that have a direction: finite, not zero, of the commonest length."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (length["n"] if length else 0))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    list_size: int = 512,
    most_lists: int = 4096,
    sample: int = 20_000,
    replicas: int = 4,
    boundary: float = 1.05,
    reach: float = 1.4,
    share_read: float = 1 / 5,
    least_read: int = 48,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` nearest ``vectors`` by cosine, its own id left out.

    Both tables hold ``vec_id`` and ``embedding``. Vectors that are null, zero, not finite or of another length
    than most take no part. Ties go to the smaller id. Rows that repeat an id count as one vector
    at its best score. With fewer than ``k`` candidates all are returned. All vectors are indexed; at most about
    ``sample`` of them place the centroids. Up to ``replicas`` lists hold a vector whose distances to their
    centroids lie within ``boundary``. A query reads the lists within ``reach``, up to ``share_read`` of all lists or
    ``least_read``, whichever is more.
    """
    vectors = settle(usable(vectors), "vectors")
    total = vectors.count()
    chance = min(1.0, sample / max(total, 1))
    drawn = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < chance * (1 << 30)).select("embedding").toArrow()
    if not drawn.num_rows:
        drawn = vectors.limit(1).select("embedding").toArrow()
    schema = "query_id long, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lists = min(max(total // list_size, 1), most_lists, max(drawn.num_rows // 8, 1))
    graph = CentroidGraph.of(balanced_centroids(matrix(drawn.column("embedding")), lists))

    listed = "vec_id long, embedding array<double>, lists array<int>"
    postings = settle(vectors.mapInArrow(_listed(graph.search, boundary, replicas, 1e-6), listed), "posting-lists")
    width = len(drawn.column("embedding")[0])
    asked = usable(queries).where(F.size("embedding") == width)
    most_read = max(least_read, math.ceil(share_read * len(graph.centroids)))
    asked = settle(asked.mapInArrow(_listed(graph.rank, reach, most_read, 1e-6), listed), "list-queries")

    def lengths(of: DataFrame, part: int, name: str) -> DataFrame:
        return of.select(F.explode("lists").alias("list")).groupBy("list").agg(F.ceil(F.count("*") / part).cast("int").alias(name))

    parts = lengths(postings, PART, "parts").join(lengths(asked, QUERIES, "query_parts"), "list")
    # One row for each centroid, of which there are at most ``most_lists``.
    parts = F.broadcast(settle(parts, "list-parts"))

    def spread(of: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own part of a list, met by all parts of the other side."""
        mine = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own[:-1])
        theirs = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1])
        return of.withColumn("list", F.explode("lists")).join(parts, "list").select("vec_id", "embedding", "list", mine, theirs)

    keys = ["list", "part", "query_part"]
    found = (
        spread(asked, "query_parts", "parts")
        .groupBy(*keys)
        .cogroup(spread(postings, "parts", "query_parts").groupBy(*keys))
        .applyInArrow(_nearest(k), schema)
    )
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
