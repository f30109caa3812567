"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeway.llm.tables import settle


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]


def connected_components(links: DataFrame) -> DataFrame:
    """``vertex, component`` for each end of ``links`` (``a``, ``b``); a component is named by its smallest vertex.

    Alternates two steps until nothing changes: every vertex hands its larger neighbours, then
    its smaller ones, to the smallest vertex it knows. Stars stay stars, chains halve, and no
    vertex ever holds its list of neighbours, so hubs are only counted, never gathered.
    """
    edges = settle(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links"
    )
    before = _fingerprint(edges)
    while before[0]:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (
            larger.join(smallest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*")
            .where("a > b")
            .distinct()
        )
        edges = settle(smaller, "links")
        now = _fingerprint(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("vertex")).distinct().select("vertex", F.col("vertex").alias("component"))
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionAll(roots)
