"""Near-duplicate documents with circulant MinHash, every link confirmed on full shingle sets.

Two random permutations make a whole signature: the first places a shingle on a circle, the
second, turned by one more step for each coordinate, gives the value there. A shingle's values for all
coordinates are therefore one contiguous piece of a table. Coordinates are banded; documents
that share a band are candidates.

Groups of copies may be huge, so candidates are never paired with each other. Documents with the same
shingle set count once. Each remaining one is first compared with the smallest it shares
a band with, then with the smallest of each of its bands that is not yet in its
component. Only what still differs from its band's first document is compared with the rest
of the band, inside the join, which returns no more than the links it finds. So linked
documents that share a band end in one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeway.llm.components import connected_components
from mergeway.llm.tables import let, settle
from mergeway.llm.textscan import blocks, mix, shingles

CIRCLE = 1 << 20
WIDTH = 7
#: Ids of documents are dealt to so many buckets, at most 2,097,152 small rows to broadcast.
BUCKETS = 1 << 21


def bands_for(percent: int, missed: float = 1e-6) -> int:
    """So many bands that a pair with just this similarity shares none with a chance of at most ``missed``."""
    return ceil(log(missed) / log1p(-((percent / 100) ** WIDTH))) if percent < 100 else 1


class CirculantMinHash:
    """Signatures of ``bands * width`` coordinates from two permutations."""

    def __init__(self, bands: int, width: int = WIDTH, seed: int = 7):
        random = np.random.default_rng(seed)
        self.bands, self.width, n = bands, width, bands * width
        self.place = random.permutation(CIRCLE).astype(np.uint32)
        value = random.permutation(CIRCLE).astype(np.uint32)
        self.turned = np.lib.stride_tricks.sliding_window_view(np.concatenate((value, value[: n - 1])), n)
        self.factors = random.integers(1, 1 << 62, width, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.band = np.arange(bands, dtype=np.uint64)

    def signature(self, items: np.ndarray) -> np.ndarray:
        at = self.place[items >> np.uint64(44)]
        least = self.turned[at[:2048]].min(axis=0)
        for k in range(2048, len(at), 2048):
            np.minimum(least, self.turned[at[k : k + 2048]].min(axis=0), out=least)
        return least

    def keys(self, items: np.ndarray) -> np.ndarray:
        """One 64-bit key for each band; equal keys mean equal coordinates in that band."""
        parts = self.signature(items).reshape(self.bands, self.width).astype(np.uint64)
        return mix(mix((parts * self.factors).sum(axis=1, dtype=np.uint64)) + self.band).view(np.int64)


def _signed(size: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = CirculantMinHash(bands)
        for batch in batches:
            counts, sets, keys = [], [], []
            for _, data, rows in blocks(batch.column("text")):
                for items in shingles(data, rows, size):
                    counts.append(len(items))
                    with np.errstate(over="ignore"):
                        own = np.array([mix(items).sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(items + np.uint64(1)))], np.uint64)
                    sets.append(own.tobytes() if len(items) else None)
                    keys.append(hasher.keys(items) if len(items) else None)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, rows in blocks(batch.column("text")):
                found = list(shingles(data, rows, size))
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(found).view(np.int64))
                yield pa.record_batch([batch.column("doc_id")[first : first + len(found)], lists], ["v", "items"])

    return run


def _similar(x: Column, y: Column, percent: int) -> Column:
    """Whether two sets, given as arrays, share ``percent`` of their union."""
    return let(
        F.size(F.array_intersect(x, y)), lambda same: 100 * same >= percent * (F.size(x) + F.size(y) - same)
    )


def _comparable(m: Column, n: Column, percent: int) -> Column:
    """Sets of so different sizes can't reach the similarity."""
    return (100 * F.least(m, n)) >= percent * F.greatest(m, n)


def _in_buckets(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``docs`` that share a bucket with some of ``ids`` (``left_semi``), or the others (``left_anti``).

    They are told apart where they are read, so that later joins shuffle few whole texts.
    """
    bucket = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(BUCKETS))
    buckets = ids.select(bucket.alias("id_bucket")).distinct()
    return docs.join(F.broadcast(buckets), bucket == buckets["id_bucket"], how)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``, one row per row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when their sets of ``size``-word shingles overlap by ``percent`` of their
    union or more. ``component_id`` is the smallest ``doc_id`` that links lead to; that document is kept. White
    space and the case of A to Z don't count. Texts without words, null or empty, have no
    shingles and stay alone. Rows that share an id count as one document with the links of
    each. A row without an id is linked with nothing, has no component and is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = settle(
        texts.mapInArrow(_signed(size, bands_for(percent)), "doc_id long, n_shingles long, set_key binary, bands array<long>"), "minhash"
    )
    named = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    # Written once, so that joins can split a set with very many copies.
    sets = settle(named.groupBy("set_key").agg(F.min("doc_id").alias("v")), "distinct-sets")
    equal = named.join(sets, "set_key").where("doc_id != v").select(F.col("doc_id").alias("a"), F.col("v").alias("b"))

    members = (
        named.join(sets.select("set_key", "v"), "set_key")
        .where("doc_id = v")
        .select("v", "n_shingles", F.explode("bands").alias("band"))
    )
    heads = members.groupBy("band").agg(F.min("v").alias("head"), F.max("v").alias("last")).where("head < last")
    # Most bands have one document. So rows that repeat an id are merged once those bands are gone.
    members = settle(members.join(heads.select("band", "head"), "band").dropDuplicates(["v", "band"]), "bands")
    sizes = members.groupBy("v").agg(F.max("n_shingles").alias("n"))
    compared = sizes.select(F.col("v").alias("doc_id"))
    items = settle(
        _in_buckets(texts, compared, "left_semi").join(compared, "doc_id", "left_semi").mapInArrow(_sets(size), "v long, items array<long>"),
        "shingle-sets",
    )

    def confirm(pairs: DataFrame) -> DataFrame:
        """The pairs ``a, b`` whose full sets are similar enough."""
        with_b = pairs.join(items.select(F.col("v").alias("b"), F.col("items").alias("items_b")), "b")
        both = with_b.join(items.select(F.col("v").alias("a"), F.col("items").alias("items_a")), "a")
        return both.where(_similar(F.col("items_a"), F.col("items_b"), percent)).select("a", "b")

    def labelled(links: DataFrame) -> DataFrame:
        """``members`` with the component that each belongs to so far."""
        known = connected_components(links).select(F.col("vertex").alias("v"), "component")
        return members.join(known, "v", "left").withColumn("component", F.coalesce("component", "v"))

    def head_sizes(pairs: DataFrame) -> DataFrame:
        return pairs.join(sizes.select(F.col("v").alias("a"), F.col("n").alias("n_a")), "a").where(
            _comparable(F.col("n_a"), F.col("n_shingles"), percent)
        )

    first = members.groupBy("v", "n_shingles").agg(F.min("head").alias("a")).where("a < v")
    links = settle(confirm(head_sizes(first).select("a", F.col("v").alias("b"))), "near-links")

    now = labelled(links)
    of_heads = now.where("v = head").select("band", F.col("component").alias("head_component"))
    apart = now.join(of_heads, "band").where("component != head_component")
    stars = apart.select(F.col("head").alias("a"), "v", "n_shingles").distinct().join(first.select("a", "v"), ["a", "v"], "left_anti")
    links = settle(links.unionAll(confirm(head_sizes(stars).select("a", F.col("v").alias("b")))), "near-links")

    now = settle(labelled(links), "near-labels")
    of_heads = now.where("v = head").select("band", F.col("component").alias("head_component"))
    apart = now.join(of_heads, "band").where("component != head_component").select("band", "v", "component", "head")
    apart = settle(apart, "near-apart")
    others = now.join(apart.select("band").distinct(), "band", "left_semi").select("band", "v", "component").join(items, "v")
    apart = apart.join(items, "v").select(
        "band", F.col("v").alias("b"), F.col("component").alias("component_b"), "head", F.col("items").alias("items_b")
    )
    rest = others.join(
        apart,
        (others["band"] == apart["band"])
        & (F.col("component") != F.col("component_b"))
        & (F.col("v") != F.col("head"))
        & _comparable(F.size("items"), F.size("items_b"), percent)
        & _similar(F.col("items"), F.col("items_b"), percent),
    ).select(F.col("v").alias("a"), "b")
    links = links.unionAll(rest).unionAll(equal)
    components = connected_components(links).select(F.col("vertex").alias("doc_id"), "component")
    return signed.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"),
    )


def keep_first_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the first document of each group of near duplicates; all columns stay."""
    copies = settle(near_duplicates(docs, size, percent).where("NOT kept").select("doc_id"), "near-copies")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    some = _in_buckets(docs, copies, "left_semi").join(copies, "doc_id", "left_anti")
    return some.select(*columns).unionAll(_in_buckets(docs, copies, "left_anti").select(*columns))
