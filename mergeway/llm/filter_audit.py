"""What each of several quality filters removes, in every order in which they can run.

One pass of a byte transducer measures the texts. It has two states, within a word or not, and two tables:
the class of a byte, and what a state does on that class (begin a word, end it, count a character, a capital,
a symbol). After each byte the state depends on that byte's class alone, so the pass runs over all bytes of a
block at once. The spans of words go into a hash table that compares the bytes before it calls two words equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeway.llm.tables import settle
from mergeway.llm.textscan import blocks, mix, range_hashes

#: Classes of bytes; bytes 0x80 to 0xBF continue a UTF-8 character.
BLANK, PLAIN, CAPITAL, SYMBOL, CONTINUED = range(5)
CLASS = np.full(256, PLAIN, np.uint8)
CLASS[[0x20, *range(0x09, 0x0E)]] = BLANK
CLASS[0x41:0x5B] = CAPITAL
CLASS[[ord(c) for c in "#$%&*|"]] = SYMBOL
CLASS[0x80:0xC0] = CONTINUED
#: What happens on a byte of each class; the two rows are the states between words and within one.
BEGIN, END, CHARACTER, UPPER, SIGN = 1, 2, 4, 8, 16
ACTIONS = np.array(
    [
        [CHARACTER, BEGIN | CHARACTER, BEGIN | CHARACTER | UPPER, BEGIN | CHARACTER | SIGN, BEGIN],
        [END | CHARACTER, CHARACTER, CHARACTER | UPPER, CHARACTER | SIGN, 0],
    ],
    np.uint8,
)
MEASURES = ("words", "distinct_words", "characters", "capitals", "symbols")


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the spans of equal ``sizes`` that begin at ``a`` and ``b`` hold the same bytes."""
    same = np.ones(len(a), bool)
    long = np.flatnonzero(sizes > 64)
    for i in long.tolist():
        same[i] = np.array_equal(data[a[i] : a[i] + sizes[i]], data[b[i] : b[i] + sizes[i]])
    left = np.flatnonzero(sizes <= 64)
    at = 0
    while len(left):
        same[left] &= data[a[left] + at] == data[b[left] + at]
        at += 1
        left = left[same[left] & (sizes[left] > at)]
    return same


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """How many different words each of ``n`` rows has; ``rows`` tells the row of each word.

    All words look for their slots at the same time. One that finds another word there goes on to the next slot.
    """
    sizes, keys = ends - starts, mix(range_hashes(data, starts, ends) + rows.astype(np.uint64))
    slots = np.full(1 << max(2 * len(starts), 1).bit_length(), -1)
    slot = (keys & np.uint64(len(slots) - 1)).astype(np.int64)
    left, found = np.arange(len(starts)), np.zeros(n, np.int64)
    while len(left):
        free = left[slots[slot[left]] < 0]
        slots[slot[free]] = free
        there = slots[slot[left]]
        found += np.bincount(rows[left[there == left]], minlength=n)
        same = (keys[there] == keys[left]) & (rows[there] == rows[left]) & (sizes[there] == sizes[left])
        likely = np.flatnonzero(same & (there != left))
        same[likely] = _same_bytes(data, starts[there[likely]], starts[left[likely]], sizes[left[likely]])
        left = left[~same]
        slot[left] = (slot[left] + 1) & (len(slots) - 1)
    return found


def measures(texts: pa.Array) -> Iterator[np.ndarray]:
    """The ``MEASURES`` of some texts at a time, one row for each text. Null counts as empty."""
    # A closing line break ends the last word of each text.
    line_break, nothing = pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string())
    closed = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), line_break, nothing)
    for _, data, begin in blocks(closed):
        classes = CLASS[data]
        within = np.zeros(len(data), np.intp)
        within[1:] = classes[:-1] != BLANK
        done = ACTIONS[within, classes]
        starts, ends = np.flatnonzero(done & BEGIN), np.flatnonzero(done & END)
        rows = np.searchsorted(begin, starts, "right") - 1
        n = len(begin) - 1

        def count(action: int, done=done, begin=begin) -> np.ndarray:
            return np.add.reduceat((done & action) != 0, begin[:-1], dtype=np.int64)

        words = np.bincount(rows, minlength=n)
        yield np.stack([words, distinct_words(data, starts, ends, rows, n), count(CHARACTER) - 1, count(UPPER), count(SIGN)], axis=1)


def measure_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of each whole ``text`` in its place: a struct ``text`` of ``MEASURES``, all ``long``.

    Words are separated by ASCII white space; capitals are A to Z, symbols any of ``#$%&*|``. Null and empty
    texts measure zero.
    """
    kind = "struct<" + ", ".join(f"{m}: long" for m in MEASURES) + ">"
    rest = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest"), F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros((0, len(MEASURES)), np.int64), *measures(batch.column("text"))])
            struct = pa.StructArray.from_arrays([pa.array(column) for column in found.T], MEASURES)
            yield pa.RecordBatch.from_arrays([batch.column("rest"), struct], ["rest", "text"])

    measured = rest.mapInArrow(run, f"rest {rest.schema['rest'].dataType.simpleString()}, text {kind}")
    return measured.select(*[F.col("text") if c == "text" else F.col(f"rest.`{c}`").alias(c) for c in docs.columns])


def failed_filters(docs: DataFrame, part: str, conditions: dict[str, str]) -> DataFrame:
    """``doc_id, part, text_key, failed``: the letters of all ``conditions`` that a document's text meets.

    ``conditions`` are SQL over ``MEASURES``, by one letter each. A null ``part`` counts as empty text;
    ``text_key`` is the text's SHA-256.
    """
    rows = docs.select(
        F.col("doc_id").alias("doc_id"),
        F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text_key"),
        "text",
    )
    letters = [F.when(F.expr(condition), letter).otherwise("") for letter, condition in conditions.items()]
    return measure_texts(rows).select("doc_id", "part", "text_key", "text.*").select("doc_id", "part", "text_key", F.concat(*letters).alias("failed"))


def filter_interactions(docs: DataFrame, labels: DataFrame, part: str, conditions: dict[str, str], copies: str) -> DataFrame:
    """What the filters remove from each ``part`` of ``docs``, for every order and every step of it.

    ``conditions`` are the filters as SQL over ``MEASURES``, by letter. One more, named ``copies``, removes
    documents whose text a smaller ``doc_id`` (null last) has as well. ``labels`` has ``doc_id, quality, toxic``;
    documents without a label are neither good nor toxic, and of repeated labels one that says 1 counts. Rows that
    repeat a ``doc_id``, part and text count each and are no copies of one another.

    One row for each ``part, filter_order, step`` with counts of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (would be removed, but are gone already), ``unique_fails`` (fail this
    filter only), ``good_lost``, ``toxic_lost``, and ``shapley``: what the filter removes, summed over all orders.
    An empty table has no parts and gives no rows.
    """
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    alike = ["doc_id", "text_key", "part", "failed", "good", "toxic"]
    rows = failed_filters(docs, part, conditions).join(marked, "doc_id", "left").select(*alike[:4], *flags)
    # Short rows without texts, read twice below.
    rows = settle(rows.groupBy(*alike).agg(F.count("*").alias("n")), "failed-filters")
    profile = ["part", "failed", "good", "toxic"]
    # Equal texts fail the same filters, so the first document of each text is all that the last filter spares.
    first = rows.groupBy("text_key").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *profile, "n")).alias("first")).select("first.*")
    total = rows.groupBy(*profile).agg(F.sum("n").alias("n"))
    spared = first.groupBy(*profile).agg(F.sum("n").alias("n"))
    as_copies = F.concat("failed", F.lit(copies)).alias("failed")
    counted = (
        total.select("part", as_copies, "good", "toxic", "n")
        .unionByName(spared.select("part", as_copies, "good", "toxic", (-F.col("n")).alias("n")))
        .unionByName(spared)
    )
    counts = [F.sum("n").alias("n"), F.sum(F.expr("IF(good, n, 0)")).alias("good"), F.sum(F.expr("IF(toxic, n, 0)")).alias("toxic")]
    parts = counted.groupBy("part", "failed").agg(*counts).groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("profiles"))
    return _steps(parts, [*conditions, copies])


def _steps(parts: DataFrame, letters: list[str]) -> DataFrame:
    """A row for each order and step, from the ``profiles`` (at most one for each set of failed filters) of a part."""
    orders = F.array(*[F.lit("".join(order)) for order in permutations(sorted(letters))])
    steps = parts.select("*", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    own, earlier = F.substr("filter_order", F.col("step"), F.lit(1)), F.substr("filter_order", F.lit(1), F.col("step") - 1)

    def total(field: str, counts) -> Column:
        return F.aggregate(F.filter("profiles", counts), F.lit(0).cast("long"), lambda n, p: n + p[field])

    def survives(p: Column, filters: Column) -> Column:
        return F.call_function("translate", p["failed"], filters, F.lit("")) == p["failed"]

    def fails(p: Column) -> Column:
        return F.contains(p["failed"], own)

    def removed(p: Column) -> Column:
        return fails(p) & survives(p, earlier)

    # Of the filters that a document fails, each comes first in an equal share of the orders.
    shares = F.aggregate(
        F.filter("profiles", fails), F.lit(0).cast("long"), lambda n, p: (n + p["n"] * factorial(len(letters)) / F.length(p["failed"])).cast("long")
    )
    return steps.select(
        "part",
        "filter_order",
        "step",
        total("n", lambda p: survives(p, F.concat(earlier, own))).alias("kept"),
        total("n", removed).alias("removed"),
        total("n", lambda p: fails(p) & ~survives(p, earlier)).alias("redundant"),
        total("n", lambda p: p["failed"] == own).alias("unique_fails"),
        total("good", removed).alias("good_lost"),
        total("toxic", removed).alias("toxic_lost"),
        shares.alias("shapley"),
    )
