"""Mixing sources to target weights with pivotal dependent rounding.

Every document of a source is wanted the same, usually fractional, number of times. It is taken one of the
two whole numbers of times around that: only the fraction, the chance of one more copy, is drawn. Rounding each alone would let a source drift from its target. Instead two documents at a time trade
words at random, without bias, until one of them is certain to get the copy or not to; the other
carries the rest on. The traded words balance exactly, so a source misses its target
only by what its very last document carries. Blocks of a source are folded
side by side, their last documents again in blocks, until one is left: a reduction tree.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergeway.llm.tables import let, settle

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 256
ITEM = "struct<size:bigint,doc_id:bigint,text_key:bigint,source:string,copies:double>"


def source_targets(sizes: DataFrame, weights: list[float], most: int) -> DataFrame:
    """``source, source_size, documents, target``; one row for each source.

    Sources in code point order (null last) take the weights in turn and share the total size
    by them. No target exceeds ``most`` times its source's size. With sources ordered by
    that limit for each unit of weight, those that stop at it come first, so running sums
    find the share of the others without repeated passes.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limited = (
        per_source.withColumn("weight", F.get(cycle, turn % len(weights)))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
    )
    everything = Window.partitionBy()
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    shares = limited.withColumn("share", left / weight_left)
    # From the first source under its limit on, all take the same share for each unit of weight.
    level = F.max(F.when(F.col("share") <= F.col("ratio"), F.col("share"))).over(everything)
    target = F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))
    return shares.withColumn("target", target).select("source", "source_size", "documents", "target")


def _uniform(*of: Column) -> Column:
    return F.pmod(F.xxhash64(*of), F.lit(1 << 30)) / float(1 << 30)


def _trade(carry: Column, item: Column, seed: int) -> Column:
    """One pairing: ``done`` holds a whole number of copies, ``carry`` the rest."""

    def with_copies(x: Column, copies: Column) -> Column:
        return x.withField("copies", copies.cast("double"))

    down_to = F.floor(carry["copies"])
    part = carry["copies"] - down_to
    need_up, need_down = carry["size"] * (1 - part), carry["size"] * part
    give, take = item["size"] * item["copies"], item["size"] * (1 - item["copies"])

    def settle_one(t: Column) -> Column:
        whole = F.when(t["rises"], need_up <= give).otherwise(need_down <= take)
        amount = F.when(t["rises"], t["up"]).otherwise(-t["down"])
        other = F.least(F.greatest(item["copies"] - amount / item["size"], F.lit(0.0)), F.lit(1.0))
        return F.when(
            whole,
            F.struct(
                with_copies(carry, down_to + t["rises"].cast("int")).alias("done"),
                with_copies(item, other).alias("carry"),
            ),
        ).otherwise(
            F.struct(
                with_copies(item, F.when(t["rises"], 0).otherwise(1)).alias("done"),
                with_copies(carry, carry["copies"] + amount / carry["size"]).alias("carry"),
            )
        )

    up, down = F.least(need_up, give), F.least(need_down, take)
    chance = _uniform(F.lit(seed), carry["doc_id"], carry["text_key"], item["doc_id"], item["text_key"])
    traded = let(F.struct((chance * (up + down) < down).alias("rises"), up.alias("up"), down.alias("down")), settle_one)
    return F.when(part < 1e-9, F.struct(carry.alias("done"), item.alias("carry"))).otherwise(traded)


def _fold(items: Column, seed: int) -> Column:
    """Pair a block's documents from the longest to the shortest, so that a short one is left."""
    start = F.struct(F.lit(None).cast(f"array<{ITEM}>").alias("done"), F.get(items, F.lit(0)).alias("carry"))
    start = start.withField("done", F.array().cast(f"array<{ITEM}>"))

    def step(state: Column, item: Column) -> Column:
        return let(
            _trade(state["carry"], item, seed),
            lambda t: F.struct(F.array_append(state["done"], t["done"]).alias("done"), t["carry"].alias("carry")),
        )

    return F.aggregate(F.slice(items, F.lit(2), F.greatest(F.size(items) - 1, F.lit(0))), start, step)


def mix_sources(docs: DataFrame, weights: list[float] = (5, 2, 1), most: int = 3, seed: int = 17) -> DataFrame:
    """How many copies of each document the mix takes.

    One row per row of ``docs`` (``doc_id``, ``text``, ``source``; others are ignored):
    ``doc_id, text_key, size, source_size, target, copies, taken``. ``size`` counts words, ``taken`` is ``copies``
    times ``size``. Documents are taken whole, one of the two whole numbers of times around the share that
    their source needs, so never more than ``most`` times. Null texts have size 0 and
    are taken once, as are texts without words. Null sources form a source of their own. The
    same rows give the same draw.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_key"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    sizes = settle(rows.withColumn("spread", F.coalesce("doc_id", F.monotonically_increasing_id())), "mix-sizes")
    targets = settle(source_targets(sizes, list(weights), most), "mix-targets")
    largest = targets.agg(F.max("documents")).first()[0] or 0
    wanted = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    known = targets.select(F.col("source").alias("of"), "source_size", "documents", "target", F.floor(wanted + 1e-9).alias("certain"))
    joined = sizes.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    item = F.struct("size", "doc_id", "text_key", "source", F.greatest(wanted - F.col("certain"), F.lit(0.0)).alias("copies"))
    level = joined.where("size > 0").select(
        item.cast(ITEM).alias("item"),
        F.ceil(F.col("documents") / BLOCK).alias("blocks"),
        F.pmod(F.xxhash64("spread", "text_key"), F.ceil(F.col("documents") / BLOCK)).alias("block"),
    )
    done, blocks = [], ceil(largest / BLOCK)
    while True:
        folded = settle(
            level.groupBy(F.col("item.source").alias("source"), "blocks", "block")
            .agg(F.sort_array(F.collect_list("item"), asc=False).alias("items"))
            .select("blocks", "block", _fold(F.col("items"), seed).alias("state")),
            "mix-level",
        )
        done.append(folded.select(F.explode("state.done").alias("item")))
        up = F.ceil(F.col("blocks") / BLOCK)
        level = folded.select(F.col("state.carry").alias("item"), up.alias("blocks"), F.pmod("block", up).alias("block"))
        if blocks <= 1:
            break
        blocks = ceil(blocks / BLOCK)
    last = F.floor(F.col("item.copies") + _uniform(F.lit(seed), F.col("item.doc_id"), F.col("item.text_key")) + 1e-9)
    done.append(level.select(F.col("item").withField("copies", last.cast("double")).alias("item")))
    drawn = done[0]
    for part in done[1:]:
        drawn = drawn.unionAll(part)
    drawn = drawn.select("item.*").select(
        "doc_id", "text_key", "source", "size", F.round("copies").cast("long").alias("copies")
    )
    empty = sizes.where("size = 0").select("doc_id", "text_key", "source", "size", F.lit(0).cast("long").alias("copies"))
    copies = F.when(F.col("size") == 0, F.lit(1).cast("long")).otherwise(F.col("certain") + F.col("copies"))
    return (
        drawn.unionAll(empty)
        .join(known, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", copies)
        .select(
            "doc_id",
            "text_key",
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def take_mix(docs: DataFrame, weights: list[float] = (5, 2, 1), most: int = 3, seed: int = 17) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; all columns stay.

    Rows that repeat both id and text are each taken as often as the one drawn most.
    """
    drawn = (
        mix_sources(docs, weights, most, seed)
        .groupBy("doc_id", "text_key")
        .agg(F.max("copies").cast("int").alias("copies"))
        .where("copies > 0")
        .select(F.col("doc_id").alias("of"), "text_key", F.sequence(F.lit(1), "copies").alias("copies"))
    )
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.coalesce(F.xxhash64("text"), F.lit(0)).alias("key")
    )
    same = F.col("row.doc_id").eqNullSafe(F.col("of")) & (F.col("key") == F.col("text_key"))
    return rows.join(drawn.hint("shuffle_hash"), same).select("row", F.explode("copies")).select("row.*")
