"""CSV round trips over awkward texts, and item pairs against brute force."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mergeway.plans.baskets import ITEM_PAIRS_SQL, items_bought_together, pairs_in_groups
from mergeway.session import new_work_dir
from mergeway.sinks.csv import read_csv, write_csv
from tests.oracle import assert_same, duck

TEXTS = [
    None, "", " ", "  padded\t", "a,b", 'say "hi"', '"', '""', "\\", 'back\\"slash', "a\\", "\n", "a\nb", "a\r\nb", "\r", "a\rb",
    "\r\n", "#note", "null", "é é 😀", " ", "﻿mark", "'", "x" * 200_000, "a\x00b", "\x00", "\x01",
]


def test_csv_round_trip(spark):
    rows = [(i, a, b) for i, (a, b) in enumerate(itertools.chain(zip(TEXTS, reversed(TEXTS)), ((t, t) for t in TEXTS)))]
    df = spark.createDataFrame(rows, "n int, a string, b string")
    path = new_work_dir(spark, "csv")
    write_csv(df, path, rows_per_file=5)
    assert sorted(map(tuple, read_csv(spark, path, df.schema).collect())) == rows
    with pytest.raises(ValueError):
        write_csv(df.select("a"), path)
    with pytest.raises(TypeError):
        write_csv(df.select("n", F.array("a").alias("list")), path)


def test_pairs_equal_brute_force(spark):
    rnd = random.Random(3)
    groups = {g: rnd.sample(range(40), rnd.randint(1, 30)) for g in [None, *"abcdefgh"]}
    want = Counter(p for items in groups.values() for p in itertools.combinations(sorted(f"s{i:02}" for i in items), 2))
    df = spark.createDataFrame([(g, f"s{i:02}") for g, items in groups.items() for i in items], "g string, i string")
    for size in (1, 4, 100):
        got = {(r.item_a, r.item_b): r.groups for r in pairs_in_groups(df, "g", "i", size).collect()}
        assert got == want


def test_one_basket_of_thousands(spark):
    df = spark.range(3000).select(F.lit("big").alias("g"), F.col("id").cast("string").alias("i"))
    pairs = pairs_in_groups(df, "g", "i").agg(F.count("*"), F.max("groups"), F.count(F.when(F.col("item_a") >= F.col("item_b"), 1)))
    assert tuple(pairs.first()) == (3000 * 2999 // 2, 1, 0)


def test_items_bought_together_equal_sql(spark, sf001):
    assert_same(items_bought_together(spark, sf001), duck(sf001), ITEM_PAIRS_SQL)
