"""Running aggregates per key against a brute-force computation."""

import random

import pytest
from pyspark.sql import functions as F

from mergeway.operators.running import running_by_key


def brute(rows, desc):
    """For each row: count of non-null v and min/max of w over rows of its key
    that come at or before it (order t, then tie id)."""
    out = {}
    for r in rows:
        k, t, tie, v, w = r
        prior = [
            s for s in rows
            if s[0] == k and (
                ((s[1] > t) if desc else (s[1] < t)) or (s[1] == t and s[2] <= tie)
            )
        ]
        ws = [s[4] for s in prior if s[4] is not None]
        out[(k, t, tie)] = (
            sum(1 for s in prior if s[3] is not None),
            float(min(ws)) if ws else None,
            float(max(ws)) if ws else None,
        )
    return out


@pytest.mark.parametrize("length", [1, 7, 1000])
@pytest.mark.parametrize("desc", [False, True])
def test_running_matches_brute_force(spark, length, desc):
    rnd = random.Random(length * 2 + desc)
    rows = []
    tie = 0
    # One hot key holds most rows, so it spans many slices; a null
    # key and a few small keys sit beside it.
    for key, n in [("hot", 300), ("a", 5), ("b", 1), (None, 7), ("c", 40)]:
        for _ in range(n):
            tie += 1
            t = rnd.randint(-20, 50)  # repeated times
            v = rnd.choice([None, 1])
            w = rnd.choice([None, rnd.randint(-100, 100)])
            rows.append((key, t, tie, v, w))
    df = spark.createDataFrame(rows, "k string, t long, tie long, v int, w long")
    out = running_by_key(
        df, ["k"], "t", {"n": ("count", "v"), "lo": ("min", "w"), "hi": ("max", "w")}, slice_length=length,
        ties=[F.col("tie").asc()], latest_first=desc,
    )
    got = {(r["k"], r["t"], r["tie"]): (r["n"], r["lo"], r["hi"]) for r in out.collect()}
    assert len(got) == len(rows)
    assert got == brute(rows, desc)


def test_running_keeps_columns_and_empty_input(spark):
    df = spark.createDataFrame([], "k string, t long, v long, extra string")
    out = running_by_key(df, ["k"], "t", {"n": ("count", "v")}, slice_length=10)
    assert out.columns == ["k", "t", "v", "extra", "n"]
    assert out.count() == 0


def test_running_rejects_unknown_aggregate(spark):
    df = spark.createDataFrame([("a", 1)], "k string, t long")
    with pytest.raises(ValueError):
        running_by_key(df, ["k"], "t", {"s": ("sum", "t")}, slice_length=10)
