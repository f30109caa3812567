"""Operators on small hand-built rows, odd rows included."""

import pytest
from pyspark.sql import functions as F

from mergeway.operators.dedup import latest_per_key
from mergeway.operators.merge import DuplicateKeyError, label_actions, merge_upsert
from mergeway.operators.patch import field_states, patch_documents
from mergeway.operators.reshape import explode_flatten


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle"])
def test_merge_takes_nulls_and_inserts(spark, strategy):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    batch = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    out = merge_upsert(target, batch, ["k"], strategy=strategy)
    assert rows(out, "k", "v") == [(1, "a"), (2, None), (3, "c")]


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle"])
def test_merge_keeps_target_only_columns_and_null_keys(spark, strategy):
    target = spark.createDataFrame([(1, "a", "x"), (None, "n", "y")], "k int, v string, extra string")
    batch = spark.createDataFrame([(1, "b"), (None, "m")], "k int, v string")
    out = merge_upsert(target, batch, ["k"], strategy=strategy)
    # With "=" keys a null key matches nothing and is inserted again.
    assert rows(out.fillna({"k": -1}), "k", "v", "extra") == [(-1, "m", None), (-1, "n", "y"), (1, "b", "x")]
    safe = merge_upsert(target, batch, ["k"], null_safe=True, strategy=strategy)
    assert rows(safe.fillna({"k": -1}), "k", "v", "extra") == [(-1, "m", "y"), (1, "b", "x")]


def test_merge_twice_equals_once(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    batch = spark.createDataFrame([(2, "z"), (3, "c")], "k int, v string")
    once = merge_upsert(target, batch, ["k"])
    twice = merge_upsert(once, batch, ["k"])
    assert rows(once, "k", "v") == rows(twice, "k", "v")


def test_merge_duplicate_policies(spark):
    batch = spark.createDataFrame([(1, "old", 1), (1, "new", 2), (2, "x", 1)], "k int, v string, t int")
    with pytest.raises(DuplicateKeyError):
        merge_upsert(None, batch, ["k"], on_duplicate="error")
    first = merge_upsert(None, batch, ["k"], on_duplicate="first", order=[("t", "desc")])
    last = merge_upsert(None, batch, ["k"], on_duplicate="last", order=[("t", "desc")])
    assert rows(first, "k", "v") == [(1, "old"), (2, "x")]
    assert rows(last, "k", "v") == [(1, "new"), (2, "x")]


def test_merge_only_if_newer_and_insert_only(spark):
    target = spark.createDataFrame([(1, 5, "t1", "c1"), (2, None, "t2", "c2")], "k int, ver int, v string, created string")
    batch = spark.createDataFrame([(1, 4, "old", "cX"), (2, 1, "new", "cY"), (3, 1, "ins", "cZ")],
                                  "k int, ver int, v string, created string")
    out = merge_upsert(target, batch, ["k"], only_if_newer="ver", update_cols=["ver", "v"])
    assert rows(out, "k", "ver", "v", "created") == [(1, 5, "t1", "c1"), (2, 1, "new", "c2"), (3, 1, "ins", "cZ")]


def test_latest_per_key_orders_nulls_last_and_groups_null_keys(spark):
    df = spark.createDataFrame([("a", None, 3), ("a", 5, 1), ("a", 5, 2), (None, 1, 1), (None, 2, 1)],
                               "k string, d int, seq int")
    out = latest_per_key(df, ["k"], [("d", "desc"), ("seq", "desc")])
    assert rows(out.fillna({"k": "-"}), "k", "d", "seq") == [("-", 2, 1), ("a", 5, 2)]
    asc = latest_per_key(df, ["k"], [("seq", "asc")])
    assert sorted(r.seq for r in asc.collect()) == [1, 1]


def test_label_actions(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    b = spark.createDataFrame([(2, "z"), (3, "c")], "k int, v string")
    assert rows(label_actions(t, b, ["k"]), "k", "action", "v") == [(1, "kept", "a"), (2, "updated", "z"), (3, "inserted", "c")]


def test_explode_pairs_each_child_with_its_parent(spark):
    df = spark.createDataFrame([("A", ["x", "y"]), ("B", ["z"]), ("C", [])], "p string, kids array<string>")
    df = df.withColumn("kids", F.transform("kids", lambda k: F.struct(k.alias("name"))))
    out = explode_flatten(df, "kids", ["p"])
    assert rows(out.fillna({"name": "-"}), "p", "name") == [("A", "x"), ("A", "y"), ("B", "z"), ("C", "-")]


def test_patch_documents_keeps_absent_apart_from_null(spark):
    recs = spark.createDataFrame(
        [('{"id": "1", "a": 1, "b": 2}', 1), ('{"id": "1", "b": null, "c": 3}', 2), ('{"id": null, "a": 9}', 3)],
        "j string, seq int",
    ).select(F.parse_json("j").alias("rec"), "seq")
    state = patch_documents(recs, "id", {"id": "string", "a": "int", "b": "int", "c": "int", "d": "int"}, ["seq"])
    assert rows(state, "id", "a", "b", "c", "d") == [("1", 1, None, 3, None)]
    fields = field_states(recs, "id", ["seq"])
    assert rows(fields, "field", "value") == [("a", "1"), ("b", None), ("c", "3"), ("id", '"1"')]
