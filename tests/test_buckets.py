"""Bucketed upserts: untouched files, stopped writers, changing columns, and batches larger than estimated."""

import datetime as dt
import decimal
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from mergeway.operators.merge import broadcast_limit, estimated_size_bytes, measured_size_bytes, merge_upsert
from mergeway.session import new_work_dir
from mergeway.sinks import buckets as bucket_tables
from mergeway.sinks.buckets import ColumnTypeError, upsert_buckets
from mergeway.sinks.tables import TableStore


@pytest.fixture()
def store(spark):
    return TableStore(spark, new_work_dir(spark, "buckets"))


def files(df):
    return {f: os.stat(f.removeprefix("file://")).st_mtime_ns for f in df.inputFiles()}


def test_one_row_leaves_other_buckets_alone(spark, store):
    first = upsert_buckets(store, "t", spark.range(1000).withColumn("v", F.lit("a")), ["id"], buckets=8)
    before = files(first)
    second = upsert_buckets(store, "t", spark.createDataFrame([(7, "b")], "id long, v string"), ["id"])
    after = files(second)
    assert len(before) == 8
    assert len(before.keys() & after.keys()) == 7
    assert all(before[f] == after[f] for f in before.keys() & after.keys())
    assert second.count() == 1000
    assert [r.id for r in second.where("v = 'b'").collect()] == [7]


def test_equals_upserts_of_a_dictionary(spark, store):
    rnd = random.Random(5)
    want = {}
    for step in range(6):
        batch = {rnd.choice([None, *range(60)]): step for _ in range(12)}
        want |= batch
        df = spark.createDataFrame(list(batch.items()), "k int, v int")
        got = upsert_buckets(store, "t", df, ["k"], buckets=5, null_safe=True)
        store.discard("t", keep=1)
        assert {r.k: r.v for r in got.collect()} == want
        assert got.count() == len(want)


def test_a_writer_stopped_before_publishing_changes_nothing(spark, store, monkeypatch):
    upsert_buckets(store, "t", spark.range(20), ["id"], buckets=4)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store, "publish", stop)
        with pytest.raises(RuntimeError):
            upsert_buckets(store, "t", spark.range(20, 40), ["id"])
    again = TableStore(spark, store.root)
    assert again.read("t").count() == 20
    assert upsert_buckets(again, "t", spark.range(20, 40), ["id"]).count() == 40


def test_new_columns_and_wider_types(spark, store):
    day = dt.date(2024, 5, 1)
    one = spark.createDataFrame([(1, 5, 1.5, day, decimal.Decimal("1.5"))], "id long, n int, x float, d date, m decimal(4,1)")
    two = spark.createDataFrame(
        [(2, 1 << 40, 0.1, dt.datetime(2024, 5, 1, 3), decimal.Decimal("12345.25"), "new")],
        "id int, n long, x double, d timestamp_ntz, m decimal(9,2), note string",
    )
    upsert_buckets(store, "t", one, ["id"], buckets=16)
    got = {r.id: r for r in upsert_buckets(store, "t", two, ["id"]).collect()}
    assert tuple(got[1]) == (1, 5, 1.5, dt.datetime(2024, 5, 1), decimal.Decimal("1.50"), None)
    assert tuple(got[2]) == (2, 1 << 40, 0.1, dt.datetime(2024, 5, 1, 3), decimal.Decimal("12345.25"), "new")
    # A batch without a column leaves its values as they are.
    got = {r.id: r for r in upsert_buckets(store, "t", two.select("id", F.lit(3).alias("n")), ["id"]).collect()}
    assert (got[2].n, got[2].note) == (3, "new")


def test_types_without_a_wider_one_are_reported(spark, store):
    upsert_buckets(store, "t", spark.createDataFrame([(1, 5, "a")], "id int, n int, s string"), ["id"])
    with pytest.raises(ColumnTypeError, match="n: int in the table, string in the batch"):
        upsert_buckets(store, "t", spark.createDataFrame([(1, "x")], "id int, n string"), ["id"])
    with pytest.raises(ColumnTypeError, match="id: int in the table, bigint"):
        upsert_buckets(store, "t", spark.range(3), ["id"])
    assert store.latest_version("t") == 1


def test_whole_tables_are_put_into_buckets_once(spark, store):
    store.write("t", spark.range(50).withColumn("v", F.lit(1)))
    got = upsert_buckets(store, "t", spark.createDataFrame([(3, 2), (90, 2)], "id long, v int"), ["id"], buckets=4)
    assert (got.count(), got.where("v = 2").count()) == (51, 2)
    assert upsert_buckets(store, "t", spark.range(0), ["id"]).count() == 51


def test_exploded_batches_are_measured_before_a_broadcast(spark):
    batch = spark.range(1).select(F.explode(F.sequence(F.lit(1), F.lit(400_000))).alias("id")).withColumn("v", F.lit("new"))
    assert estimated_size_bytes(batch) < broadcast_limit(batch) < measured_size_bytes(batch)
    target = spark.createDataFrame([(0, "old"), (5, "old")], "id int, v string")
    merged = merge_upsert(target, batch, ["id"], on_duplicate=None)
    assert "BroadcastHashJoin" not in merged._jdf.queryExecution().sparkPlan().toString()
    assert (merged.count(), merged.where("v = 'old'").count()) == (400_001, 1)


def test_large_merges_are_shared_by_more_tasks(spark, store, monkeypatch):
    plans = []

    def merge(*args, **options):
        merged = merge_upsert(*args, **options, strategy="shuffle")
        plans.append(merged._jdf.queryExecution().executedPlan().toString())
        return merged

    monkeypatch.setattr(bucket_tables, "merge_upsert", merge)
    monkeypatch.setattr(bucket_tables, "MERGED_ROWS", 50)
    rows = spark.range(5000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("v"))
    upsert_buckets(store, "t", rows, ["id"], buckets=4, on_duplicate=None)
    got = upsert_buckets(store, "t", rows.select(F.col("id") + 2500, F.lit("new").alias("v")).toDF("id", "v"), ["id"], on_duplicate=None)
    assert (got.count(), got.where("v = 'new'").count()) == (7500, 5000)
    shuffles = [int(n) for n in re.findall(r"hashpartitioning\(_[st]_id#\d+L, (\d+)\)", plans[-1])]
    assert len(shuffles) == 2 and min(shuffles) > 100
