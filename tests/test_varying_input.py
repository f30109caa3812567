"""Landed lines with varying columns, appended batches, filter groups and epoch windows."""

import datetime as dt

from pyspark.sql import functions as F

from mergeway.functions.times import hour_bounds, local_to_epoch_millis, local_to_epoch_seconds
from mergeway.operators.reshape import conform_types, select_available
from mergeway.session import new_work_dir
from mergeway.sinks.jsonl import write_jsonl_by_path
from mergeway.sinks.tables import append_table
from mergeway.sources.files import scan_jsonl


def test_landed_lines_come_back_in_the_declared_types(spark):
    rows = [("d/1", 7, ["a"], "12.5"), ("d/1", None, None, None), ("d/2", 8, [], "3"), (None, 9, [], "1")]
    landed = spark.createDataFrame(rows, "path string, id long, tags array<string>, amount string")
    root = new_work_dir(spark, "lines")
    made = write_jsonl_by_path(landed, root, "path", omit=("path",)).collect()
    assert {(r.path, r.lines) for r in made} == {("d/1", 2), ("d/2", 1)}

    back = select_available(scan_jsonl(spark, f"{root}/d", "id long, tags array<string>, amount string"), ["amount", "tags", "id", "note"])
    assert back.columns == ["amount", "tags", "id"]
    wanted = spark.createDataFrame([], "id string, tags string, amount decimal(9,2), note string").schema
    found = conform_types(back, wanted)
    assert found.schema == wanted
    assert {(r.id, r.tags, str(r.amount), r.note) for r in found.collect()} == {
        ("7", '["a"]', "12.50", None),
        ("8", "[]", "3.00", None),
        (None, None, "None", None),
    }


def test_one_file_takes_many_batches_of_lines(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        rows = spark.range(95).select((F.col("id") % 2).cast("string").alias("path"), F.col("id").alias("line_no"))
        root = new_work_dir(spark, "lines")
        assert sorted(r.lines for r in write_jsonl_by_path(rows, root, "path").collect()) == [47, 48]
        found = spark.read.text(f"{root}/0").select(F.get_json_object("value", "$.line_no").cast("int")).collect()
        assert [r[0] for r in found] == list(range(0, 95, 2))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_batches_are_not_appended(spark):
    path = new_work_dir(spark, "appended")
    assert [append_table(spark.range(n), path) for n in (2, 0, 1)] == [True, False, True]
    assert spark.read.parquet(path).count() == 3


def test_local_times_as_epochs_and_hours(spark):
    at = F.lit("2024-06-01 07:30:00").cast("timestamp_ntz")
    first, last = hour_bounds(at, "Asia/Ho_Chi_Minh")
    seconds, millis, first, last = spark.range(1).select(
        local_to_epoch_seconds(at, "Asia/Ho_Chi_Minh"), local_to_epoch_millis(at, "Asia/Ho_Chi_Minh"), F.unix_micros(first), F.unix_micros(last)
    ).first()
    assert dt.datetime.fromtimestamp(seconds, dt.UTC) == dt.datetime(2024, 6, 1, 0, 30, tzinfo=dt.UTC)
    assert millis == seconds * 1000
    assert (first, last) == ((seconds - 1800) * 10**6, (seconds + 1800) * 10**6 - 1)
