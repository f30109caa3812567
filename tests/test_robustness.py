"""Bad values, interrupted writes and empty inputs leave tables right."""

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from mergeway.functions.times import serial_to_timestamp
from mergeway.operators.reshape import normalize_columns
from mergeway.plans.reports import lead_to_order_match
from mergeway.session import new_work_dir
from mergeway.sinks.jsonl import write_jsonl_by_path
from mergeway.sinks.remote import post_record_batches
from mergeway.sinks.tables import TableStore
from mergeway.streaming.upsert import upsert_batch


def test_day_serials_outside_the_calendar_are_null(spark):
    rows = spark.createDataFrame([("45000",), ("NaN",), ("84912345678",), ("-9e9",), ("x",), (None,)], "v string")
    found = [r[0] for r in rows.select(serial_to_timestamp("v")).collect()]
    assert found == [dt.datetime(2023, 3, 15), None, None, None, None, None]


def test_an_interrupted_write_does_not_block_the_next(spark):
    store = TableStore(spark, new_work_dir(spark, "t"))
    store.write("t", spark.range(1))
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(store.path("t", 2))
    assert store.read("t").count() == 1
    store.write("t", spark.range(3))
    assert store.read("t").count() == 3


def test_stream_batches_reach_a_table_that_already_has_versions(spark):
    store = TableStore(spark, new_work_dir(spark, "t"))
    for _ in range(2):  # loaded before, without the arrival column
        store.write("t", spark.createDataFrame([(1, "old")], "id int, v string"))
    batch = spark.createDataFrame([(1, "new", 5), (2, "b", 5)], "id int, v string, seen int")
    for one in (batch.where("id = 1"), batch.where("id = 2"), batch):  # the last is a replay
        upsert_batch(store, "t", one, ["id"], "seen", lambda rows: rows)
    assert {(r.id, r.v) for r in store.read("t").collect()} == {(1, "new"), (2, "b")}


def test_json_lines_keep_microseconds(spark):
    at = dt.datetime(2024, 6, 1, 2, 3, 4, 123456)
    rows = spark.createDataFrame([Row(path="a/b.json", at=at)], "path string, at timestamp")
    root = new_work_dir(spark, "lines")
    assert write_jsonl_by_path(rows, root, "path").count() == 1
    assert spark.read.schema("at timestamp").json(f"{root}/a/b.json").first().at == at


def test_receipts_read_twice_post_once(spark, tmp_path):
    log = str(tmp_path / "posts")

    def sender():
        def send(records, key):
            with open(log, "a") as f:
                f.write("x")
            return {"status": "ok"}

        return send

    receipts = post_record_batches(spark.range(5), ["id"], sender, batch_size=10)
    assert receipts.count() == 1 and len(receipts.collect()) == 1
    assert open(log).read() == "x"


def test_columns_are_renamed_to_identifiers(spark):
    assert normalize_columns(spark.createDataFrame([(1, 2)], "`Mã đơn` int, `A/B (*)` int")).columns == ["ma_don", "a_b_"]


def test_a_store_removes_only_versions_it_wrote(spark):
    root = new_work_dir(spark, "t")
    TableStore(spark, root).write("t", spark.range(1))
    store = TableStore(spark, root)
    for n in (2, 3, 4):
        store.write("t", spark.range(n))
    store.discard("t", keep=1)
    assert [store.read("t", v).count() for v in (1, 4)] == [1, 4]
    assert store.latest_version("t") == 4
    store.discard("t")
    assert store.read("t").count() == 1


def test_leads_of_any_year_are_matched(spark, tmp_path):
    # Made-up sheets: a lead far in the future and one before the same phone's only order.
    def grid(file, tab, first, rows):
        return [(file, tab, first + i, cells, dt.datetime(2024, 6, 1)) for i, cells in enumerate(rows)]

    leads = [["1", "1/6/3024", "", "A", "0912345678"], ["2", "1/6/2024", "", "B", "912345678"]]
    orders = [["Mã đơn hàng", "Mã DV/SP", "Điện thoại", "Ngày giờ"], ["D1", "S1", "0912345678", "2/6/2024 8:30:00"]]
    rows = grid("sheets/leads_1", "2024", 4, leads) + grid("order/a.xlsx", "Sheet1", 1, orders)
    schema = "file string, tab string, row_no int, cells array<string>, modified_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/sheet_rows.parquet")
    found = {r.ngay_input.year: (r.orders_after, r.first_order_at) for r in lead_to_order_match(spark, str(tmp_path)).collect()}
    assert found == {3024: (0, None), 2024: (1, dt.datetime(2024, 6, 2, 8, 30))}


def test_letter_like_signs_in_headers(spark):
    from pyspark.sql import functions as F

    from mergeway.operators.reshape import normalize_header_col

    assert spark.range(1).select(normalize_header_col(F.lit("\u212a \u212bm Đ"))).first()[0] == "k_am_d"
