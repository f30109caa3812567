"""Known answers for the column expressions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mergeway.functions import times
from mergeway.functions.phones import normalize_phone
from mergeway.functions.values import fallback_if_falsy, resolve_url
from mergeway.operators.reshape import normalize_header_col


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("2024-06-02T10:06:55.1234567+07:00", dt.datetime(2024, 6, 2, 10, 6, 55, 123456)),
    ("2024-06-02T10:06:55Z", dt.datetime(2024, 6, 2, 10, 6, 55)),
    ("2024-06-02T10:06:55.5-05:00", dt.datetime(2024, 6, 2, 10, 6, 55, 500000)),
    ("2024-06-02T10:06:55", dt.datetime(2024, 6, 2, 10, 6, 55)),
    (None, None),
    ("garbage", None),
])
def test_strip_utc_offset(spark, text, expected):
    assert one(spark, times.strip_utc_offset("v"), text) == expected


def test_to_local_time(spark):
    assert one(spark, times.to_local_time("v"), "2024-06-02T10:06:55.179Z") == dt.datetime(2024, 6, 2, 17, 6, 55, 179000)
    assert one(spark, times.to_local_time("v"), "") is None


@pytest.mark.parametrize("text,expected", [
    ("2/6/2024 8:05:09", dt.datetime(2024, 6, 2, 8, 5, 9)),
    ("02/06/2024 08:05:09", dt.datetime(2024, 6, 2, 8, 5, 9)),
    ("31/2/2024 8:05:09", None),
    ("2024-06-02 08:00:00", None),
])
def test_parse_day_first(spark, text, expected):
    assert one(spark, times.parse_day_first("v"), text) == expected


def test_serial_to_timestamp(spark):
    assert one(spark, times.serial_to_timestamp("v"), "45445.75") == dt.datetime(2024, 6, 2, 18, 0, 0)
    assert one(spark, times.serial_to_timestamp("v"), "x") is None


def test_parse_floor_second(spark):
    assert one(spark, times.parse_floor_second("v"), "2024-06-02T10:06:55.999999") == dt.datetime(2024, 6, 2, 10, 6, 55)
    assert one(spark, times.parse_floor_second("v"), "không rõ") is None


def test_day_bounds_epoch_millis(spark):
    start, end = times.day_bounds(F.lit("2024-06-02"))
    row = spark.range(1).select(F.unix_millis(start).alias("s"), F.unix_millis(end).alias("e")).first()
    assert (row.s, row.e) == (1717261200000, 1717347599999)


def test_lookback_window(spark):
    start, end = times.lookback_window(F.lit("2024-06-02 09:00:00").cast("timestamp_ntz"), 1, 1)
    row = spark.range(1).select(start.alias("s"), end.alias("e")).first()
    assert (row.s, row.e) == (dt.date(2024, 6, 1), dt.date(2024, 6, 2))


def test_fallback_if_falsy(spark):
    df = spark.createDataFrame([(Decimal(0), Decimal(9)), (None, Decimal(9)), (Decimal(5), Decimal(9))],
                               "a decimal(20,4), b decimal(20,4)")
    got = [r.r for r in df.select(fallback_if_falsy("a", "b").alias("r")).collect()]
    assert got == [Decimal(9), Decimal(9), Decimal(5)]


def test_resolve_url(spark):
    df = spark.createDataFrame(
        [("https://x/a.jpg", None), ("/up/a.jpg", None), ("", "/face/b.jpg"), (None, ""), ("", None)], "a string, b string")
    got = [r.r for r in df.select(resolve_url("a", "b", "https://base.example").alias("r")).collect()]
    assert got == ["https://x/a.jpg", "https://base.example/up/a.jpg", "https://base.example/face/b.jpg", None, None]


@pytest.mark.parametrize("raw,expected", [
    ("+84 912 345 678", "0912345678"), ("0912.345.678", "0912345678"), ("912345678", "0912345678"),
    ("12345", None), (None, None), ("84912345678", "0912345678"),
])
def test_normalize_phone(spark, raw, expected):
    assert one(spark, normalize_phone("v"), raw) == expected


@pytest.mark.parametrize("header,expected", [
    ("Mã DV/SP", "ma_dv_sp"), ("Mã đơn hàng", "ma_don_hang"), ("Thành tiền ĐH/TLT", "thanh_tien_dh_tlt"),
    ("Ngày input (*)\n(dd/mm/yyyy)", "ngay_input_dd_mm_yyyy"), ("", ""),
])
def test_normalize_header_of_composed_and_decomposed_text(spark, header, expected):
    import unicodedata

    assert one(spark, normalize_header_col("v"), header) == expected
    assert one(spark, normalize_header_col("v"), unicodedata.normalize("NFD", header)) == expected
