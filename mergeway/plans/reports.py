"""Operational reports over landing and curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mergeway.functions.phones import normalize_phone
from mergeway.functions.times import instant_of_iso, local_to_utc_instant, parse_day_first
from mergeway.operators.running import running_by_key
from mergeway.plans.common import Job
from mergeway.plans.identity import phone_sql
from mergeway.plans.sheets import LEADS_TABLE_SQL, curated_leads
from mergeway.plans.uploads import (
    ORDER_LINES_TABLE_SQL,
    PAYMENTS_TABLE_SQL,
    UPLOADS,
    clean_upload_rows,
    fold_files,
)
from mergeway.sources.grids import select_files

LATE_AFTER_SECONDS = 72 * 3600


def upload_table(job: Job, route: str) -> DataFrame:
    spec = UPLOADS[route]
    grid = select_files(job.table("sheet_rows"), spec.prefix, ".xlsx")
    return fold_files(clean_upload_rows(grid, spec), spec)


def lead_to_order_match(spark: SparkSession, landing_root: str) -> DataFrame:
    """For each lead with a valid phone and date: orders placed at or after the lead.

    Leads, order lines and order ends (the last line time of each order and
    phone) form one event stream per phone, latest first, with order events
    ahead of leads at equal times. At each lead, the running count of order
    ends is the number of orders with a line at or after it, and the running
    minimum of line times is the first such line. No lead is paired with
    order lines, and a phone with a large share of the rows is split across
    tasks by :func:`running_by_key`.
    """
    job = Job.start(spark, landing_root, "lead_to_order_match")
    leads = curated_leads(job.table("sheet_rows")).select(
        "sdt", "ngay_input", normalize_phone("sdt").alias("phone")
    ).where(F.col("phone").isNotNull() & F.col("ngay_input").isNotNull())
    lines = upload_table(job, "order").where(F.col("ngay_gio").isNotNull()).select(
        normalize_phone("dien_thoai").alias("phone"), "ma_don_hang", _micros("ngay_gio").alias("_t")
    ).where(F.col("phone").isNotNull())
    ends = lines.groupBy("phone", "ma_don_hang").agg(F.max("_t").alias("_t"))
    no_lead = F.lit(None).cast("string").alias("sdt")
    events = leads.select(
        "phone", _micros("ngay_input").alias("_t"), F.lit(1).alias("_lead"),
        F.lit(None).cast("long").alias("_line_t"), F.lit(None).cast("int").alias("_end"), "sdt",
    ).unionByName(lines.select(
        "phone", "_t", F.lit(0).alias("_lead"), F.expr("_t div 1000000").alias("_line_t"),
        F.lit(None).cast("int").alias("_end"), no_lead,
    )).unionByName(ends.select(
        "phone", "_t", F.lit(0).alias("_lead"), F.lit(None).cast("long").alias("_line_t"), F.lit(1).alias("_end"),
        no_lead,
    ))
    scanned = running_by_key(
        events, ["phone"], "_t", {"orders_after": ("count", "_end"), "_first": ("min", "_line_t")},
        slice_length=86_400_000_000, ties=[F.col("_lead").asc()], latest_first=True,
    )
    first = F.timestamp_seconds("_first").cast("timestamp_ntz")
    asked = F.timestamp_micros("_t").cast("timestamp_ntz")
    return scanned.where(F.col("_lead") == 1).select(
        "sdt", asked.alias("ngay_input"), F.col("orders_after").cast("long"), first.alias("first_order_at"),
        (F.col("orders_after") > 0).alias("converted"),
    )


def _micros(c: str):
    """Microseconds of a wall-clock value (the session zone is UTC)."""
    return F.unix_micros(F.col(c).cast("timestamp"))


def payment_order_balance(spark: SparkSession, landing_root: str) -> DataFrame:
    """What each uploaded order is worth against what has been paid for it."""
    job = Job.start(spark, landing_root, "payment_order_balance")
    item_amount = F.when(F.col("ma_dv_sp") != "total", F.col("thanh_tien_dv_sp"))
    orders = upload_table(job, "order").groupBy("ma_don_hang").agg(F.sum(item_amount).alias("order_amount"))
    paid = upload_table(job, "revenue").groupBy("ma_don_hang").agg(F.sum("so_tien_thanh_toan").alias("paid"))
    j = orders.join(paid, "ma_don_hang", "full_outer").where(F.col("ma_don_hang").isNotNull())
    oa = F.coalesce("order_amount", F.lit(0)).cast("decimal(38,4)")
    pd_ = F.coalesce("paid", F.lit(0)).cast("decimal(38,4)")
    return j.select("ma_don_hang", oa.alias("order_amount"), pd_.alias("paid"), (oa - pd_).cast("decimal(38,4)").alias("balance"))


def sync_freshness(spark: SparkSession, landing_root: str, tz: str = "Asia/Ho_Chi_Minh") -> DataFrame:
    """How late records reach the landing tables, per table."""
    job = Job.start(spark, landing_root, "sync_freshness")

    def local_text(c: str):
        return local_to_utc_instant(F.trim(F.col(c)).try_cast("timestamp_ntz"), tz)

    events = {
        "chat_messages": local_text("inserted_at"),
        "chat_customers": local_text("updated_at"),
        "shop_invoices": instant_of_iso(F.col("InvoiceDate")),
        "staff_checkins": local_to_utc_instant(parse_day_first("CheckinTimeStr"), tz),
    }
    frames = []
    for name, event in events.items():
        lag = (F.unix_micros("fetched_at") - F.unix_micros(event)) / F.lit(1_000_000)
        t = job.table(name).select(lag.alias("lag")).where(F.col("lag").isNotNull())
        frames.append(t.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("lag") > LATE_AFTER_SECONDS, F.lit(1))).alias("late_rows"),
            F.floor(F.max("lag")).cast("long").alias("max_lag_seconds"),
        ).select(F.lit(name).alias("table_name"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Natural keys of the landing tables.
LANDING_KEYS = {
    "shop_invoices": ["InvoiceId"], "shop_invoice_details": ["InvoiceId"], "shop_inventory": ["Id"],
    "api_pages": ["fetch_id"], "crm_records": ["object_type", "id"], "chat_customers": ["id"],
    "chat_conversations": ["id"], "chat_messages": ["id"], "staff_checkins": ["FaceId"],
    "sheet_rows": ["file", "tab", "row_no"],
}


def _groupable(df: DataFrame) -> DataFrame:
    """Maps are not comparable; compare them as sorted entry lists."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.MapType):
            cols.append(F.array_sort(F.map_entries(F.col(f.name))).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def duplicate_rate_report(spark: SparkSession, landing_root: str) -> DataFrame:
    """Repeated rows and repeated keys per landing table, before loading."""
    job = Job.start(spark, landing_root, "duplicate_rate_report")
    frames = []
    for name, keys in LANDING_KEYS.items():
        t = job.table(name)
        rows = t.agg(F.count(F.lit(1)).alias("rows"))
        distinct_rows = _groupable(t).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        distinct_keys = t.select(*keys).distinct().agg(F.count(F.lit(1)).alias("distinct_keys"))
        frames.append((name, rows, distinct_rows, distinct_keys))
    out = None
    for name, rows, dr, dk in frames:
        tagged = [x.withColumn("table_name", F.lit(name)) for x in (rows, dr, dk)]
        one = tagged[0].join(tagged[1], "table_name").join(tagged[2], "table_name")
        out = one if out is None else out.unionByName(one)
    return out.select("table_name", "rows", "distinct_rows", "distinct_keys")


# Reference SQL (DuckDB, landing tables as views) ---------------------------------

LEAD_CONVERSION_SQL = f"""
WITH leads AS ({LEADS_TABLE_SQL}),
orders AS ({ORDER_LINES_TABLE_SQL}),
l AS (SELECT sdt, ngay_input, {phone_sql("sdt")} AS phone FROM leads),
o AS (SELECT ma_don_hang, ngay_gio, {phone_sql("dien_thoai")} AS phone FROM orders WHERE ngay_gio IS NOT NULL)
SELECT l.sdt, l.ngay_input, count(DISTINCT o.ma_don_hang) AS orders_after, min(o.ngay_gio) AS first_order_at,
       count(DISTINCT o.ma_don_hang) > 0 AS converted
FROM l LEFT JOIN o ON o.phone = l.phone AND o.ngay_gio >= l.ngay_input
WHERE l.phone IS NOT NULL AND l.ngay_input IS NOT NULL
GROUP BY l.sdt, l.ngay_input
"""

ORDER_BALANCE_SQL = f"""
WITH orders AS ({ORDER_LINES_TABLE_SQL}),
payments AS ({PAYMENTS_TABLE_SQL}),
oa AS (SELECT ma_don_hang, sum(thanh_tien_dv_sp) FILTER (WHERE ma_dv_sp <> 'total') AS amount
       FROM orders GROUP BY 1),
pa AS (SELECT ma_don_hang, sum(so_tien_thanh_toan) AS paid FROM payments GROUP BY 1),
j AS (SELECT coalesce(oa.ma_don_hang, pa.ma_don_hang) AS ma_don_hang,
             CAST(coalesce(amount, 0) AS DECIMAL(38,4)) AS order_amount,
             CAST(coalesce(paid, 0) AS DECIMAL(38,4)) AS paid
      FROM oa FULL JOIN pa ON oa.ma_don_hang = pa.ma_don_hang)
SELECT ma_don_hang, order_amount, paid, CAST(order_amount - paid AS DECIMAL(38,4)) AS balance
FROM j WHERE ma_don_hang IS NOT NULL
"""

# Event instants: local UTC+7 text, ISO text with its own offset, day-first local text.
_LOCAL_SQL = "try_cast(trim({c}) AS TIMESTAMP) - INTERVAL 7 HOUR"
_LAG_EVENTS = {
    "chat_messages": _LOCAL_SQL.format(c="inserted_at"),
    "chat_customers": _LOCAL_SQL.format(c="updated_at"),
    "shop_invoices": "CAST(try_cast(regexp_replace(trim(InvoiceDate), '(\\.\\d{6})\\d+', '\\1') AS TIMESTAMPTZ)"
                     " AS TIMESTAMP)",
    "staff_checkins": "try_strptime(trim(CheckinTimeStr), '%d/%m/%Y %H:%M:%S') - INTERVAL 7 HOUR",
}

LANDING_LAG_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS rows, count(*) FILTER (WHERE lag > {LATE_AFTER_SECONDS}) AS late_rows,
       CAST(floor(max(lag)) AS BIGINT) AS max_lag_seconds
FROM (SELECT (epoch_us(CAST(fetched_at AS TIMESTAMP)) - epoch_us({event})) / 1e6 AS lag FROM {name})
WHERE lag IS NOT NULL"""
    for name, event in _LAG_EVENTS.items()
)

LANDING_DUPLICATES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {", ".join(keys)} FROM {name})) AS distinct_keys"""
    for name, keys in LANDING_KEYS.items()
)
