"""Attendance pipelines: employees from landed pages, face check-ins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeway.functions.times import format_hour_path, parse_day_first, utc_instant_to_local
from mergeway.functions.values import resolve_url
from mergeway.operators.dedup import latest_per_key
from mergeway.operators.merge import merge_selective, merge_upsert
from mergeway.plans.common import Job, ntz
from mergeway.plans.ledger import PAGE_VERDICTS_SQL
from mergeway.sinks.jsonl import write_jsonl_by_path
from mergeway.sinks.tables import stage_run
from mergeway.sources.pages import unwrap_pages

AVATAR_BASE_URL = "https://attendance.example.org"
EMPLOYEE_FIELDS = ["EmployeeCode", "Name", "Mobile", "Email", "Address", "Gender", "CreatedBy", "CreatedDate"]
EMPLOYEE_COLUMNS = [*EMPLOYEE_FIELDS, "Avatar", "ingested_at"]
CHECKIN_MAP = {
    "FaceId": "face_id", "FacePersonId": "face_person_id", "EmployeeCode": "employee_code",
    "EmployeeIdStr": "employee_id", "EmployeeName": "employee_name",
}
CHECKIN_KEY = ["face_id", "face_person_id", "checkin_datetime"]
CHECKIN_COLUMNS = [*CHECKIN_MAP.values(), "checkin_datetime", "inserted_datetime"]


def build_employees(pages: DataFrame, clock) -> DataFrame:
    recs = unwrap_pages(pages, ["employees"], flagged=False)
    fields = {f: F.try_variant_get("rec", f"$.{f}", "string") for f in [*EMPLOYEE_FIELDS, "Avatar", "FaceUrl"]}
    rows = recs.select(*[v.alias(k) for k, v in fields.items()], "fetched_at", "fetch_id", "pos")
    rows = rows.where(F.col("EmployeeCode").isNotNull())
    latest = latest_per_key(rows, ["EmployeeCode"], [("fetched_at", "desc"), ("fetch_id", "desc"), ("pos", "desc")])
    return latest.withColumns({
        "Avatar": resolve_url("Avatar", "FaceUrl", AVATAR_BASE_URL),
        "ingested_at": clock,
    }).select(*EMPLOYEE_COLUMNS)


def staff_employees_sync(
    spark: SparkSession, landing_root: str, clock: str = "2025-01-01 07:00:00",
    run_id: str = "staff_employees__2025-01-01T07:00:00",
) -> DataFrame:
    """Curated employees with resolved avatar URLs; staged per run, skipped when empty."""
    job = Job.start(spark, landing_root, "staff_employees_sync")
    batch = build_employees(job.table("api_pages"), ntz(clock))
    staged = stage_run(job.store, "staff_employees", batch, run_id, now=dt.datetime.fromisoformat(clock))
    if staged is None:
        return job.store.read("staff_employees") or batch
    merged = merge_upsert(job.store.read("staff_employees"), staged.drop("run_id", "expires_at"), ["EmployeeCode"],
                          on_duplicate=None)
    merged = job.store.write("staff_employees", merged)
    job.store.discard("staff_employees__staging")
    return merged


def typed_checkins(raw: DataFrame) -> DataFrame:
    """Renamed check-ins with the strict day-first time; ``_bad`` marks unparseable ones."""
    parsed = parse_day_first("CheckinTimeStr")
    return raw.select(
        *[F.col(src).alias(dst) for src, dst in CHECKIN_MAP.items()],
        parsed.alias("checkin_datetime"),
        "fetched_at", "CheckinTimeStr",
    ).withColumn("_bad", F.col("checkin_datetime").isNull())


def staff_checkins_sync(spark: SparkSession, landing_root: str, clock: str = "2025-01-01 07:00:00") -> DataFrame:
    """Curated check-ins keyed by face, person and time; bad times quarantined.

    Rows are first landed as JSON lines by fetch hour. Rows repeating a
    full key keep the latest fetch; a row with a null key part matches
    nothing and is inserted as is. ``inserted_datetime`` is set on insert.
    """
    job = Job.start(spark, landing_root, "staff_checkins_sync")
    raw = job.table("staff_checkins")
    fetch_hour = format_hour_path(utc_instant_to_local(F.col("fetched_at")))
    landed = F.concat(F.lit("checkins/"), fetch_hour, F.lit("/checkins.json"))
    write_jsonl_by_path(raw.withColumn("_landed", landed), f"{job.store.root}/landing", "_landed", omit=("_landed",)).count()
    typed = typed_checkins(raw)
    job.store.write("staff_checkins__rejected", typed.where("_bad").drop("_bad"))
    good = typed.where(~F.col("_bad")).drop("_bad", "CheckinTimeStr")
    batch = latest_per_key(good, CHECKIN_KEY, [("fetched_at", "desc")], null_keys="keep_all").drop("fetched_at")
    merged = merge_selective(
        job.store.read("staff_checkins"), batch, CHECKIN_KEY,
        update_cols=[c for c in batch.columns if c not in CHECKIN_KEY],
        insert_values={"inserted_datetime": ntz(clock)}, on_duplicate=None,
    )
    return job.store.write("staff_checkins", merged.select(*CHECKIN_COLUMNS))


def attendance_daily_hours(spark: SparkSession, landing_root: str) -> DataFrame:
    """First and last check-in per employee and local day, and the span between."""
    job = Job.start(spark, landing_root, "attendance_daily_hours")
    typed = typed_checkins(job.table("staff_checkins")).where(~F.col("_bad") & F.col("employee_code").isNotNull())
    once = latest_per_key(typed, ["face_id"], [("fetched_at", "desc")])
    daily = once.groupBy("employee_code", F.to_date("checkin_datetime").alias("work_date")).agg(
        F.min("checkin_datetime").alias("first_in"),
        F.max("checkin_datetime").alias("last_in"),
        F.countDistinct("face_id").alias("checkins"),
    )
    span = F.floor(
        (F.unix_micros(F.col("last_in").cast("timestamp")) - F.unix_micros(F.col("first_in").cast("timestamp"))) / 60_000_000
    ).cast("long")
    return daily.withColumn("span_minutes", span)


# Reference SQL (DuckDB, landing tables as views) ---------------------------------

_TYPED_CHECKINS = """
t AS (SELECT FaceId AS face_id, FacePersonId AS face_person_id, EmployeeCode AS employee_code,
             EmployeeIdStr AS employee_id, EmployeeName AS employee_name,
             try_strptime(trim(CheckinTimeStr), '%d/%m/%Y %H:%M:%S') AS checkin_datetime, fetched_at
      FROM staff_checkins)"""

CHECKINS_TABLE_SQL = f"""
WITH {_TYPED_CHECKINS},
g AS (SELECT * FROM t WHERE checkin_datetime IS NOT NULL),
k AS (SELECT * FROM g WHERE face_id IS NOT NULL AND face_person_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY face_id, face_person_id, checkin_datetime ORDER BY fetched_at DESC) = 1),
n AS (SELECT * FROM g WHERE face_id IS NULL OR face_person_id IS NULL)
SELECT face_id, face_person_id, employee_code, employee_id, employee_name, checkin_datetime,
       TIMESTAMP '2025-01-01 07:00:00' AS inserted_datetime FROM k
UNION ALL
SELECT face_id, face_person_id, employee_code, employee_id, employee_name, checkin_datetime,
       TIMESTAMP '2025-01-01 07:00:00' AS inserted_datetime FROM n
"""

DAILY_WORK_SPAN_SQL = f"""
WITH {_TYPED_CHECKINS},
o AS (SELECT * FROM t WHERE employee_code IS NOT NULL AND checkin_datetime IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY face_id ORDER BY fetched_at DESC) = 1)
SELECT employee_code, CAST(checkin_datetime AS DATE) AS work_date, min(checkin_datetime) AS first_in,
       max(checkin_datetime) AS last_in, count(DISTINCT face_id) AS checkins,
       CAST(floor((epoch(max(checkin_datetime)) - epoch(min(checkin_datetime))) / 60) AS BIGINT) AS span_minutes
FROM o GROUP BY 1, 2
"""

_EMPLOYEE_TEXT = ", ".join(f"json_extract_string(rec, '$.{f}') AS {f}" for f in [*EMPLOYEE_FIELDS, "Avatar", "FaceUrl"])

EMPLOYEES_TABLE_SQL = f"""
WITH {PAGE_VERDICTS_SQL},
l AS (SELECT fetched_at, fetch_id, CASE WHEN json_type(body, '$.Data') = 'ARRAY' THEN json_extract(body, '$.Data[*]') END AS arr
      FROM v WHERE reason IS NULL AND entity = 'employees'),
r AS (SELECT fetched_at, fetch_id, generate_subscripts(arr, 1) AS pos, unnest(arr) AS rec FROM l),
e AS (SELECT fetched_at, fetch_id, pos, {_EMPLOYEE_TEXT} FROM r),
k AS (SELECT *, coalesce(nullif(Avatar, ''), nullif(FaceUrl, '')) AS chosen FROM e WHERE EmployeeCode IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY EmployeeCode ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) = 1)
SELECT {", ".join(EMPLOYEE_FIELDS)},
       CASE WHEN chosen IS NULL THEN NULL WHEN starts_with(chosen, 'http') THEN chosen
            ELSE '{AVATAR_BASE_URL}' || chosen END AS Avatar,
       TIMESTAMP '2025-01-01 07:00:00' AS ingested_at
FROM k
"""
