"""Curated CRM records rebuilt from the landed JSON-lines files alone, as after losing the curated table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeway.operators.merge import merge_upsert
from mergeway.plans.common import Job
from mergeway.sinks.jsonl import write_jsonl_by_path
from mergeway.sinks.tables import TableStore
from mergeway.sources.files import scan_jsonl_folders

TABLE = "crm_records"
RECORD = (
    "id string, object_type string, createdAt string, updatedAt string, properties map<string, string>, "
    "associations struct<contacts: struct<results: array<struct<id: string, type: string>>>>, "
    "landed_path string, line_no int, ingested_at timestamp"
)
KEY = ["object_type", "id"]


def replay_runs(store: TableStore, landing: str, now: dt.datetime) -> DataFrame:
    """Replays every run under ``landing`` and returns the rebuilt table.

    A run is one folder, and runs apply in the order of their paths. Within a run a repeated record keeps the line that was
    ingested last. Instead of one merge for each run, all are folded at once: a record takes its last run's
    values, except that deals, tickets and feedback keep the ``created_at`` of their first.
    """
    lines = scan_jsonl_folders(store.spark, landing, RECORD)
    row = F.struct(
        F.col("createdAt").alias("created_at"),
        F.col("updatedAt").alias("updated_at"),
        F.get("associations.contacts.results", F.lit(0))["id"].alias("contact_id"),
        F.to_json("properties", {"ignoreNullFields": "false"}).alias("properties"),
    )
    run = F.regexp_replace("landed_path", "/[^/]*$", "").alias("run_id")
    kept = lines.groupBy(*KEY, run).agg(F.max_by(row, F.struct("ingested_at", "landed_path", "line_no")).alias("row"))
    expires = F.lit(now + dt.timedelta(days=1)).cast("timestamp_ntz").alias("expires_at")
    staged = store.write(f"{TABLE}__staging", kept.select("*", expires))

    first, last = F.min_by("row.created_at", "run_id"), F.max_by("row", "run_id")
    folded = staged.groupBy(*KEY).agg(first.alias("first_created"), last.alias("row"), F.count("*").alias("runs"), F.max("run_id").alias("last_run"))
    created = F.when(F.col("object_type") == "contacts", F.col("row.created_at")).otherwise(F.col("first_created"))
    batch = folded.select(*KEY, created.alias("created_at"), "row.updated_at", "row.contact_id", "row.properties", "runs", "last_run")
    table = store.write(TABLE, merge_upsert(store.read(TABLE), batch, KEY, on_duplicate=None))
    store.discard(f"{TABLE}__staging")
    return table


def crm_landing_replay(spark: SparkSession, landing_root: str, clock: str = "2025-01-01 07:00:00") -> DataFrame:
    """Lands all CRM records as JSON lines, then rebuilds the curated table from those files."""
    job = Job.start(spark, landing_root, "crm_landing_replay")
    landing = f"{job.store.root}/landing"
    job.store.write("crm_landing_manifest", write_jsonl_by_path(job.table("crm_records"), landing, "landed_path", "object_type"))
    return replay_runs(job.store, landing, dt.datetime.fromisoformat(clock))


REPLAYED_RECORDS_SQL = """
WITH kept AS (
  SELECT *, regexp_replace(landed_path, '/[^/]*$', '') AS run FROM crm_records
  QUALIFY row_number() OVER (PARTITION BY object_type, id, regexp_replace(landed_path, '/[^/]*$', '')
    ORDER BY ingested_at DESC, landed_path DESC, line_no DESC) = 1)
SELECT object_type, id,
  CASE WHEN object_type = 'contacts' THEN arg_max(createdAt, run) ELSE arg_min(createdAt, run) END AS created_at,
  arg_max(updatedAt, run) AS updated_at,
  arg_max({'id': associations.contacts.results[1].id}, run).id AS contact_id,
  CAST(arg_max(to_json(properties), run) AS VARCHAR) AS properties,
  count(*) AS runs, max(run) AS last_run
FROM kept GROUP BY object_type, id
"""
