"""Customers across sources: phone-linked identities and per-phone counts.

Records come from the chat inbox, the CRM contacts, the uploaded customer
workbooks and the lead sheet. Two records are the same customer when they
share a normalised phone number; identities are the connected groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeway.functions.phones import normalize_phone
from mergeway.plans.common import Job
from mergeway.plans.sheets import LEADS_TABLE_SQL, curated_leads
from mergeway.plans.uploads import CUSTOMERS_TABLE_SQL, UPLOADS, clean_upload_rows, fold_files
from mergeway.session import checkpoint_root
from mergeway.sources.grids import select_files


def customer_records(job: Job) -> DataFrame:
    """``(source, record_id, phone)`` for every record; phone null when invalid."""
    chat = job.table("chat_customers").select(
        F.lit("chat").alias("source"), F.col("id").alias("record_id"),
        F.explode_outer("phone_numbers").alias("raw_phone"),
    )
    crm = job.table("crm_records").where(F.col("object_type") == "contacts").select(
        F.lit("crm").alias("source"), F.col("id").alias("record_id"),
        F.try_element_at("properties", F.lit("phone")).alias("raw_phone"),
    )
    spec = UPLOADS["customer"]
    uploads = fold_files(clean_upload_rows(select_files(job.table("sheet_rows"), spec.prefix, ".xlsx"), spec), spec)
    upload = uploads.select(F.lit("upload").alias("source"), F.col("ma_khach_hang").alias("record_id"),
                            F.col("so_dien_thoai").alias("raw_phone"))
    leads = curated_leads(job.table("sheet_rows")).select(
        F.lit("lead").alias("source"), F.col("sdt").alias("record_id"), F.col("sdt").alias("raw_phone")
    )
    allr = chat.unionByName(crm).unionByName(upload).unionByName(leads)
    return allr.select("source", "record_id", normalize_phone("raw_phone").alias("phone"))


def connected_identities(edges: DataFrame) -> DataFrame:
    """Label every node of a record-phone graph with the smallest node of its group.

    ``edges`` has ``node`` (record key) and ``phone`` (nullable). Labels
    propagate record -> phone -> record by min-aggregates; a phone shared by
    many records costs one partial aggregate, never all pairs. After each
    propagation a node also takes the label of its label (pointer jumping),
    so long chains collapse in few rounds. A label is always a node of the
    same group and labels only decrease, so the loop ends when no label
    changes. Each round is checkpointed to cut the lineage.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)  # makes sure a checkpoint folder is configured
    links = edges.where(F.col("phone").isNotNull()).select("node", "phone").distinct().checkpoint()
    labels = edges.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        per_phone = links.join(labels, "node").groupBy("phone").agg(F.min("label").alias("plabel"))
        proposed = links.join(per_phone, "phone").groupBy("node").agg(F.min("plabel").alias("cand"))
        spread = labels.join(proposed, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("cand"), F.col("label"))).alias("label"),
            F.col("label").alias("_before"),
        )
        hop = spread.select(F.col("node").alias("label"), F.col("label").alias("_hop"))
        nxt = spread.join(hop, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label"), "_before",
        ).checkpoint()
        changed = nxt.where(F.col("label") != F.col("_before")).limit(1).count()
        labels = nxt.drop("_before")
        if changed == 0:
            return labels


def customer_identity_resolution(spark: SparkSession, landing_root: str) -> DataFrame:
    """Each customer record with the identity (smallest source:record_id) of its group."""
    job = Job.start(spark, landing_root, "customer_identity_resolution")
    recs = customer_records(job).withColumn("node", F.concat_ws(":", "source", "record_id"))
    labels = connected_identities(recs.select("node", "phone"))
    nodes = recs.select("source", "record_id", "node").distinct()
    out = nodes.join(labels, "node").select("source", "record_id", F.col("label").alias("identity"))
    return job.store.write("customer_identities", out)


def customer_360(spark: SparkSession, landing_root: str) -> DataFrame:
    """Per valid normalised phone, the number of records each source holds."""
    job = Job.start(spark, landing_root, "customer_360")
    recs = customer_records(job).where(F.col("phone").isNotNull())

    def count_of(source: str):
        return F.countDistinct(F.when(F.col("source") == source, F.col("record_id")))

    return recs.groupBy("phone").agg(
        count_of("chat").alias("chat_customers"), count_of("crm").alias("crm_contacts"),
        count_of("upload").alias("upload_customers"), count_of("lead").alias("leads"),
    )


# Reference SQL (DuckDB, landing tables as views) ---------------------------------

def phone_sql(x: str) -> str:
    """DuckDB form of the phone normalisation (null when not a valid number)."""
    d = f"regexp_replace({x}, '[^0-9]', '', 'g')"
    fixed = (f"CASE WHEN regexp_full_match({d}, '84[0-9]{{9}}') THEN '0' || substr({d}, 3, 9) "
             f"WHEN regexp_full_match({d}, '[1-9][0-9]{{8}}') THEN '0' || {d} ELSE {d} END")
    return f"CASE WHEN regexp_full_match({fixed}, '0[0-9]{{9}}') THEN {fixed} END"


_RECORDS_SQL = f"""
leads AS ({LEADS_TABLE_SQL}),
customers AS ({CUSTOMERS_TABLE_SQL}),
raw AS (
  SELECT 'chat' AS source, id AS record_id, unnest(CASE WHEN len(phone_numbers) > 0 THEN phone_numbers
                                                     ELSE [NULL] END) AS raw_phone FROM chat_customers
  UNION ALL SELECT 'crm', id, properties['phone'] FROM crm_records WHERE object_type = 'contacts'
  UNION ALL SELECT 'upload', ma_khach_hang, so_dien_thoai FROM customers
  UNION ALL SELECT 'lead', sdt, sdt FROM leads),
recs AS (SELECT source, record_id, source || ':' || record_id AS node, {phone_sql("raw_phone")} AS phone FROM raw)"""

PHONE_SOURCE_COUNTS_SQL = f"""
WITH {_RECORDS_SQL}
SELECT phone, count(DISTINCT record_id) FILTER (WHERE source = 'chat') AS chat_customers,
       count(DISTINCT record_id) FILTER (WHERE source = 'crm') AS crm_contacts,
       count(DISTINCT record_id) FILTER (WHERE source = 'upload') AS upload_customers,
       count(DISTINCT record_id) FILTER (WHERE source = 'lead') AS leads
FROM recs WHERE phone IS NOT NULL GROUP BY phone
"""

# Reachability by recursion: every node pair joined through shared phones.
IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE {_RECORDS_SQL},
links AS (SELECT DISTINCT node, phone FROM recs WHERE phone IS NOT NULL),
e AS (SELECT DISTINCT a.node AS a, b.node AS b FROM links a JOIN links b ON a.phone = b.phone),
reach(a, b) AS (SELECT a, b FROM e UNION SELECT reach.a, e.b FROM reach JOIN e ON reach.b = e.a),
best AS (SELECT a AS node, min(b) AS identity FROM reach GROUP BY a),
nodes AS (SELECT DISTINCT source, record_id, node FROM recs)
SELECT source, record_id, coalesce(best.identity, nodes.node) AS identity
FROM nodes LEFT JOIN best ON nodes.node = best.node
"""
