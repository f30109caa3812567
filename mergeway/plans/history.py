"""Every state an invoice has had, where the curated invoice table keeps only the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mergeway.plans.common import Job
from mergeway.plans.shop import INVOICE_COLUMNS
from mergeway.sinks.tables import TableStore

TABLE = "shop_invoice_history"
ARRIVAL = ("seq", "fetched_at")
SHOWN = ["PaymentStatus", "TotalAmount", "ActualAmount"]


def load_history(store: TableStore, batch: DataFrame) -> DataFrame:
    """Adds the fetched invoice rows of ``batch`` to the stored history and returns it.

    A version begins with each row that differs from the one before it in any column but those of its arrival.
    Batches arrive in order of ``seq``: rows up to an invoice's last one are known already and change nothing. The
    current version of each invoice keeps a digest of its last row, so the next batch continues where this one ends.
    """
    content = F.sha2(F.to_json(F.struct(*sorted(c for c in batch.columns if c not in ARRIVAL))), 256)
    rows = batch.select("InvoiceId", "seq", F.col("fetched_at").alias("valid_from"), content.alias("content"), *SHOWN, F.lit(None).cast("int").alias("version"))
    rows = rows.dropDuplicates(["InvoiceId", "seq"])
    table = store.read(TABLE)
    if table is not None:
        current = table.where("is_current")
        known = current.select("InvoiceId", F.col("seq").alias("known"))
        rows = rows.join(known, "InvoiceId", "left").where("known IS NULL OR seq > known").drop("known")
        rows = rows.unionByName(current.select(rows.columns))

    by_arrival = Window.partitionBy("InvoiceId").orderBy("seq")
    before = F.lag("content").over(by_arrival)
    starts = rows.withColumn("starts", before.isNull() | (before != F.col("content"))).where("starts").drop("starts")
    # A continued history begins with its current version, which keeps its number.
    number = F.coalesce(F.first("version").over(by_arrival), F.lit(1)) + F.row_number().over(by_arrival) - 1
    versions = starts.select(
        "InvoiceId",
        number.cast("int").alias("version"),
        "valid_from",
        F.lead("valid_from").over(by_arrival).alias("valid_to"),
        F.lead("seq").over(by_arrival).isNull().alias("is_current"),
        *SHOWN,
        "content",
    )
    last = rows.groupBy("InvoiceId").agg(F.max("seq").alias("seq"))
    versions = versions.join(last, "InvoiceId").withColumn("seq", F.expr("IF(is_current, seq, NULL)"))
    return store.write(TABLE, versions if table is None else table.where("NOT is_current").unionByName(versions))


def shop_invoice_history(spark: SparkSession, landing_root: str) -> DataFrame:
    """The history of all landed invoice rows."""
    job = Job.start(spark, landing_root, "shop_invoice_history")
    return load_history(job.store, job.table("shop_invoices")).drop("content", "seq")


INVOICE_HISTORY_SQL = f"""
WITH r AS (
  SELECT *, row({", ".join([*INVOICE_COLUMNS, "InvoiceTime", "Point"])}) AS content
  FROM shop_invoices QUALIFY row_number() OVER (PARTITION BY InvoiceId, seq) = 1),
v AS (
  SELECT *, lag(content) OVER w IS DISTINCT FROM content OR row_number() OVER w = 1 AS starts
  FROM r WINDOW w AS (PARTITION BY InvoiceId ORDER BY seq))
SELECT InvoiceId, row_number() OVER w AS version, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to,
  lead(seq) OVER w IS NULL AS is_current, PaymentStatus, TotalAmount, ActualAmount
FROM v WHERE starts WINDOW w AS (PARTITION BY InvoiceId ORDER BY seq)
"""
