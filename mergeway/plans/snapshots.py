"""The ledger's warehouse list as full snapshots: applied whole or not at all.

A snapshot is read page by page. One failed page would make every warehouse on it look removed, so only
snapshots with all their pages change the table. A warehouse that the newest applied snapshot no longer holds
stays in the table and is marked as not listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeway.operators.merge import merge_upsert
from mergeway.operators.patch import patch_documents
from mergeway.plans.ledger import STOCK_PAGE_SIZE
from mergeway.sinks.tables import TableStore
from mergeway.sources.pages import rejected_pages, unwrap_pages
from mergeway.sources.requests import Ask, land_counted_pages

TABLE = "ledger_warehouse_listing"
FIELDS = {"stock_id": "string", "stock_code": "string", "stock_name": "string", "inactive": "boolean"}
ORDER = ["started_at", "run_id", "page_no", "pos"]


def sync_warehouse_snapshots(store: TableStore, snapshots: DataFrame, ask: Ask, page_size: int = STOCK_PAGE_SIZE) -> DataFrame:
    """Reads ``snapshots`` (``run_id, started_at``) through ``ask`` and returns the warehouse table after them.

    Present fields of a record overwrite the table's, even with null; absent ones leave them. All snapshots are
    folded in one pass, ordered by ``started_at`` and ``run_id``. They must be later than those of earlier calls; reading
    one again changes nothing. Besides the table, the store gets the landed pages, ``<table>__failed_pages``, and
    ``<table>__snapshots`` with what became of each snapshot.
    """
    totals, pages = land_counted_pages(store, TABLE, snapshots.select("run_id", "started_at"), ask, page_size, "$.Data.Total")
    landed = pages.select(
        F.concat_ws("/", "run_id", "page_no").alias("fetch_id"),
        F.lit("ledger").alias("source"),
        F.lit("stock").alias("entity"),
        F.lit("").alias("account"),
        *["run_id", "page_no", "fetched_at", "status", "body"],
    )
    failed = store.write(f"{TABLE}__failed_pages", rejected_pages(landed))
    complete = F.coalesce(F.col("total") > 0, F.lit(False)) & F.col("failed_pages").isNull()
    report = totals.join(failed.groupBy("run_id").agg(F.count("*").alias("failed_pages")), "run_id", "left").select(
        "run_id", "started_at", "total", F.coalesce("failed_pages", F.lit(0)).alias("failed_pages"), complete.alias("applied")
    )
    applied = store.write(f"{TABLE}__snapshots", report).where("applied")
    newest = applied.orderBy(F.desc("started_at"), F.desc("run_id")).select("run_id").first()
    table = store.read(TABLE)
    if newest is None:
        return table if table is not None else store.write(TABLE, _empty(snapshots))

    records = unwrap_pages(landed).join(applied.select("run_id", "started_at"), "run_id").select("rec", *ORDER)
    key = F.try_variant_get("rec", "$.stock_id", "string")
    held = records.select(key.alias("stock_id"), "started_at", "run_id").where("stock_id IS NOT NULL").groupBy("stock_id")
    held = held.agg(F.max_by("run_id", F.struct("started_at", "run_id")).alias("last_run"))
    if table is not None:
        # What the table holds counts as the oldest record of each warehouse.
        known = table.join(held, "stock_id", "left_semi").select(F.to_variant_object(F.struct(*FIELDS)).alias("rec"))
        records = known.select("rec", *[F.lit(None).cast(records.schema[c].dataType).alias(c) for c in ORDER]).unionByName(records)
    batch = patch_documents(records, "stock_id", FIELDS, ORDER).join(held, "stock_id").withColumn("listed", F.lit(True))
    merged = merge_upsert(table, batch, ["stock_id"], on_duplicate=None)
    return store.write(TABLE, merged.withColumn("listed", F.col("last_run") == newest.run_id))


def _empty(snapshots: DataFrame) -> DataFrame:
    columns = {**FIELDS, "last_run": "string", "listed": "boolean"}
    return snapshots.limit(0).select(*[F.lit(None).cast(kind).alias(name) for name, kind in columns.items()])
