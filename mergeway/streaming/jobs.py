"""Stream jobs over landed files: invoices and chat messages."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from mergeway.plans import chat, shop
from mergeway.plans.common import ntz
from mergeway.sinks.tables import TableStore
from mergeway.streaming.upsert import BatchHook, run_stream_upsert


def shop_invoices_stream(
    spark: SparkSession, landing_dir: str, store: TableStore, max_files_per_trigger: int = 1,
    before_batch: BatchHook | None = None,
) -> DataFrame:
    """Curated invoices kept current from landed invoice files (highest ``seq`` wins)."""
    schema = spark.read.parquet(landing_dir).schema

    def build(batch: DataFrame) -> DataFrame:
        return shop.clean_invoices(batch)

    table = run_stream_upsert(spark, landing_dir, schema, store, "shop_invoices", ["InvoiceId"], "seq", build,
                              max_files_per_trigger, before_batch)
    return table.select(*shop.INVOICE_COLUMNS)


def chat_messages_stream(
    spark: SparkSession, landing_dir: str, conversations: DataFrame, exclusions: DataFrame, store: TableStore,
    max_files_per_trigger: int = 1, before_batch: BatchHook | None = None, tz: str = "Asia/Ho_Chi_Minh",
) -> DataFrame:
    """Curated messages kept current from landed message files (latest fetch wins).

    ``ingested_at`` is the clock of the batch that wrote the row.
    """
    schema = spark.read.parquet(landing_dir).schema

    def build(batch: DataFrame) -> DataFrame:
        clock = ntz(dt.datetime.now(ZoneInfo(tz)).replace(tzinfo=None, microsecond=0))
        kept = chat.customer_messages(batch, conversations, exclusions)
        return chat.shape_messages(kept).withColumn("ingested_at", clock)

    table = run_stream_upsert(spark, landing_dir, schema, store, "chat_messages", ["id"], "fetched_at", build,
                              max_files_per_trigger, before_batch)
    return table.select(*chat.MESSAGE_COLUMNS)
