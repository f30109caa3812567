"""Backfill of a chat inbox from its service: conversations by account and month, then their messages.

The service lists conversations by the time of their last update and messages by conversation. So the ids that one
month's conversations bring are the next step's requests. Each step asks for all accounts and months at
once; what comes back is landed, staged, merged into the curated tables, and the staging is cleared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeway.functions.times import local_to_epoch_seconds
from mergeway.functions.values import non_empty
from mergeway.operators.merge import merge_upsert
from mergeway.sinks.tables import TableStore, stage_run
from mergeway.sources.requests import Ask, land_counted_pages

CONVERSATIONS = "id string, type string, updated_at string, message_count long"
MESSAGES = "id string, `from` struct<id: string, name: string, admin_id: string, admin_name: string>, inserted_at string, original_message string"
PAGE_SIZE = 100


class IncompleteBackfillError(RuntimeError):
    """Some requests failed at every attempt; what came back is landed, but nothing was merged."""


def month_slices(accounts: DataFrame, year: int) -> DataFrame:
    """``page_id, month, since, until`` for each account and local month; the bounds are epoch seconds, rounded down."""
    months = F.sequence(F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-01").cast("date"), F.expr("INTERVAL 1 MONTH"))
    since = local_to_epoch_seconds(F.col("month").cast("timestamp_ntz"))
    until = local_to_epoch_seconds(F.add_months("month", 1).cast("timestamp_ntz")) - 1
    return accounts.select("page_id", F.explode(months).alias("month")).select("*", since.alias("since"), until.alias("until"))


def _read_list(store: TableStore, name: str, slices: DataFrame, ask: Ask, record: str) -> DataFrame:
    """All records of ``slices``, each with its slice's columns. Raises if a request failed for good."""
    totals, pages = land_counted_pages(store, f"backfill_{name}", slices, ask, PAGE_SIZE, "$.total")
    lists = pages.withColumn("records", F.from_json("body", f"{name} array<struct<{record}>>")[name])
    failed = totals.where("total IS NULL").select("page_no", "status").unionByName(
        lists.where("status != 200 OR records IS NULL").select("page_no", "status")
    )
    if first := failed.first():
        raise IncompleteBackfillError(f"{failed.count()} requests for {name} failed, one with status {first.status}")
    return lists.select(*slices.columns, F.explode("records").alias("record")).select(*slices.columns, "record.*")


def _merge(store: TableStore, table: str, rows: DataFrame) -> None:
    staged = stage_run(store, table, rows, "backfill")
    if staged is not None:
        store.write(table, merge_upsert(store.read(table), staged.drop("run_id", "expires_at"), ["id"], on_duplicate=None))
        store.discard(f"{table}__staging")


def backfill_chat(store: TableStore, accounts: DataFrame, ask_conversations: Ask, ask_messages: Ask, year: int) -> DataFrame:
    """One row for each account (``page_id``) and month, with its bounds and how many conversations and messages came.

    Messages are those sent since the month began to its conversations, without an upper bound; staff messages are
    dropped. A page that is read twice, or grows while it is read, changes no count: ids count once.
    """
    slices = month_slices(accounts, year)
    found = store.write("backfill_ids", _read_list(store, "conversations", slices, ask_conversations, CONVERSATIONS))
    latest = F.max_by(F.struct(*[c for c in found.columns if c not in ("id", "month", "since", "until")]), "updated_at")
    _merge(store, "chat_conversations", found.groupBy("id").agg(latest.alias("row")).select("id", "row.*"))

    wanted = found.select("page_id", "month", "since", F.lit(None).cast("long").alias("until"), F.col("id").alias("conversation_id")).distinct()
    sent = _read_list(store, "messages", wanted, ask_messages, MESSAGES).where(~non_empty("from.admin_id"))
    sent = store.write("backfill_sent", sent)
    row = F.any_value(F.struct("page_id", "conversation_id", "from", "inserted_at", "original_message")).alias("row")
    _merge(store, "chat_messages", sent.groupBy("id").agg(row).select("id", "row.*"))

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("page_id", "month", "id").distinct().groupBy("page_id", "month").agg(F.count("*").alias(name))

    counts = slices.join(counted(found, "conversations"), ["page_id", "month"], "left").join(counted(sent, "messages"), ["page_id", "month"], "left")
    return counts.fillna(0, ["conversations", "messages"])
