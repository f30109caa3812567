"""Snapshots and backfills read through made-up services, some of whose pages fail."""

import datetime as dt
import json
from functools import partial

import pytest

from mergeway.plans.backfill import IncompleteBackfillError, backfill_chat
from mergeway.plans.snapshots import TABLE, sync_warehouse_snapshots
from mergeway.session import new_work_dir
from mergeway.sinks.tables import TableStore
from mergeway.sources.requests import fetch_requests

DAY = dt.datetime(2024, 5, 1)


@pytest.fixture
def store(spark):
    return TableStore(spark, new_work_dir(spark, "test-services"))


def snapshots(spark, *days: int):
    return spark.createDataFrame([(f"run{day}", DAY + dt.timedelta(days=day)) for day in days], "run_id string, started_at timestamp")


def ledger(lists: dict, broken: frozenset = frozenset()):
    """A made-up ledger: the records of each run, served two a page; ``broken`` pages always fail."""

    def client(request: dict) -> tuple[int, str | None]:
        records, page = lists[request["run_id"]], request["page_no"]
        if (request["run_id"], page) in broken:
            return 500, None
        return 200, json.dumps({"Success": True, "Data": {"Total": len(records), "PageData": records[2 * page - 2 : 2 * page] if page else []}})

    return partial(fetch_requests, transport=client, attempts=2, pause=0, parallelism=2)


def warehouse(key: str | None, **fields) -> dict:
    return {"stock_id": key} | fields


def listing(table) -> dict:
    return {r.stock_id: tuple(r)[1:] for r in table.collect()}


LISTS = {
    "run0": [warehouse("a", stock_code="A", stock_name="one"), warehouse("b", stock_code="B"), warehouse("c", inactive=False), warehouse(None)],
    "run1": [warehouse("a", stock_name=None), warehouse("b", stock_code="B2"), warehouse("d")],
    "run2": [warehouse("a", stock_code="A3")],
    "run3": [],
}


def test_only_complete_snapshots_apply(spark, store):
    table = sync_warehouse_snapshots(store, snapshots(spark, 0, 1, 2, 3), ledger(LISTS, frozenset({("run1", 2)})), page_size=2)
    assert listing(table) == {
        "a": ("A3", "one", None, "run2", True),
        "b": ("B", None, None, "run0", False),
        "c": (None, None, False, "run0", False),
    }
    assert {(r.run_id, r.total, r.failed_pages, r.applied) for r in store.read(f"{TABLE}__snapshots").collect()} == {
        ("run0", 4, 0, True), ("run1", 3, 1, False), ("run2", 1, 0, True), ("run3", 0, 0, False),
    }
    assert [(r.run_id, r.page_no, r.reason) for r in store.read(f"{TABLE}__failed_pages").collect()] == [("run1", 2, "http_status")]


def test_snapshots_one_by_one_give_the_same_table(spark, store):
    for day in (0, 1, 1, 3):
        table = sync_warehouse_snapshots(store, snapshots(spark, day), ledger(LISTS), page_size=2)
    at_once = sync_warehouse_snapshots(TableStore(spark, new_work_dir(spark, "at-once")), snapshots(spark, 0, 1), ledger(LISTS), page_size=2)
    assert listing(table) == listing(at_once)
    assert listing(table)["a"] == ("A", None, None, "run1", True) and not listing(table)["c"][-1]


def test_a_failed_first_snapshot_gives_an_empty_table(spark, store):
    assert sync_warehouse_snapshots(store, snapshots(spark, 0), ledger(LISTS, frozenset({("run0", 0)})), page_size=2).count() == 0


def inbox(attempts_needed: int):
    """A made-up inbox: one conversation in March with 150 messages, a third of them from staff. Page 1 comes twice over."""

    def client(request: dict) -> tuple[int, str | None]:
        if request["attempt"] < attempts_needed:
            return 429, None
        if "conversation_id" in request:
            sent = [{"id": f"m{i}", "from": {"admin_id": "x" if i % 3 == 0 else ""}, "inserted_at": "2024-03-09T10:00:00"} for i in range(150)]
            return 200, json.dumps({"total": 250} if not request["page_no"] else {"messages": sent[max(request["page_no"] - 2, 0) * 100 :][:100]})
        held = [{"id": "c", "type": "INBOX", "updated_at": "2024-03-09T10:00:00"}] if str(request["month"]) == "2024-03-01" else []
        return 200, json.dumps({"total": len(held)} if not request["page_no"] else {"conversations": held})

    return partial(fetch_requests, transport=client, attempts=3, pause=0)


def test_backfill_repeats_failed_requests_and_counts_ids_once(spark, store):
    accounts = spark.createDataFrame([("p",)], "page_id string")
    rows = {str(r.month): r for r in backfill_chat(store, accounts, inbox(2), inbox(3), 2024).collect()}
    assert len(rows) == 12 and rows["2024-03-01"][2:] == (1709226000, 1711904399, 1, 100)
    assert sum(r.conversations + r.messages for r in rows.values()) == 101
    assert store.read("chat_conversations").count() == 1 and store.read("chat_messages").count() == 100
    assert store.read("chat_messages__staging") is None


def test_backfill_merges_nothing_when_requests_fail_for_good(spark, store):
    accounts = spark.createDataFrame([("p",)], "page_id string")
    with pytest.raises(IncompleteBackfillError):
        backfill_chat(store, accounts, inbox(9), inbox(1), 2024)
    assert store.read("chat_conversations") is None
