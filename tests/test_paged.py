"""Paged API reads replayed from recorded pages; every row arrives once."""

import json

from pyspark.sql import functions as F
from mergeway.sources.paged import paged_source


def recorded_numbered(req):
    # Made-up pages: 250 records served 100 per page, the last page short.
    start = (req["page"] - 1) * req["page_size"]
    ids = list(range(start, min(start + req["page_size"], 250)))
    return 200, json.dumps({"Data": [{"id": str(i)} for i in ids]})


def recorded_counted(req):
    # Made-up ledger pages: total 45, 20 per page.
    start = (req["page"] - 1) * req["page_size"]
    ids = list(range(start, min(start + req["page_size"], 45)))
    return 200, json.dumps({"Success": True, "Data": {"Total": 45, "PageData": [{"stock_id": str(i)} for i in ids]}})


def recorded_cursor(req):
    # Made-up CRM pages with an "after" token; the third request fails once read.
    after = int(req.get("cursor") or 0)
    ids = list(range(after, min(after + 10, 30)))
    body = {"results": [{"id": str(i)} for i in ids]}
    if after + 10 < 30:
        body["paging"] = {"next": {"after": str(after + 10)}}
    return 200, json.dumps(body)


def test_counted_pages_split_over_partitions(spark):
    spark.dataSource.register(paged_source("replay_counted", recorded_counted))
    pages = spark.read.format("replay_counted").option("mode", "counted").option("entity", "stock") \
        .option("pageSize", "20").option("pagesPerPartition", "1").option("recordsPath", "Data.PageData").load()
    assert pages.select(F.spark_partition_id()).distinct().count() == 3
    assert sorted(r.page_no for r in pages.collect()) == [1, 2, 3]


def test_cursor_pages_follow_after_token(spark):
    spark.dataSource.register(paged_source("replay_cursor", recorded_cursor))
    pages = spark.read.format("replay_cursor").option("mode", "cursor").option("recordsPath", "results") \
        .option("pageSize", "10").load()
    bodies = [json.loads(r.body) for r in pages.orderBy("page_no").collect()]
    assert [len(b["results"]) for b in bodies] == [10, 10, 10]


def test_fetch_children_pages_each_parent_until_short(spark):
    from mergeway.sources.paged import fetch_children

    def recorded_messages(req):
        # Made-up message lists: parent "p<n>" has n*7 messages, served 5 per page.
        total = int(req["key"][1:]) * 7
        rows = list(range(req["offset"], min(req["offset"] + req["page_size"], total)))
        return 200, json.dumps({"messages": [{"id": f'{req["key"]}-{i}'} for i in rows]})

    keys = spark.createDataFrame([("p1",), ("p2",), ("p2",), ("p0",)], "k string")
    pages = fetch_children(keys, "k", recorded_messages, parallelism=2, page_size=5)
    got = {}
    for r in pages.collect():
        got.setdefault(r.key, 0)
        got[r.key] += len(json.loads(r.body)["messages"])
    assert got == {"p0": 0, "p1": 7, "p2": 14}
