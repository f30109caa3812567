"""Paged API reads as a Spark data source, with an injected transport.

The source emits landed pages, the same rows the landing tables hold:
``(source, entity, account, run_id, page_no, fetched_at, status, body)``.
:mod:`mergeway.sources.pages` checks and unwraps them. Three paging rules
are supported:

``counted``  ask for page 1, read the total, then read ``ceil(total / size)``
             pages; the page range is split over partitions.
``numbered`` read pages 1, 2, ... until a page is short (``stop="short"``)
             or empty (``stop="empty"``).
``cursor``   follow a cursor from each page (``paging.next.after`` or the
             last record's id) until there is none.

Numbered and cursor reads are serial per account, so each account (or
account and time slice) is one partition. The transport is a callable
``request dict -> (status, body text)``; tests replay recorded pages
through it. A failed page is emitted with its status and body and stops
that partition; pages already read are kept.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Callable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

Transport = Callable[[dict], tuple[int, str]]

PAGE_DDL = (
    "source string, entity string, account string, run_id string, page_no int, fetched_at timestamp, "
    "status int, body string"
)


class _Slice(InputPartition):
    def __init__(self, account: str, first_page: int, last_page: int | None):
        self.account, self.first_page, self.last_page = account, first_page, last_page


def _records(body: dict, path: list[str]) -> list:
    node = body
    for key in path:
        node = node.get(key) if isinstance(node, dict) else None
    return node if isinstance(node, list) else []


def _dig(body: dict, path: list[str]):
    node = body
    for key in path:
        node = node.get(key) if isinstance(node, dict) else None
    return node


class _Reader(DataSourceReader):
    def __init__(self, options: dict, transport: Transport):
        # Spark hands options over with lower-cased keys.
        self.o = {k.lower(): v for k, v in options.items()}
        self.transport = transport
        self.mode = self.o.get("mode", "numbered")
        self.size = int(self.o.get("pagesize", "100"))
        self.accounts = json.loads(self.o.get("accounts", '["default"]'))
        self.records = self.o.get("recordspath", "Data").split(".")
        self.per_partition = int(self.o.get("pagesperpartition", "10"))

    def _request(self, account: str, page: int | None = None, cursor: str | None = None) -> dict:
        req = {"entity": self.o.get("entity"), "account": account, "page_size": self.size}
        if page is not None:
            req["page"] = page
        if cursor is not None:
            req["cursor"] = cursor
        for k in ("start", "end"):
            if k in self.o:
                req[k] = self.o[k]
        return req

    def partitions(self):
        if self.mode != "counted":
            return [_Slice(a, 1, None) for a in self.accounts]
        parts = []
        total_path = self.o.get("totalpath", "Data.Total").split(".")
        for a in self.accounts:
            status, text = self.transport(self._request(a, page=1))
            try:
                total = int(_dig(json.loads(text), total_path)) if status == 200 else 0
            except (ValueError, TypeError):
                total = 0
            # A failed or empty first page is read and emitted as well.
            pages = max(math.ceil(total / self.size), 1)
            for first in range(1, pages + 1, self.per_partition):
                parts.append(_Slice(a, first, min(first + self.per_partition - 1, pages)))
        return parts

    def _row(self, account: str, page_no: int, status: int, text: str):
        return (self.o.get("source"), self.o.get("entity"), account, self.o.get("runid"), page_no,
                dt.datetime.now(dt.timezone.utc), status, text)

    def read(self, partition: _Slice) -> Iterator[tuple]:
        account, page = partition.account, partition.first_page
        cursor = None
        stop = self.o.get("stop", "short")
        while partition.last_page is None or page <= partition.last_page:
            req = self._request(account, page=None if self.mode == "cursor" else page, cursor=cursor)
            status, text = self.transport(req)
            yield self._row(account, page, status, text)
            if status not in (200, 207):
                return
            try:
                body = json.loads(text)
            except ValueError:
                return
            recs = _records(body, self.records)
            if self.mode == "cursor":
                after = _dig(body, ["paging", "next", "after"])
                if after is None and self.o.get("cursorfromlastid") == "true" and recs:
                    after = recs[-1].get("id") if len(recs) == self.size else None
                if after is None:
                    return
                cursor = str(after)
            elif self.mode == "numbered":
                if (stop == "short" and len(recs) < self.size) or (stop == "empty" and not recs):
                    return
            page += 1


def paged_source(name: str, transport: Transport) -> type[DataSource]:
    """A data source class named ``name`` that reads pages through ``transport``."""

    class PagedApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return PAGE_DDL

        def reader(self, schema) -> DataSourceReader:
            return _Reader(dict(self.options), transport)

    return PagedApi


CHILD_DDL = "key string, page_no int, fetched_at timestamp, status int, body string"


def fetch_children(
    keys,
    key_col: str,
    transport: Transport,
    parallelism: int = 8,
    page_size: int | None = None,
    stop: Callable[[dict], bool] | None = None,
):
    """Fetch each parent's detail document or offset-paged child list.

    ``keys`` is a DataFrame of parent keys (for example the pending-detail
    queue). Keys are hash-partitioned so that ``parallelism`` caps the
    concurrent callers (a rate limit), and every response is returned as a
    landed page row ``(key, page_no, fetched_at, status, body)`` to be
    stored before any transform, so task retries do not refetch landed
    pages. With ``page_size`` the child list is paged by offset until a
    short page, a failed page, or ``stop(body)`` says older rows begin.
    """
    import pyarrow as pa

    schema = pa.schema([("key", pa.string()), ("page_no", pa.int32()), ("fetched_at", pa.timestamp("us", tz="UTC")),
                        ("status", pa.int32()), ("body", pa.string())])

    def fetch(batches):
        for rb in batches:
            out = {"key": [], "page_no": [], "fetched_at": [], "status": [], "body": []}
            for key in rb.column(0).to_pylist():
                page, offset = 1, 0
                while True:
                    req = {"key": key, "page": page, "offset": offset}
                    if page_size:
                        req["page_size"] = page_size
                    status, text = transport(req)
                    for k, v in zip(out, (key, page, dt.datetime.now(dt.timezone.utc), status, text)):
                        out[k].append(v)
                    if not page_size or status != 200:
                        break
                    try:
                        body = json.loads(text)
                    except ValueError:
                        break  # the page is kept as it came
                    rows = next((v for v in body.values() if isinstance(v, list)), []) if isinstance(body, dict) else []
                    if len(rows) < page_size or (stop is not None and stop(body)):
                        break
                    page, offset = page + 1, offset + len(rows)
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    distinct = keys.select(keys[key_col].cast("string").alias("key")).distinct()
    return distinct.repartition(parallelism, "key").mapInArrow(fetch, CHILD_DDL)
