"""Many API requests as rows of a DataFrame: repeated when they fail, and paged by a total.

A request is a row; its columns say what is asked for. All requests of a step are known before it begins,
so they spread over tasks whatever account or month they belong to. ``Ask`` is the step between the two:
it takes requests and returns them with ``fetched_at``, ``status`` and ``body``. With a client for a real service it is
``functools.partial(fetch_requests, transport=client)``.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from mergeway.sinks.tables import TableStore

Ask = Callable[[DataFrame], DataFrame]

#: Statuses that may be gone at the next attempt: too many requests, and faults of the server.
PASSING_STATUSES = (429, 500, 502, 503, 504)
ANSWER = [StructField("fetched_at", TimestampType()), StructField("status", IntegerType()), StructField("body", StringType())]


def fetch_requests(
    requests: DataFrame, transport: Callable[[dict], tuple[int, str | None]], attempts: int = 5, pause: float = 0.5, parallelism: int = 8
) -> DataFrame:
    """``requests`` with the last answer to each.

    ``transport`` gets a request as a dict of its columns, with ``attempt`` from 1, and returns status and body. A
    passing failure is repeated after ``pause`` seconds, doubled each time, up to ``attempts`` in all. ``parallelism``
    caps the number of callers. Land the result before using it: a lost task asks again.
    """

    def answer(request: dict) -> tuple[dt.datetime, int, str | None]:
        for attempt in range(1, attempts + 1):
            status, body = transport(request | {"attempt": attempt})
            if status not in PASSING_STATUSES:
                break
            if attempt < attempts:
                time.sleep(pause * 2 ** (attempt - 1))
        return dt.datetime.now(dt.timezone.utc), status, body

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.timestamp("us", "UTC"), pa.int32(), pa.string())
        for batch in batches:
            # A few at a time, since a body can be long.
            for some in (batch.slice(at, 100) for at in range(0, batch.num_rows, 100)):
                found = zip(*map(answer, some.to_pylist()), strict=True)
                columns = [pa.array(values, kind) for values, kind in zip(found, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*some.columns, *columns], [*some.schema.names, *[f.name for f in ANSWER]])

    return requests.repartition(parallelism).mapInArrow(run, StructType([*requests.schema, *ANSWER]))


def land_counted_pages(store: TableStore, name: str, slices: DataFrame, ask: Ask, page_size: int, total_path: str) -> tuple[DataFrame, DataFrame]:
    """Reads the list of each slice page by page, and returns the landed answers: totals and pages.

    First the total of every row of ``slices`` is asked for (``page_no`` 0), at ``total_path`` in the body; then all pages
    from 1 on that such a total fills. Totals have a column ``total``, null where the request failed.
    """
    answers = ask(slices.withColumn("page_no", F.lit(0)))
    total = F.when(F.col("status") == 200, F.try_variant_get(F.try_parse_json("body"), total_path, "long"))
    totals = store.write(f"{name}__totals", answers.withColumn("total", total))
    last = F.ceil(F.col("total") / page_size).cast("int")
    pages = totals.where("total > 0").select(*slices.columns, F.explode(F.sequence(F.lit(1), last)).alias("page_no"))
    return totals, store.write(f"{name}__pages", ask(pages))
