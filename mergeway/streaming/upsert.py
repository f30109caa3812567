"""Stream upserts: keep a curated table current from arriving landing files.

A file stream feeds ``foreachBatch``; each micro-batch is cleaned, reduced
to one row per key and merged into the curated table as its next version,
which rewrites only the key buckets that the batch touches.
The stream's checkpoint sits beside the table.

Restarts are exact. Rows are merged only when they are strictly newer than the
stored row (by an arrival column), so merging a replayed batch again changes
nothing, and the final table does not depend on where batch boundaries fall.
A table that a batch load wrote without the arrival column counts as older.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mergeway.operators.dedup import latest_per_key
from mergeway.sinks.buckets import upsert_buckets
from mergeway.sinks.tables import TableStore

BatchHook = Callable[[int], None]


def upsert_batch(
    store: TableStore,
    table: str,
    batch: DataFrame,
    keys: list[str],
    arrival: str,
    build: Callable[[DataFrame], DataFrame],
    buckets: int = 16,
) -> None:
    """Merge one micro-batch into the table's newest version."""
    rows = build(batch)
    newest = latest_per_key(rows, keys, [(arrival, "desc")])
    upsert_buckets(store, table, newest, keys, buckets, only_if_newer=arrival, on_duplicate=None)
    store.discard(table, keep=2)  # the version before stays for readers that began with it


def run_stream_upsert(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    store: TableStore,
    table: str,
    keys: list[str],
    arrival: str,
    build: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int = 1,
    before_batch: BatchHook | None = None,
    file_format: str = "parquet",
    buckets: int = 16,
) -> DataFrame:
    """Run the stream over everything available now, then return the table.

    ``before_batch(batch_id)`` runs before each micro-batch is applied;
    raising from it stops the stream with that batch uncommitted. ``buckets``
    counts when the table is first written; large tables want thousands.
    """
    checkpoint = f"{store.root}/_checkpoints/{table}"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if before_batch is not None:
            before_batch(batch_id)
        upsert_batch(store, table, batch, keys, arrival, build, buckets)

    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .format(file_format)
        .load(source_dir)
    )
    query = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()
    return store.read(table)
