"""Posting curated rows to a remote table service in fixed-size batches.

Rows are hash-partitioned by key and sorted inside each partition, so a
retried task rebuilds exactly the same batches; each batch carries an
idempotency key derived from its contents, letting the service drop a
repeated post. The sender is injected: a callable taking ``(records,
idempotency_key)`` and returning a receipt dict. It runs on the executors;
the number of partitions caps how many senders post at once.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeway.session import new_work_dir

Sender = Callable[[list[dict], str], dict]

RECEIPT_SCHEMA = "batch_key string, partition int, batch_no int, records int, status string, receipt string"
_ARROW_RECEIPT = pa.schema([
    ("batch_key", pa.string()), ("partition", pa.int32()), ("batch_no", pa.int32()), ("records", pa.int32()),
    ("status", pa.string()), ("receipt", pa.string()),
])


def post_record_batches(
    df: DataFrame,
    keys: Sequence[str],
    make_sender: Callable[[], Sender],
    batch_size: int = 100,
    parallelism: int = 8,
) -> DataFrame:
    """Post every row once, ``batch_size`` at a time; one receipt row per batch.

    Uses at most ``parallelism`` senders, and fewer when there are too few
    rows to fill their batches.
    """
    rows = df.count()
    parallelism = max(1, min(parallelism, -(-rows // batch_size)))
    payload = df.select(*[F.col(k) for k in keys], F.to_json(F.struct(*df.columns)).alias("_record"))
    ordered = payload.repartition(parallelism, *keys).sortWithinPartitions(*keys)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sender = make_sender()
        part = TaskContext.get().partitionId() if TaskContext.get() else 0
        pending: list[str] = []
        batch_no = 0

        def flush(records: list[str], n: int) -> pa.RecordBatch:
            key = hashlib.sha256("\n".join(records).encode("utf-8")).hexdigest()
            receipt = sender([json.loads(r) for r in records], key)
            return pa.RecordBatch.from_pydict({
                "batch_key": [key], "partition": [part], "batch_no": [n], "records": [len(records)],
                "status": [str(receipt.get("status", "ok"))], "receipt": [json.dumps(receipt, sort_keys=True)],
            }, schema=_ARROW_RECEIPT)

        for rb in batches:
            for rec in rb.column("_record").to_pylist():
                pending.append(rec)
                if len(pending) == batch_size:
                    yield flush(pending, batch_no)
                    pending, batch_no = [], batch_no + 1
        if pending:
            yield flush(pending, batch_no)

    # Receipts are written once, so that reading them again doesn't post again.
    path = new_work_dir(df.sparkSession, "batch-receipts")
    ordered.select("_record").mapInArrow(post, RECEIPT_SCHEMA).write.parquet(path)
    return df.sparkSession.read.parquet(path)
