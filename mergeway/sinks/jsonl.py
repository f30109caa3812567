"""JSON-lines landing files named by a path column.

Rows sharing a landed path become one UTF-8 JSON-lines file at
``<root>/<path>``, with explicit nulls kept. A rerun overwrites files of
the same name, so rows are never doubled.

Rows are range-partitioned by path and sorted inside each partition, so
every task streams through its paths in order and appends each Arrow batch
to the open file; no path is split across tasks and no file is held in memory.
Files are written from the executors through :mod:`pyarrow.fs`, which
reaches local, HDFS and object-store paths alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Spark keeps microseconds; its default text form has milliseconds only.
_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_MANIFEST = pa.schema([("_path", pa.string()), ("_tag", pa.string()), ("lines", pa.int64())])


def _create(target: str) -> pa.NativeFile:
    """A new file at ``target``, which may be a URI, in a folder made if need be."""
    from pyarrow import fs as pafs

    fs, inner = pafs.FileSystem.from_uri(target) if "://" in target else (pafs.LocalFileSystem(), target)
    fs.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return fs.open_output_stream(inner)


def write_jsonl_by_path(
    df: DataFrame, root: str, path_col: str, tag_col: str | None = None, partitions: int | None = None,
    omit: tuple[str, ...] = (),
) -> DataFrame:
    """Write each ``path_col`` group as a JSON-lines file; return one row per file.

    The result has ``path_col``, ``lines`` and, when given, the first
    ``tag_col`` value of the group. Lines follow ``line_no`` when the
    table has it; ``omit`` names helper columns left out of the lines.
    Rows without a path belong to no file and are not written.
    """
    order_col = "line_no" if "line_no" in df.columns else None
    payload = df.where(F.col(path_col).isNotNull()).select(
        F.col(path_col).alias("_path"),
        (F.col(tag_col) if tag_col else F.lit(None).cast("string")).alias("_tag"),
        (F.col(order_col) if order_col else F.lit(0)).cast("long").alias("_order"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns if c not in omit]), _JSON).alias("_line"),
    )
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = payload.repartitionByRange(n, "_path").sortWithinPartitions("_path", "_order")
    base = root.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, out = [], None
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("_path", "_tag", "_line")))
            for path, group in groupby(rows, key=lambda row: row[0]):
                group = list(group)
                if not files or files[-1]["_path"] != path:
                    if out is not None:
                        out.close()
                    out = _create(f"{base}/{path}")
                    files.append({"_path": path, "_tag": group[0][1], "lines": 0})
                out.write("".join(f"{line}\n" for _, _, line in group).encode("utf-8"))
                files[-1]["lines"] += len(group)
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pylist(files, schema=_MANIFEST)

    written = ordered.mapInArrow(write, "_path string, _tag string, lines long")
    out = written.withColumnRenamed("_path", path_col)
    return out.withColumnRenamed("_tag", tag_col) if tag_col else out.drop("_tag")
