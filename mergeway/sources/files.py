"""Landed tables and JSON-lines folders."""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def landing_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(landing_path(root, name))


def scan_jsonl(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | str) -> DataFrame:
    """Read JSON-lines files with a declared schema (no inference pass)."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(schema).json(paths)


def scan_jsonl_folders(spark: SparkSession, root: str, schema: T.StructType | str, levels: int = 5) -> DataFrame:
    """Rows of all JSON-lines files under ``root``, however deep, for landings of very many small files.

    Spark's own reader brings the name and size of every file to its driver. Here one task lists the folders down to
    ``levels`` below ``root``, and the tasks that these are dealt out to list and read what lies in them.
    """
    from pyarrow import fs as pafs

    def opened() -> tuple[pafs.FileSystem, str]:
        return pafs.FileSystem.from_uri(root) if "://" in root else (pafs.LocalFileSystem(), root)

    def visible(found: list[pafs.FileInfo]) -> list[pafs.FileInfo]:
        return [i for i in found if not i.base_name.startswith(("_", "."))]

    def folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = opened()
        for batch in batches:
            if not batch.num_rows:
                continue
            found = fs.get_file_info([base])
            for level in range(levels):
                below = []
                for info in found:
                    listed = level == 0 or info.type == pafs.FileType.Directory
                    below += visible(fs.get_file_info(pafs.FileSelector(info.path))) if listed else [info]
                found = below
            yield pa.record_batch([pa.array([i.path for i in found], pa.string())], ["path"])

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = opened()
        held, size = [], 0
        for batch in batches:
            for path in batch.column(0).to_pylist():
                found = fs.get_file_info([path])
                if found[0].type == pafs.FileType.Directory:
                    found = visible(fs.get_file_info(pafs.FileSelector(path, recursive=True)))
                for info in found:
                    if info.type != pafs.FileType.File:
                        continue
                    with io.BufferedReader(fs.open_input_stream(info.path)) as file:
                        for line in file:
                            if line.strip():
                                held.append(line.decode("utf-8", "replace"))
                                size += len(line)
                            if size > 1 << 20:
                                yield pa.record_batch([pa.array(held, pa.string())], ["line"])
                                held, size = [], 0
        yield pa.record_batch([pa.array(held, pa.string())], ["line"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = spark.range(1, numPartitions=1).mapInArrow(folders, "path string").repartition(tasks)
    return dealt.mapInArrow(lines, "line string").select(F.from_json("line", schema).alias("row")).select("row.*")
