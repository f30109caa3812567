"""Curated tables as immutable versions.

Overwriting a Parquet path that the same job reads deletes its own input,
so every merge result is written to a new version folder and readers take
the newest committed one (a folder with Spark's ``_SUCCESS`` marker). One
writer per table is assumed. Writing a version also cuts the lineage: the
next run starts from files, not from the plan of every earlier run. A store
can remove versions again, but only those that it wrote itself.

A version is either one whole Parquet folder or, after
:func:`mergeway.sinks.buckets.upsert_buckets`, the buckets that its batch
changed and a layout file. The layout names the folder of every bucket,
most of them in earlier versions, and holds the table's schema.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{8})$")
_LAYOUT = "_layout.json"


@dataclass
class Layout:
    """Where a version's rows lie: one folder per key bucket, relative to the table's folder."""

    keys: list[str]
    buckets: int
    schema: dict
    folders: dict[str, str]


class TableStore:
    """Versioned Parquet tables under one root folder (any Hadoop file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own: dict[str, list[int]] = {}

    # Hadoop file system access through the JVM gateway.
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _versions(self, name: str, committed: bool = True) -> list[int]:
        fs, p = self._fs_path(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        found = []
        for st in fs.listStatus(p):
            m = _VERSION.match(st.getPath().getName())
            if m and (not committed or fs.exists(st.getPath().suffix("/_SUCCESS"))):
                found.append(int(m.group(1)))
        return sorted(found)

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:08d}"

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def latest_version(self, name: str) -> int | None:
        v = self._versions(name)
        return v[-1] if v else None

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        """The newest committed version (or a given one); None when missing."""
        v = self.latest_version(name) if version is None else version
        if v is None:
            return None
        layout = self.layout(name, v)
        if layout is None:
            return self.spark.read.parquet(self.path(name, v))
        return self.read_folders(name, layout.folders.values(), T.StructType.fromJson(layout.schema))

    def read_folders(self, name: str, folders: Iterable[str], schema: T.StructType) -> DataFrame:
        """Rows of some bucket folders; columns that older files lack are null, narrower types widen."""
        paths = [f"{self.root}/{name}/{folder}" for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def layout(self, name: str, version: int) -> Layout | None:
        """The bucket layout of a version; None when it is one whole folder."""
        fs, p = self._fs_path(f"{self.path(name, version)}/{_LAYOUT}")
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Layout(**json.loads(text))

    def next_version(self, name: str) -> int:
        """An unused number. An interrupted write leaves its folder behind; its number is not used again."""
        return max(self._versions(name, committed=False), default=0) + 1

    def publish(self, name: str, version: int, layout: Layout) -> DataFrame:
        """Make a version of written buckets the newest one; readers see it once its marker exists."""
        for file, content in ((_LAYOUT, json.dumps(asdict(layout))), ("_SUCCESS", "")):
            fs, p = self._fs_path(f"{self.path(name, version)}/{file}")
            stream = fs.create(p, False)
            stream.write(bytearray(content.encode()))
            stream.close()
        self._own.setdefault(name, []).append(version)
        return self.read(name, version)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version and return it read back from files."""
        version = self.next_version(name)
        path = self.path(name, version)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._own.setdefault(name, []).append(version)
        return self.spark.read.parquet(path)

    def discard(self, name: str, keep: int = 0) -> None:
        """Remove the versions of a table that this store wrote, but for the last ``keep``.

        DataFrames that read a removed version can't be used any more. Buckets
        that a remaining version still reads stay until no version does.
        """
        own = self._own.get(name, [])
        kept = own[len(own) - keep :] if keep else []
        layouts = [self.layout(name, v) for v in kept]
        used = {folder for layout in layouts if layout for folder in layout.folders.values()}
        shared = []
        for version in own[: len(own) - len(kept)]:
            fs, p = self._fs_path(self.path(name, version))
            prefix = f"{p.getName()}/"
            if not any(folder.startswith(prefix) for folder in used):
                fs.delete(p, True)
                continue
            shared.append(version)
            fs.delete(p.suffix("/_SUCCESS"), False)  # no longer a version of its own
            for bucket in fs.listStatus(p):
                if bucket.isDirectory() and prefix + bucket.getPath().getName() not in used:
                    fs.delete(bucket.getPath(), True)
        self._own[name] = shared + kept


def stage_run(
    store: TableStore,
    name: str,
    batch: DataFrame,
    run_id: str,
    expires_after: dt.timedelta = dt.timedelta(days=1),
    now: dt.datetime | None = None,
) -> DataFrame | None:
    """Stage a batch under a sanitised run id with an expiry stamp.

    Returns the staged rows, or None when nothing was staged (the caller
    skips the load). Once they are merged, ``store.discard`` clears them.
    """
    clean = re.sub(r"[^0-9A-Za-z_]", "_", run_id)
    if batch.isEmpty():
        return None
    stamp = (now or dt.datetime(1970, 1, 1)) + expires_after
    staged = batch.withColumns({"run_id": F.lit(clean), "expires_at": F.lit(stamp).cast("timestamp_ntz")})
    return store.write(f"{name}__staging", staged, partition_by=["run_id"]).where(F.col("run_id") == clean)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Append a batch; an empty batch is a no-op. Returns whether rows were written."""
    if df.isEmpty():
        return False
    df.write.mode("append").format(fmt).save(path)
    return True
