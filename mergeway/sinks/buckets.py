"""Upserts whose cost follows the batch, not the table.

Rows lie in a fixed number of buckets by a hash of their key. A batch reads
and rewrites only the buckets that hold one of its keys; all other buckets
keep their files, and the new version's layout points at them. Readers see
the new version once its marker exists, so a writer that stops before that
leaves the table as it was.

The table takes on what a batch brings: new columns (null in older rows) and
wider types. Older files are not rewritten for this; Parquet columns widen
when they are read. A column whose types have no common wider type, or a key
column of another type, stops the load with :class:`ColumnTypeError` before
anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mergeway.operators.merge import merge_upsert
from mergeway.session import new_work_dir
from mergeway.sinks.tables import Layout, TableStore

BUCKET = "__bucket"
#: Rows of table and batch that one task merges. Files may hold many times their size, so their bytes don't tell.
MERGED_ROWS = 100_000
_WHOLE = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 20}


class ColumnTypeError(TypeError):
    """A batch holds columns whose types the table can't take."""


def wider_type(a: T.DataType, b: T.DataType) -> T.DataType | None:
    """The one of two types, or the decimal over both, that holds all values of both; None when there is none."""
    if a == b:
        return a
    for narrow, wide in ((a, b), (b, a)):
        digits = _WHOLE.get(type(narrow))
        if digits and _WHOLE.get(type(wide), 0) > digits:
            return wide
        if isinstance(wide, T.DoubleType) and (isinstance(narrow, T.FloatType) or (digits and digits <= 10)):
            return wide
        if isinstance(narrow, T.DateType) and isinstance(wide, T.TimestampNTZType):
            return wide
        if digits and isinstance(wide, T.DecimalType) and wide.precision - wide.scale >= digits:
            return wide
    if isinstance(a, T.DecimalType) and isinstance(b, T.DecimalType):
        scale = max(a.scale, b.scale)
        precision = max(a.precision - a.scale, b.precision - b.scale) + scale
        return T.DecimalType(precision, scale) if precision <= 38 else None
    return None


def _plain(kind: T.DataType) -> str:
    return kind.simpleString()  # leaves out which parts may be null


def widened_schema(table: T.StructType, batch: T.StructType, keys: Sequence[str]) -> T.StructType:
    """The table's columns in the types that hold both sides, then the batch's new ones."""
    fields = {f.name: f.dataType for f in table.fields}
    bad = []
    for f in batch.fields:
        old = fields.get(f.name)
        if old is None or _plain(old) == _plain(f.dataType):
            fields.setdefault(f.name, f.dataType)
            continue
        wide = wider_type(old, f.dataType)
        if wide is None or (f.name in keys and wide != old):
            bad.append(f"{f.name}: {_plain(old)} in the table, {_plain(f.dataType)} in the batch")
        else:
            fields[f.name] = wide
    if bad:
        raise ColumnTypeError("; ".join(bad))
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(buckets)).cast("int")


def upsert_buckets(
    store: TableStore, name: str, batch: DataFrame, keys: Sequence[str], buckets: int = 64, **merge_options
) -> DataFrame | None:
    """Merge a batch into a table's newest version and return the new one.

    ``merge_options`` go to :func:`mergeway.operators.merge.merge_upsert`.
    ``buckets`` counts for a new table, or one that so far was written whole;
    such a table is put into buckets once. Buckets of any size are fine:
    Spark spreads a large one over several tasks and files. An empty batch
    writes no version.
    """
    keys = list(keys)
    version = store.latest_version(name)
    layout = None if version is None else store.layout(name, version)
    if layout and layout.keys != keys:
        raise ValueError(f"table {name} is laid out by {layout.keys}, not {keys}")
    buckets = layout.buckets if layout else buckets
    stored = None if version is None else store.read(name, version)

    schema = widened_schema(stored.schema if stored is not None else T.StructType(), batch.schema, keys)
    batch = batch.select(*[F.col(f"`{c}`").cast(schema[c].dataType).alias(c) for c in batch.columns])
    # Computed once: the batch tells which buckets to read, and is then merged.
    work = TableStore(store.spark, new_work_dir(store.spark, f"{name}-batch"))
    batch = work.write("batch", batch)
    # At most one row for each bucket comes to the driver.
    touched = sorted(r[0] for r in batch.select(bucket_of(keys, buckets)).distinct().collect())
    if not touched:
        work.discard("batch")
        return stored

    if layout:
        folders = [layout.folders[str(b)] for b in touched if str(b) in layout.folders]
        current = store.read_folders(name, folders, schema)
    elif stored is not None:
        current = stored.select(
            *[(F.col(f"`{f.name}`") if f.name in stored.columns else F.lit(None)).cast(f.dataType).alias(f.name)
              for f in schema.fields]
        )
    else:
        current = None
    if current is not None:
        tasks = -(-(current.count() + batch.count()) // MERGED_ROWS)
        if tasks > int(store.spark.conf.get("spark.sql.shuffle.partitions")):
            merge_options = {"partitions": tasks} | merge_options
    merged = merge_upsert(current, batch, keys, **merge_options)

    number = store.next_version(name)
    folder = store.path(name, number)
    (
        merged.withColumn(BUCKET, bucket_of(keys, buckets)).hint("rebalance", BUCKET)
        .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .partitionBy(BUCKET).parquet(folder)
    )
    written = touched if layout or stored is None else range(buckets)
    fs, _ = store._fs_path(folder)
    folders = dict(layout.folders) if layout else {}
    for b in written:
        if fs.exists(store._fs_path(f"{folder}/{BUCKET}={b}")[1]):
            folders[str(b)] = f"{folder.rsplit('/', 1)[1]}/{BUCKET}={b}"
    result = store.publish(name, number, Layout(keys, buckets, merged.schema.jsonValue(), folders))
    work.discard("batch")
    return result
