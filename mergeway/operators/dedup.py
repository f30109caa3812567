"""One row per key.

``latest_per_key`` keeps, per key, the row that ranks highest under an
ordering. It is written as an aggregate (``max_by`` over a rank struct)
rather than a ``row_number`` window: the aggregate combines map-side, so a
hot key holding a third of the rows is reduced inside every map task before
the shuffle instead of landing whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An order term is (column, "desc") or (column, "asc"); nulls always rank last.
OrderTerm = tuple


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _negatable(dtype: T.DataType) -> bool:
    return isinstance(
        dtype,
        (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType,
         T.TimestampType, T.TimestampNTZType, T.DateType, T.BooleanType),
    )


def _as_number(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, T.TimestampNTZType):
        return F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(c)
    if isinstance(dtype, T.BooleanType):
        return c.cast("int")
    return c


def _dtype_of(df: DataFrame, c) -> T.DataType:
    return df.select(_c(c)).schema.fields[0].dataType


def rank_struct(df: DataFrame, order: Sequence[OrderTerm]) -> Column | None:
    """A struct whose maximum is the first row under ``order`` (nulls last).

    Returns None when an ascending term cannot be negated (text), in which
    case callers use a window instead.
    """
    parts = []
    for i, (c, direction) in enumerate(order):
        col = _c(c)
        parts.append(col.isNotNull().alias(f"n{i}"))
        if direction == "desc":
            parts.append(col.alias(f"v{i}"))
        else:
            dtype = _dtype_of(df, c)
            if not _negatable(dtype):
                return None
            parts.append((-_as_number(col, dtype)).alias(f"v{i}"))
    return F.struct(*parts)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[OrderTerm],
    null_keys: str = "group",
) -> DataFrame:
    """Keep the first row per key under ``order``; null keys form one group.

    ``null_keys="keep_all"`` instead passes every row with a null key part
    through untouched (such rows match nothing in a merge).
    """
    keys = list(keys)
    cols = df.columns
    if null_keys == "keep_all":
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        passthrough = df.where(any_null)
        keyed = df.where(~any_null)
        return latest_per_key(keyed, keys, order).unionByName(passthrough.select(*cols))
    rank = rank_struct(df, order)
    if rank is None:
        w = Window.partitionBy(*keys).orderBy(
            *[(_c(c).desc_nulls_last() if d == "desc" else _c(c).asc_nulls_last()) for c, d in order]
        )
        return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("_best")
    return df.groupBy(*keys).agg(best).select("_best.*")


def repeated_keys(df: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Keys that occur more than once (null keys ignored unless ``null_safe``)."""
    src = df
    if not null_safe:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    return src.groupBy(*keys).count().where(F.col("count") > 1)
