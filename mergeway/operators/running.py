"""Running aggregates per key in time order, split across tasks.

A window partitioned by the key alone sends every row of a key to one task.
Here each key's rows are cut into slices of time. A slice gets the aggregate
of all slices before it from a window over one row for each slice, and a
window within the slice adds the rest, so a key with a large share of all
rows spreads over as many tasks as it has slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COMBINE = {
    "count": (F.count, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "min": (F.min, F.min, F.least),
    "max": (F.max, F.max, F.greatest),
}


def running_by_key(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    aggs: dict[str, tuple[str, str]],
    slice_length: int,
    ties: Sequence[Column] = (),
    latest_first: bool = False,
) -> DataFrame:
    """``df`` with one column per entry of ``aggs``: the aggregate over the key's rows up to and with this one.

    ``aggs`` maps an output name to (``count``, ``min`` or ``max``, input
    column); nulls don't count. ``time`` is a whole number and ``ties`` orders
    rows of equal time. ``slice_length`` is in units of ``time``. Null keys
    form one group.
    """
    for name, (fn, _) in aggs.items():
        if fn not in _COMBINE:
            raise ValueError(f"{name}: unsupported running aggregate {fn!r}")
    rows = df.withColumn("_slice", F.col(time) - F.pmod(F.col(time), F.lit(slice_length)))

    def first(c: str) -> Column:
        return F.col(c).desc() if latest_first else F.col(c).asc()

    totals = rows.groupBy(*keys, "_slice").agg(*[_COMBINE[fn][0](c).alias(name) for name, (fn, c) in aggs.items()])
    before = Window.partitionBy(*keys).orderBy(first("_slice")).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)], F.col("_slice").alias("_of"),
        *[_COMBINE[fn][1](name).over(before).alias(f"_before_{name}") for name, (fn, _) in aggs.items()],
    )
    within = Window.partitionBy(*keys, "_slice").orderBy(first(time), *ties).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({f"_within_{name}": _COMBINE[fn][0](c).over(within) for name, (fn, c) in aggs.items()})
    same = reduce(
        Column.__and__, [F.col(k).eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(keys)],
        F.col("_slice").eqNullSafe(F.col("_of")),
    )
    return rows.join(carried, same).select(
        *df.columns,
        *[_COMBINE[fn][2](F.col(f"_before_{name}"), F.col(f"_within_{name}")).alias(name) for name, (fn, _) in aggs.items()],
    )
