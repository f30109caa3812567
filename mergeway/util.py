"""Join helpers with size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeway.operators.merge import broadcast_limit, estimated_size_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast only when the optimizer's size estimate is under the limit."""
    size = estimated_size_bytes(df)
    return F.broadcast(df) if 0 < size <= broadcast_limit(df) else df


def join_reference(df: DataFrame, ref: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Left-join a reference table (accounts, exclusions) on ``keys``.

    The reference side is broadcast only after its size is checked; above
    the limit the join falls back to a shuffle join. The lookup table must be
    unique on ``keys`` (one row per account), so rows are never multiplied.
    """
    return df.join(broadcast_if_small(ref), list(keys), how)
