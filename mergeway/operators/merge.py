"""Keyed upserts of a batch into a curated table (SCD type 1).

The curated state after a batch is::

    kept rows      target rows whose key the batch does not hold
    updated rows   target rows whose key the batch holds, with the batch's
                   non-key columns (nulls included)
    inserted rows  batch rows whose key the target does not hold

Columns the batch does not supply stay as they are in the target. Keys
compare with ``=`` (a null key matches nothing and is inserted again) or,
with ``null_safe=True``, with ``<=>``.

Physical plan: when the batch's estimated size and then the measured size of
its computed rows are under the broadcast limit, the target is scanned map-side only, joined against the broadcast
batch (no shuffle of the target, whatever its size). Otherwise both sides
shuffle once on the key in a full outer join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mergeway.operators.dedup import OrderTerm, latest_per_key, repeated_keys
from mergeway.session import checkpoint_root


class DuplicateKeyError(ValueError):
    """A batch holds the same merge key more than once."""


def estimated_size_bytes(df: DataFrame) -> int:
    """Optimizer size estimate of a DataFrame (for file scans it starts from compressed sizes)."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_limit(df: DataFrame) -> int:
    """The session's broadcast threshold in bytes (0 when disabled)."""
    raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix) and raw[: -len(suffix)].strip().lstrip("-").isdigit():
            return max(int(raw[: -len(suffix)]) * units[suffix], 0)
    return max(int(raw), 0)


def measured_size_bytes(df: DataFrame) -> int:
    """Bytes that the rows take in memory, about; unlike the estimate it counts exploded and decompressed rows."""
    size = F.lit(16 * len(df.columns)).cast("long")
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            size += F.coalesce(F.octet_length(f"`{f.name}`"), F.lit(0))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
            size += F.coalesce(F.octet_length(F.to_json(F.struct(f"`{f.name}`"))), F.lit(0))
    return df.agg(F.sum(size)).first()[0] or 0


def _key_condition(t_keys: Sequence[Column], s_keys: Sequence[Column], null_safe: bool) -> Column:
    pairs = [(t.eqNullSafe(s) if null_safe else (t == s)) for t, s in zip(t_keys, s_keys)]
    return reduce(lambda a, b: a & b, pairs)


def check_unique_keys(batch: DataFrame, keys: Sequence[str], null_safe: bool = False) -> None:
    """Raise :class:`DuplicateKeyError` when a key repeats in the batch."""
    dup = repeated_keys(batch, keys, null_safe=null_safe).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"batch repeats merge key {dict(dup[0].asDict())}")


def merge_upsert(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    update_cols: Sequence[str] | None = None,
    insert_values: Mapping[str, Column] | None = None,
    only_if_newer: str | None = None,
    on_duplicate: str | None = "error",
    order: Sequence[OrderTerm] | None = None,
    strategy: str = "auto",
    partitions: int | None = None,
) -> DataFrame:
    """Upsert ``batch`` into ``target`` on ``keys`` and return the new state.

    ``update_cols`` lists the batch columns a matched row takes (default:
    every non-key batch column); other batch columns are insert-only.
    ``insert_values`` are column values set on insert only. With
    ``only_if_newer`` a matched row is replaced only when the batch's value
    of that column is strictly later, or the target's is null and the
    batch's is not. ``on_duplicate`` is ``"error"``, ``"first"`` or
    ``"last"`` (by ``order``), or None when the caller guarantees unique keys.
    ``target=None`` creates the table from the batch. ``partitions`` is the
    number of tasks that share a merge in which both sides are shuffled, if
    the session's own number is too small for it.
    """
    keys = list(keys)
    insert_values = dict(insert_values or {})
    if on_duplicate == "error":
        check_unique_keys(batch, keys, null_safe=null_safe)
    elif on_duplicate in ("first", "last"):
        if not order:
            raise ValueError("on_duplicate='first'/'last' needs an order")
        flipped = [(c, "asc" if d == "desc" else "desc") for c, d in order]
        batch = latest_per_key(batch, keys, order if on_duplicate == "last" else flipped)
    elif on_duplicate is not None:
        raise ValueError(f"unknown duplicate policy {on_duplicate!r}")

    if target is None:
        out = batch
        for c, v in insert_values.items():
            out = out.withColumn(c, v)
        return out

    src_cols = batch.columns
    tgt_cols = target.columns
    updates = [c for c in (update_cols if update_cols is not None else src_cols) if c not in keys]
    out_cols = list(tgt_cols) + [c for c in src_cols if c not in tgt_cols]
    out_cols += [c for c in insert_values if c not in out_cols]
    tgt_types = dict(target.dtypes)

    s = batch.select(*[F.col(c).alias(f"_s_{c}") for c in src_cols], F.lit(True).alias("_s_present"))
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in tgt_cols], F.lit(True).alias("_t_present"))

    def cast_like_target(c: str, col: Column) -> Column:
        return col.cast(tgt_types[c]) if c in tgt_types else col

    def assemble(t_present: Column, s_present: Column, sides: str = "ts") -> list[Column]:
        # ``sides`` tells which prefixed column sets exist in the input.
        replace = s_present & t_present
        if only_if_newer and sides == "ts":
            new_v, old_v = F.col(f"_s_{only_if_newer}"), F.col(f"_t_{only_if_newer}")
            replace = replace & ((new_v > old_v) | (old_v.isNull() & new_v.isNotNull()))
        inserted = s_present & ~t_present
        exprs = []
        for c in out_cols:
            tc = F.col(f"_t_{c}") if (c in tgt_cols and "t" in sides) else F.lit(None)
            if c in tgt_types:
                tc = tc.cast(tgt_types[c])
            sc = None
            if c in src_cols:
                sc = cast_like_target(c, F.col(f"_s_{c}") if "s" in sides else F.lit(None))
            if c in keys:
                e = F.when(t_present, tc).otherwise(sc)
            elif c in insert_values:
                e = F.when(inserted, cast_like_target(c, insert_values[c])).otherwise(tc)
            elif c in updates:
                e = F.when(inserted | replace, sc).otherwise(tc)
            elif sc is not None:
                e = F.when(inserted, sc).otherwise(tc)
            else:
                e = tc
            exprs.append(e.alias(c))
        return exprs

    t_keys = [F.col(f"_t_{k}") for k in keys]
    s_keys = [F.col(f"_s_{k}") for k in keys]
    small = strategy == "broadcast" or (
        strategy == "auto" and 0 < estimated_size_bytes(batch) <= broadcast_limit(batch)
    )
    if small:
        # The batch feeds three joins, so it is computed once, in the shared checkpoint
        # folder. Its real size decides: an estimate can't tell what an explode makes.
        checkpoint_root(batch.sparkSession)
        s = s.checkpoint(eager=True)
        small = strategy == "broadcast" or measured_size_bytes(s) <= broadcast_limit(batch)
    if not small:
        if partitions:
            t, s = t.repartition(partitions, *t_keys), s.repartition(partitions, *s_keys)
        joined = t.join(s, _key_condition(t_keys, s_keys, null_safe), "full_outer")
        t_present = F.coalesce(F.col("_t_present"), F.lit(False))
        s_present = F.coalesce(F.col("_s_present"), F.lit(False))
        return joined.select(*assemble(t_present, s_present))

    # Small batch: target rows stream past a broadcast copy of the batch.
    sb = F.broadcast(s)
    cond = _key_condition(t_keys, s_keys, null_safe)
    current = t.join(sb, cond, "left").select(
        *assemble(F.lit(True), F.coalesce(F.col("_s_present"), F.lit(False)))
    )
    # Keys of the batch found in the target; at most one per batch key.
    found = (
        t.select(*t_keys)
        .join(F.broadcast(s.select(*s_keys)), cond, "left_semi")
        .select(*[F.col(f"_t_{k}").alias(f"_f_{k}") for k in keys])
    )
    f_keys = [F.col(f"_f_{k}") for k in keys]
    new_rows = s.join(F.broadcast(found), _key_condition(f_keys, s_keys, null_safe), "left_anti").select(
        *assemble(F.lit(False), F.lit(True), sides="s")
    )
    return current.unionByName(new_rows)


def merge_selective(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    insert_values: Mapping[str, Column] | None = None,
    **kwargs,
) -> DataFrame:
    """Upsert with separate update and insert column lists."""
    return merge_upsert(target, batch, keys, update_cols=update_cols, insert_values=insert_values, **kwargs)


def label_actions(target: DataFrame, batch: DataFrame, keys: Sequence[str], action_col: str = "action") -> DataFrame:
    """Full outer view of a merge: each key labelled inserted, updated or kept.

    Batch columns take precedence; the label tells which side held the key.
    """
    keys = list(keys)
    cols = [c for c in batch.columns if c not in keys]
    s = batch.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_s"))
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in cols if c in target.columns], F.lit(True).alias("_t"))
    j = t.join(s, keys, "full_outer")
    action = (
        F.when(F.col("_s").isNull(), F.lit("kept"))
        .when(F.col("_t").isNull(), F.lit("inserted"))
        .otherwise(F.lit("updated"))
    )
    vals = [
        F.when(F.col("_s").isNotNull(), F.col(f"_s_{c}")).otherwise(
            F.col(f"_t_{c}") if c in target.columns else F.lit(None)
        ).alias(c)
        for c in cols
    ]
    return j.select(*keys, action.alias(action_col), *vals)
