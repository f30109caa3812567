"""Field-level document patching in arrival order.

A document store ``$set`` applies each arriving record's present top-level
fields, even when their value is JSON null, and leaves absent fields as
they were. Over a whole history the result for a key is, field by field,
the value from the last record (in arrival order) that carried the field.

That is an aggregate: per key and field, ``max_by(value, arrival)`` over
the records that carry the field. It combines map-side, so a key patched
millions of times costs no more shuffle than one patched once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _fields_map(rec: Column) -> Column:
    return F.try_variant_get(rec, "$", "map<string,variant>")


def patch_documents(
    records: DataFrame,
    key_field: str,
    fields: Mapping[str, str],
    order: Sequence[str],
    rec_col: str = "rec",
) -> DataFrame:
    """Current state per ``key_field`` with typed ``fields`` (name -> SQL type).

    ``order`` names the arrival-order columns (earliest first). A field
    present with JSON null overwrites with null; an absent field keeps its
    earlier value; a field never seen is null. Records whose key is null
    are dropped.
    """
    m = _fields_map(F.col(rec_col))
    arrival = F.struct(*[F.col(c) for c in order])
    keyed = records.select(
        F.try_variant_get(F.col(rec_col), f"$.{key_field}", "string").alias("_key"),
        m.alias("_m"),
        arrival.alias("_arrival"),
    ).where(F.col("_key").isNotNull())
    aggs = []
    for name, type_ in fields.items():
        if name == key_field:
            continue
        present = F.map_contains_key(F.col("_m"), F.lit(name))
        value = F.try_variant_get(F.col("_m")[name], "$", type_)
        aggs.append(F.max_by(value, F.when(present, F.col("_arrival"))).alias(name))
    out = keyed.groupBy("_key").agg(*aggs).withColumnRenamed("_key", key_field)
    return out.select(*[c for c in fields if c in out.columns])


def field_states(records: DataFrame, key_field: str, order: Sequence[str], rec_col: str = "rec") -> DataFrame:
    """``(key, field, value)`` for every field a key ever carried.

    ``value`` is the JSON text of the last present value, null when that
    value is JSON null: absent fields have no row, null fields have a row.
    """
    arrival = F.struct(*[F.col(c) for c in order])
    keyed = records.select(
        F.try_variant_get(F.col(rec_col), f"$.{key_field}", "string").alias(key_field),
        F.explode(_fields_map(F.col(rec_col))).alias("field", "_v"),
        arrival.alias("_arrival"),
    ).where(F.col(key_field).isNotNull())
    text = F.when(~F.is_variant_null(F.col("_v")), F.to_json(F.col("_v")))
    return keyed.groupBy(key_field, "field").agg(F.max_by(text, F.col("_arrival")).alias("value"))
