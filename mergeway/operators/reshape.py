"""Projection and reshaping: select, flatten, unpack, normalise headers, conform types."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quoted(name: str) -> Column:
    """Column by exact name, even with newlines, ``/``, ``*`` or dots in it."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_available(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Keep those expected columns that exist, in expected order."""
    return df.select(*[quoted(c) for c in expected if c in df.columns])


def unpack_properties(df: DataFrame, bag: str, mapping: Mapping[str, str]) -> DataFrame:
    """Property-bag keys to columns (``key -> column``); a missing key gives null."""
    return df.withColumns({dst: F.try_element_at(F.col(bag), F.lit(src)) for src, dst in mapping.items()})


def prune_struct(c: str | Column, fields: Sequence[str]) -> Column:
    """Keep chosen fields of a nested struct; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNotNull(), F.struct(*[col[f].alias(f) for f in fields]))


def explode_flatten(
    df: DataFrame,
    array_col: str,
    parent_cols: Sequence[str],
    child_fields: Sequence[str] | None = None,
    position_col: str = "_pos",
) -> DataFrame:
    """One row per array element with its fields beside the parent's.

    Each child stays paired with its own parent. An empty or null array
    keeps the parent row with null child fields (and null position).
    """
    exploded = df.select(*parent_cols, F.posexplode_outer(array_col).alias(position_col, "_child"))
    if child_fields is None:
        elem = df.schema[array_col].dataType.elementType
        child_fields = [f.name for f in elem.fields]
    return exploded.select(
        *parent_cols, position_col, *[F.col("_child")[f].alias(f) for f in child_fields]
    )


# Header normalisation ------------------------------------------------------

def _accent_table() -> tuple[str, str]:
    """Precomposed Latin letters and the ASCII letter NFD leaves of them.

    Built by rule over the Latin-1 Supplement, Latin Extended-A/B and Latin
    Extended Additional blocks (which hold all Vietnamese letters), and the
    Kelvin and Ångström signs, which decompose to letters; đ and Đ have no decomposition and map to d.
    """
    src, dst = ["đ", "Đ"], ["d", "d"]
    for block in (range(0x00C0, 0x0250), range(0x1E00, 0x1F00), range(0x212A, 0x212C)):
        for cp in block:
            ch = chr(cp)
            base = unicodedata.normalize("NFD", ch).encode("ascii", "ignore").decode("ascii")
            if len(base) == 1 and base.isalpha() and ch not in src:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _accent_table()


def normalize_header_col(c: str | Column) -> Column:
    """Header text to a column identifier of ``a-z``, ``0-9`` and ``_``; null becomes empty.

    Composed (NFC) and decomposed (NFD) text both normalise: combining marks
    are dropped and precomposed Latin letters map to their base letter.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = F.translate(col, _ACCENTED, _BASE)
    text = F.regexp_replace(text, r"[^\x00-\x7F]", "")
    text = F.lower(text)
    text = F.regexp_replace(text, "/", "_")
    text = F.regexp_replace(text, r"[^\w\s]", "")
    return F.coalesce(F.regexp_replace(text, r"\s+", "_"), F.lit(""))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised identifier; collisions raise."""
    headers = [normalize_header_col(F.lit(c)).alias(f"h{i}") for i, c in enumerate(df.columns)]
    names = list(df.sparkSession.range(1).select(*headers).first())
    seen: dict[str, str] = {}
    for orig, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"headers {seen[new]!r} and {orig!r} both normalise to {new!r}")
        seen[new] = orig
    return df.toDF(*names)


def conform_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast to a declared schema; nested values headed for text become JSON."""
    exprs = []
    for f in schema.fields:
        if f.name not in df.columns:
            exprs.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        src_type = df.schema[f.name].dataType
        col = quoted(f.name)
        if isinstance(f.dataType, T.StringType) and isinstance(src_type, (T.StructType, T.ArrayType, T.MapType)):
            exprs.append(F.to_json(col).alias(f.name))
        else:
            exprs.append(col.cast(f.dataType).alias(f.name))
    return df.select(*exprs)
