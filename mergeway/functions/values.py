"""Value cleaning expressions used by the pipelines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c) -> Column:
    """Empty text becomes null; white space is kept."""
    return F.nullif(_c(c), F.lit(""))


def is_blank(c) -> Column:
    """True when text is null or only white space (any Unicode space, tabs too)."""
    return _c(c).isNull() | _c(c).rlike(r"(?U)^\s*$")


def fallback_if_falsy(primary, fallback) -> Column:
    """``primary`` unless it is null or zero, else ``fallback``."""
    p = _c(primary)
    return F.when(p.isNull() | (p == 0), _c(fallback)).otherwise(p)


def fill_default(c, default) -> Column:
    """Replace null with a constant (an order summary line gets key ``total``)."""
    return F.coalesce(_c(c), F.lit(default))


def resolve_url(first, second, base_url: str) -> Column:
    """First non-empty of two columns; ``http...`` passes, others get ``base_url``.

    No slash is added between the base and a relative path.
    """
    chosen = F.coalesce(empty_to_null(first), empty_to_null(second))
    return F.when(chosen.isNull(), F.lit(None).cast("string")).when(
        chosen.startswith("http"), chosen
    ).otherwise(F.concat(F.lit(base_url), chosen))


def build_link(template_prefix, key, suffix: str = "") -> Column:
    """Record URL from a prefix (literal text or a column) and the record id."""
    prefix = F.lit(template_prefix) if isinstance(template_prefix, str) else template_prefix
    return F.concat(prefix, _c(key), F.lit(suffix)) if suffix else F.concat(prefix, _c(key))


def to_long_or_null(c) -> Column:
    """Integer text to ``bigint``; empty text gives null, bad text gives null."""
    return F.trim(empty_to_null(c)).try_cast("long")


def pluck_array(c, field: str) -> Column:
    """One field of each struct in a list, skipping nulls; a null list gives []."""
    values = F.transform(_c(c), lambda e: e[field])
    return F.coalesce(F.filter(values, lambda v: v.isNotNull()), F.array().cast("array<string>"))


def first_association(c) -> Column:
    """Id of the first element of a results list, or null (empty or null list)."""
    return F.get(_c(c), 0)["id"]


def presence_flag(c) -> Column:
    """True when a list has at least one element; null gives false."""
    return F.coalesce(F.size(_c(c)) > 0, F.lit(False))


def non_empty(c) -> Column:
    """True when text is present and not empty."""
    return F.coalesce(F.length(_c(c)) > 0, F.lit(False))
