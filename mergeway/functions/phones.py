"""Phone-number normalisation for matching customers across sources.

Vietnamese mobile numbers are written with ``+84``, dots, spaces, or with
the leading zero lost by a spreadsheet. A number normalises to its digits;
``84`` followed by nine digits becomes ``0`` and those nine digits; nine
digits not starting with ``0`` get a leading ``0``. Only ten digits
starting with ``0`` count as a valid phone; anything else gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_phone(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_replace(col, r"[^0-9]", "")
    fixed = (
        F.when(digits.rlike(r"^84[0-9]{9}$"), F.concat(F.lit("0"), F.substring(digits, 3, 9)))
        .when(digits.rlike(r"^[1-9][0-9]{8}$"), F.concat(F.lit("0"), digits))
        .otherwise(digits)
    )
    return F.when(fixed.rlike(r"^0[0-9]{9}$"), fixed)
