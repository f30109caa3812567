"""CSV files that give back exactly what was written.

Values are quoted where needed and quotes are doubled, as spreadsheets and warehouse
loaders expect, so commas, backslashes, padding and line breaks stay as they
are. A null is an empty field without quotes, an empty text is ``""``. The
one text that can't be told from null is the single noncharacter U+FFFF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FORM = {
    "header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


#: Stands for an unquoted empty field while reading only; Unicode keeps this code point out of texts.
_NULL = "\uffff"


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write plain columns (no lists, maps or structs) as CSV files with a header.

    A file whose values hold line breaks is read by one task, hence the limit
    on its rows. At least two columns are needed: of one column, a null row
    would be an empty line, which readers skip.
    """
    if len(df.columns) < 2:
        raise ValueError("a CSV table needs at least two columns")
    nested = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    if nested:
        raise TypeError(f"columns {nested} need a text form first")
    df.write.options(**_FORM, nullValue="", emptyValue='""', maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files of :func:`write_csv`; a row that doesn't fit the schema stops the load."""
    return spark.read.schema(schema).options(
        **_FORM, multiLine=True, nullValue=_NULL, emptyValue="", mode="FAILFAST", maxCharsPerColumn=-1
    ).csv(path)
