"""Shared plumbing for pipeline jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeway.session import new_work_dir, use_utc
from mergeway.sinks.tables import TableStore
from mergeway.sources.files import read_landing


@dataclass
class Job:
    """One run of a pipeline: session, landing root and curated-table store."""

    spark: SparkSession
    landing_root: str
    store: TableStore

    @classmethod
    def start(cls, spark: SparkSession, landing_root: str, name: str, store: TableStore | None = None) -> "Job":
        use_utc(spark)
        return cls(spark, landing_root, store or TableStore(spark, new_work_dir(spark, name)))

    def table(self, name: str) -> DataFrame:
        return read_landing(self.spark, self.landing_root, name)


def utc_instant(text: str) -> Column:
    """An ISO instant literal such as ``2024-07-01T00:00:00Z``."""
    return F.lit(text).cast("timestamp")


def ntz(value: str | dt.datetime) -> Column:
    """A local wall-clock literal (``timestamp_ntz``)."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def parse_day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
