"""Spreadsheet syncs: the lead sheet and the satisfaction survey.

Each sheet file is one batch, applied in path order; the header row sits
below title rows and the columns A to M map by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeway.functions.times import parse_day_first, serial_to_timestamp
from mergeway.functions.values import is_blank
from mergeway.operators.dedup import latest_per_key
from mergeway.operators.filters import drop_blank_rows
from mergeway.operators.merge import merge_upsert
from mergeway.plans.common import Job, ntz
from mergeway.sources.grids import select_files, sheet_range

RUN_CLOCK = "2025-01-01 01:00:00"

LEAD_COLUMNS = [
    "stt", "ngay_input", "cskh", "ho_va_ten_kh", "sdt", "nam_sinh", "nguon_lead", "nhom_dich_vu_quan_tam",
    "ten_dich_vu_quan_tam", "lead_type", "khach_hang_status", "tinh_trang_tu_van", "note",
]
SURVEY_COLUMNS = [
    "stt", "dau_thoi_gian", "ten_khach_hang", "sdt", "co_so_vat_chat", "chat_luong_tu_van", "chat_luong_dich_vu",
    "san_sang_gioi_thieu", "hieu_biet_qua", "y_kien", "nhan_su", "pic", "note",
]


def grid_to_columns(grid: DataFrame, header_row: int, columns: list[str]) -> DataFrame:
    """Rows below the header, columns A.. mapped by position, blank rows dropped."""
    rows = drop_blank_rows(sheet_range(grid, header_row, len(columns)))
    return rows.select("file", "row_no", *[F.col("cells")[i].alias(c) for i, c in enumerate(columns)])


def lead_rows(grid: DataFrame) -> DataFrame:
    sheet = select_files(grid, "sheets/leads_", tab="2024")
    rows = grid_to_columns(sheet, 3, LEAD_COLUMNS).where(~is_blank("sdt"))
    return rows.withColumn("ngay_input", parse_day_first("ngay_input", with_time=False))


def curated_leads(grid: DataFrame, clock: str = RUN_CLOCK) -> DataFrame:
    """The lead table after every file (path order), keyed by ``sdt``."""
    final = latest_per_key(lead_rows(grid), ["sdt"], [("file", "desc"), ("row_no", "desc")])
    return final.withColumn("ingested_at", ntz(clock)).select(*LEAD_COLUMNS, "ingested_at")


def sheet_leads_sync(spark: SparkSession, landing_root: str) -> DataFrame:
    """Curated leads keyed by phone number."""
    job = Job.start(spark, landing_root, "sheet_leads_sync")
    batch = curated_leads(job.table("sheet_rows"))
    return job.store.write("leads", merge_upsert(job.store.read("leads"), batch, ["sdt"], on_duplicate=None))


def sheet_survey_sync(spark: SparkSession, landing_root: str, clock: str = RUN_CLOCK) -> DataFrame:
    """Curated survey answers keyed by phone and answer time (null equals null)."""
    job = Job.start(spark, landing_root, "sheet_survey_sync")
    sheet = select_files(job.table("sheet_rows"), "sheets/survey_", tab="Tổng hợp")
    rows = grid_to_columns(sheet, 2, SURVEY_COLUMNS).where(~is_blank("sdt"))
    rows = rows.withColumn("dau_thoi_gian", serial_to_timestamp("dau_thoi_gian"))
    final = latest_per_key(rows, ["sdt", "dau_thoi_gian"], [("file", "desc"), ("row_no", "desc")])
    batch = final.withColumn("ingested_at", ntz(clock)).select(*SURVEY_COLUMNS, "ingested_at")
    merged = merge_upsert(job.store.read("survey"), batch, ["sdt", "dau_thoi_gian"], null_safe=True, on_duplicate=None)
    return job.store.write("survey", merged)


# Reference SQL (DuckDB, landing tables as views) ---------------------------------

# Blank text: null or only white space, Unicode spaces included.
BLANK_SQL = "({x} IS NULL OR regexp_full_match({x}, '[\\s\\x0B\\x{{0085}}\\p{{Z}}]*'))"


def _grid_sql(prefix: str, tab: str, header_row: int, columns: list[str]) -> str:
    """Data rows of a sheet range, columns mapped by position, blank rows and blank phones dropped."""
    width = len(columns)
    picked = ", ".join(f"c[{i + 1}] AS {name}" for i, name in enumerate(columns))
    return f"""
g AS (SELECT file, row_no, list_resize(coalesce(cells, CAST([] AS VARCHAR[])), {width}, '') AS c
      FROM sheet_rows WHERE starts_with(file, '{prefix}') AND tab = '{tab}' AND row_no > {header_row}),
r AS (SELECT file, row_no, {picked} FROM g
      WHERE len(list_filter(c, lambda x: NOT {BLANK_SQL.format(x="x")})) > 0),
k AS (SELECT * FROM r WHERE NOT {BLANK_SQL.format(x="sdt")})"""


LEADS_TABLE_SQL = f"""
WITH {_grid_sql("sheets/leads_", "2024", 3, LEAD_COLUMNS)}
SELECT {", ".join("try_strptime(trim(ngay_input), '%d/%m/%Y') AS ngay_input" if c == "ngay_input" else c
                  for c in LEAD_COLUMNS)},
       TIMESTAMP '{RUN_CLOCK}' AS ingested_at
FROM k QUALIFY row_number() OVER (PARTITION BY sdt ORDER BY file DESC, row_no DESC) = 1
"""

_SERIAL_SQL = (
    "TIMESTAMP '1899-12-30 00:00:00' + "
    "to_seconds(CAST(round_even(TRY_CAST(trim(dau_thoi_gian) AS DOUBLE) * 86400, 0) AS BIGINT))"
)

SURVEY_TABLE_SQL = f"""
WITH {_grid_sql("sheets/survey_", "Tổng hợp", 2, SURVEY_COLUMNS)},
t AS (SELECT * REPLACE ({_SERIAL_SQL} AS dau_thoi_gian) FROM k)
SELECT {", ".join(SURVEY_COLUMNS)}, TIMESTAMP '{RUN_CLOCK}' AS ingested_at
FROM t QUALIFY row_number() OVER (PARTITION BY sdt, dau_thoi_gian ORDER BY file DESC, row_no DESC) = 1
"""
