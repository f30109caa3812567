"""Shop pipelines: invoices, invoice lines, inventory, and shop reports.

Invoices are fetched in list pages and fetched again on later syncs as
their status and amounts change; detail documents (the invoice lines) are
fetched per invoice; catalogue items carry their per-branch stock as a
nested list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeway.functions.times import strip_utc_offset
from mergeway.functions.values import empty_to_null, fallback_if_falsy
from mergeway.operators.dedup import latest_per_key
from mergeway.operators.links import pending_keys
from mergeway.operators.merge import DuplicateKeyError, label_actions, merge_upsert
from mergeway.operators.reshape import explode_flatten
from mergeway.plans.common import Job, parse_day, utc_instant
from mergeway.sinks.tables import TableStore

INVOICE_COLUMNS = [
    "InvoiceId", "InvoiceNumber", "InvoiceType", "InvoiceDate", "BranchId", "BranchName",
    "TotalAmount", "CostAmount", "TaxAmount", "TotalItemAmount", "VATAmount", "DiscountAmount",
    "CashAmount", "CardAmount", "VoucherAmount", "DebitAmount", "ActualAmount", "Cashier", "SaleStaff",
    "PaymentStatus", "IsCOD", "AdditionBillType", "SaleChannelName", "HasConnectedShippingPartner",
    "PartnerStatus",
]
LINE_FIELDS = [
    "SKU", "InvoiceDetailType", "Name", "Quantity", "UnitName", "UnitPrice", "Amount", "TotalAmount",
    "DiscountAmount", "SortOrder",
]
LINE_COLUMNS = ["InvoiceId", "CustomerId", *LINE_FIELDS]
INVENTORY_ITEM_COLUMNS = [
    "Id", "Code", "Name", "ItemType", "ItemCategoryId", "ItemCategoryName", "Barcode", "CostPrice",
    "Color", "Size", "Description", "IsItem", "Inactive", "UnitId", "UnitName", "AvgUnitPrice",
]
STOCK_FIELDS = ["ProductId", "ProductCode", "ProductName", "BranchId", "BranchName"]
STOCK_COLUMNS = [
    *INVENTORY_ITEM_COLUMNS, *STOCK_FIELDS, "SellingPrice", "OnHand", "Ordered", "PreOrdered", "ModifiedDate",
]


# Invoices ------------------------------------------------------------------

def clean_invoices(raw: DataFrame) -> DataFrame:
    """Typed invoice rows: local wall-clock ``InvoiceDate``; time and points dropped."""
    cols = [strip_utc_offset("InvoiceDate").alias("InvoiceDate") if c == "InvoiceDate" else F.col(c) for c in INVOICE_COLUMNS]
    return raw.select(*cols, "seq")


def latest_invoices(cleaned: DataFrame) -> DataFrame:
    """Per invoice the latest parsed date (null last), ties to the latest arrival."""
    return latest_per_key(cleaned, ["InvoiceId"], [("InvoiceDate", "desc"), ("seq", "desc")])


def load_invoices(store: TableStore, raw_batch: DataFrame, table: str = "shop_invoices") -> DataFrame:
    """One incremental run: dedup the batch, upsert on ``InvoiceId``, write a version.

    An empty batch skips the run and leaves the table as it was; before the
    first load that is an empty table.
    """
    batch = latest_invoices(clean_invoices(raw_batch)).drop("seq")
    if raw_batch.isEmpty():
        return store.read(table) or batch
    merged = merge_upsert(store.read(table), batch, ["InvoiceId"], on_duplicate=None)
    return store.write(table, merged)


def shop_invoices_sync(spark: SparkSession, landing_root: str, cutoff: str = "2024-07-01T00:00:00Z") -> DataFrame:
    """Two incremental invoice runs split at ``cutoff`` (by fetch time)."""
    job = Job.start(spark, landing_root, "shop_invoices_sync")
    raw = job.table("shop_invoices")
    edge = utc_instant(cutoff)
    load_invoices(job.store, raw.where(F.col("fetched_at") < edge))
    return load_invoices(job.store, raw.where(F.col("fetched_at") >= edge))


# Invoice lines --------------------------------------------------------------

def invoice_lines(details: DataFrame) -> DataFrame:
    """Lines of the latest detail document per invoice, one per (InvoiceId, SKU).

    The list is ``InvocieDetails`` (the source's spelling) when present,
    else ``InvoiceDetails``. A document with no lines gives one row with null
    line columns. Per (InvoiceId, SKU), null matching null, the highest
    ``SortOrder`` wins, ties to the later list position.
    """
    latest = latest_per_key(details.select("InvoiceId", "CustomerId", "seq", "InvocieDetails", "InvoiceDetails"),
                            ["InvoiceId"], [("seq", "desc")])
    docs = latest.withColumn(
        "_lines", F.when(F.col("InvocieDetails").isNotNull(), F.col("InvocieDetails")).otherwise(F.col("InvoiceDetails"))
    )
    flat = explode_flatten(docs, "_lines", ["InvoiceId", "CustomerId"], LINE_FIELDS)
    best = latest_per_key(flat, ["InvoiceId", "SKU"], [("SortOrder", "desc"), ("_pos", "desc")])
    return best.select(*LINE_COLUMNS)


def load_lines(store: TableStore, lines: DataFrame, table: str = "shop_invoice_lines") -> DataFrame:
    merged = merge_upsert(store.read(table), lines, ["InvoiceId", "SKU"], null_safe=True, on_duplicate=None)
    return store.write(table, merged)


def shop_invoice_lines_sync(spark: SparkSession, landing_root: str) -> DataFrame:
    """Curated invoice lines from the latest detail document of each invoice."""
    job = Job.start(spark, landing_root, "shop_invoice_lines_sync")
    return load_lines(job.store, invoice_lines(job.table("shop_invoice_details")))


def shop_daily_sync(
    spark: SparkSession, landing_root: str, as_of: str = "2024-06-02", lookback_days: int = 1
) -> DataFrame:
    """The shop entry point for one local day.

    Invoices dated in ``[as_of - lookback, as_of]`` are loaded, queued for
    their detail documents together with those still pending from earlier runs,
    and the lines of queued invoices are loaded.
    Queue entries without a document stay pending for the next run.
    """
    job = Job.start(spark, landing_root, "shop_daily_sync")
    return run_shop_day(job, as_of, lookback_days)


def run_shop_day(job: Job, as_of: str, lookback_days: int) -> DataFrame:
    """One daily run: invoices of the window, their queue entries and the lines of queued invoices."""
    day = parse_day(as_of)
    start = F.lit(str(day.fromordinal(day.toordinal() - lookback_days))).cast("timestamp_ntz")
    end = F.lit(str(day.fromordinal(day.toordinal() + 1))).cast("timestamp_ntz")
    cleaned = clean_invoices(job.table("shop_invoices"))
    window = cleaned.where((F.col("InvoiceDate") >= start) & (F.col("InvoiceDate") < end))
    empty_lines = job.spark.createDataFrame([], invoice_lines(job.table("shop_invoice_details")).schema)
    if window.isEmpty():
        return job.store.read("shop_invoice_lines") or empty_lines
    job.store.write(
        "shop_invoices", merge_upsert(job.store.read("shop_invoices"), latest_invoices(window).drop("seq"),
                                      ["InvoiceId"], on_duplicate=None)
    )
    details = job.table("shop_invoice_details")
    queue = window.select("InvoiceId")
    earlier = job.store.read("invoice_detail_queue")
    if earlier is not None:
        queue = queue.unionAll(earlier.where("NOT done").select("InvoiceId"))
    queue = queue.distinct()
    documents = details.join(queue, "InvoiceId", "left_semi")
    lines = load_lines(job.store, invoice_lines(documents))
    done = documents.select("InvoiceId").distinct().withColumn("done", F.lit(True))
    job.store.write(
        "invoice_detail_queue",
        queue.join(done, "InvoiceId", "left").select("InvoiceId", F.coalesce("done", F.lit(False)).alias("done")),
    )
    return lines


QUEUE_SCHEMA = "InvoiceId string, done boolean, state string"


def shop_invoice_queue_state(
    spark: SparkSession, landing_root: str, as_of: str = "2024-06-02", lookback_days: int = 1
) -> DataFrame:
    """The detail work queue after one daily run: each queued invoice, done or still pending.

    Pending entries are the invoices whose detail document has not landed;
    the next run's fetcher takes them first.
    """
    job = Job.start(spark, landing_root, "shop_invoice_queue_state")
    run_shop_day(job, as_of, lookback_days)
    queue = job.store.read("invoice_detail_queue")
    if queue is None:
        return spark.createDataFrame([], QUEUE_SCHEMA)
    state = F.when(F.col("done"), F.lit("done")).otherwise(F.lit("pending"))
    return queue.select("InvoiceId", "done", state.alias("state"))


def pending_detail_keys(spark: SparkSession, landing_root: str) -> DataFrame:
    """Invoices seen in list pages whose detail document is not stored yet."""
    job = Job.start(spark, landing_root, "pending_detail_keys")
    seen = job.table("shop_invoices").select("InvoiceId")
    done = job.table("shop_invoice_details").select("InvoiceId")
    return pending_keys(seen, done, ["InvoiceId"])


# Inventory ----------------------------------------------------------------

def inventory_stock(items: DataFrame) -> DataFrame:
    """One stock row per item and branch from each item's latest record."""
    latest = latest_per_key(items, ["Id"], [("seq", "desc")])
    flat = latest.select(
        *[F.col(c) for c in INVENTORY_ITEM_COLUMNS],
        F.col("SellingPrice").alias("_item_price"),
        F.col("ModifiedDate"),
        F.posexplode_outer("Inventories").alias("_pos", "_s"),
    )
    shaped = flat.select(
        *[empty_to_null(c).alias(c) if c in ("Color", "Size", "Description") else F.col(c) for c in INVENTORY_ITEM_COLUMNS],
        *[F.col("_s")[f].alias(f) for f in STOCK_FIELDS],
        fallback_if_falsy(F.col("_s")["SellingPrice"], F.col("_item_price")).alias("SellingPrice"),
        *[F.col("_s")[f].alias(f) for f in ("OnHand", "Ordered", "PreOrdered")],
        strip_utc_offset("ModifiedDate").alias("ModifiedDate"),
        "_pos",
    )
    return latest_per_key(shaped, ["Id", "BranchId"], [("_pos", "desc")]).select(*STOCK_COLUMNS)


def shop_inventory_sync(spark: SparkSession, landing_root: str) -> DataFrame:
    """Curated stock rows, keyed by (Id, BranchId) with null equal to null."""
    job = Job.start(spark, landing_root, "shop_inventory_sync")
    stock = inventory_stock(job.table("shop_inventory"))
    merged = merge_upsert(job.store.read("shop_stock"), stock, ["Id", "BranchId"], null_safe=True, on_duplicate=None)
    return job.store.write("shop_stock", merged)


def merge_only_if_newer(spark: SparkSession, landing_root: str, cutoff: str = "2024-07-01T00:00:00Z") -> DataFrame:
    """Item upserts that replace a row only with a strictly newer version.

    The newer fetches load first and the older ones second, so the second
    run is a replay of old data and must change nothing.
    """
    job = Job.start(spark, landing_root, "merge_only_if_newer")
    raw = job.table("shop_inventory").select(
        "Id", strip_utc_offset("ModifiedDate").alias("ModifiedDate"), "SellingPrice", "seq", "fetched_at"
    )
    edge = utc_instant(cutoff)
    for batch in (raw.where(F.col("fetched_at") >= edge), raw.where(F.col("fetched_at") < edge)):
        if batch.isEmpty():
            continue
        latest = latest_per_key(batch.drop("fetched_at"), ["Id"], [("ModifiedDate", "desc"), ("seq", "desc")])
        merged = merge_upsert(job.store.read("items"), latest, ["Id"], only_if_newer="ModifiedDate", on_duplicate=None)
        job.store.write("items", merged)
    return job.store.read("items")


# Reports --------------------------------------------------------------------

def current_invoices(raw: DataFrame) -> DataFrame:
    """Per invoice the latest-arrived row, typed."""
    return latest_per_key(clean_invoices(raw), ["InvoiceId"], [("seq", "desc")])


def curated_state_after_batch(spark: SparkSession, landing_root: str, cutoff: str = "2024-07-01T00:00:00Z") -> DataFrame:
    """Each invoice labelled inserted, updated or kept by today's batch."""
    job = Job.start(spark, landing_root, "curated_state_after_batch")
    raw = job.table("shop_invoices").select("InvoiceId", "PaymentStatus", "ActualAmount", "seq", "fetched_at")
    edge = utc_instant(cutoff)
    target = latest_per_key(raw.where(F.col("fetched_at") < edge), ["InvoiceId"], [("seq", "desc")])
    batch = latest_per_key(raw.where(F.col("fetched_at") >= edge), ["InvoiceId"], [("seq", "desc")])
    cols = ["InvoiceId", "PaymentStatus", "ActualAmount"]
    return label_actions(target.select(*cols), batch.select(*cols), ["InvoiceId"])


def invoice_line_reconcile(spark: SparkSession, landing_root: str) -> DataFrame:
    """Invoices whose item total disagrees with the sum of their line amounts."""
    job = Job.start(spark, landing_root, "invoice_line_reconcile")
    invoices = current_invoices(job.table("shop_invoices")).select("InvoiceId", "TotalItemAmount")
    lines = invoice_lines(job.table("shop_invoice_details"))
    sums = lines.groupBy("InvoiceId").agg(
        F.sum("Amount").alias("lines_amount"), F.count("SKU").alias("line_count")
    )
    j = invoices.join(sums, "InvoiceId", "inner")
    bad = F.col("lines_amount").isNull() | F.col("TotalItemAmount").isNull() | (F.col("lines_amount") != F.col("TotalItemAmount"))
    return j.where(bad).select(
        "InvoiceId",
        F.col("TotalItemAmount").alias("invoice_amount"),
        F.col("lines_amount").cast("decimal(20,4)").alias("lines_amount"),
        "line_count",
    )


def branch_daily_revenue(spark: SparkSession, landing_root: str) -> DataFrame:
    """Invoice count and summed amounts per branch and local sale day."""
    job = Job.start(spark, landing_root, "branch_daily_revenue")
    inv = current_invoices(job.table("shop_invoices")).where(F.col("InvoiceDate").isNotNull())

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)").alias(c.replace("Amount", "_amount").lower())

    return inv.groupBy("BranchId", F.to_date("InvoiceDate").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("invoices"), total("TotalAmount"), total("DiscountAmount"), total("ActualAmount")
    )


def branch_stock_vs_sales(spark: SparkSession, landing_root: str) -> DataFrame:
    """Stock on hand against quantity sold, per branch and product code."""
    job = Job.start(spark, landing_root, "branch_stock_vs_sales")
    stock = (
        inventory_stock(job.table("shop_inventory"))
        .where(F.col("BranchId").isNotNull() & F.col("Code").isNotNull())
        .groupBy("BranchId", "Code")
        .agg(F.sum("OnHand").alias("on_hand"))
    )
    branches = current_invoices(job.table("shop_invoices")).select("InvoiceId", "BranchId")
    sales = (
        invoice_lines(job.table("shop_invoice_details"))
        .where(F.col("SKU").isNotNull())
        .join(branches, "InvoiceId", "inner")
        .groupBy("BranchId", F.col("SKU").alias("Code"))
        .agg(F.sum("Quantity").alias("sold_qty"))
    )
    s, q = stock.alias("s"), sales.alias("q")
    cond = F.col("s.BranchId").eqNullSafe(F.col("q.BranchId")) & (F.col("s.Code") == F.col("q.Code"))
    j = s.join(q, cond, "full_outer")
    return j.select(
        F.coalesce("s.BranchId", "q.BranchId").alias("BranchId"),
        F.coalesce("s.Code", "q.Code").alias("Code"),
        F.coalesce("on_hand", F.lit(0)).cast("decimal(38,4)").alias("on_hand"),
        F.coalesce("sold_qty", F.lit(0)).cast("decimal(38,4)").alias("sold_qty"),
    )


__all__ = [
    "DuplicateKeyError",
    "branch_daily_revenue",
    "branch_stock_vs_sales",
    "curated_state_after_batch",
    "invoice_line_reconcile",
    "merge_only_if_newer",
    "pending_detail_keys",
    "shop_daily_sync",
    "shop_inventory_sync",
    "shop_invoice_lines_sync",
    "shop_invoices_sync",
]


# Reference SQL (DuckDB, landing tables as views) ---------------------------------

_TYPED_INVOICES = r"""
typed AS (
  SELECT *, try_cast(left(regexp_replace(trim(InvoiceDate), '(Z|[+-]\d\d:\d\d)$', ''), 26) AS TIMESTAMP) AS d
  FROM shop_invoices
)"""

_INVOICE_SELECT = """InvoiceId, InvoiceNumber, InvoiceType, d AS InvoiceDate, BranchId, BranchName, TotalAmount,
  CostAmount, TaxAmount, TotalItemAmount, VATAmount, DiscountAmount, CashAmount, CardAmount, VoucherAmount,
  DebitAmount, ActualAmount, Cashier, SaleStaff, PaymentStatus, IsCOD, AdditionBillType, SaleChannelName,
  HasConnectedShippingPartner, PartnerStatus"""

INVOICES_AFTER_TWO_RUNS_SQL = f"""
WITH {_TYPED_INVOICES},
run1 AS (SELECT * FROM typed WHERE fetched_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
         QUALIFY row_number() OVER (PARTITION BY InvoiceId ORDER BY d DESC NULLS LAST, seq DESC) = 1),
run2 AS (SELECT * FROM typed WHERE fetched_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
         QUALIFY row_number() OVER (PARTITION BY InvoiceId ORDER BY d DESC NULLS LAST, seq DESC) = 1),
final AS (SELECT * FROM run2 UNION ALL SELECT * FROM run1 WHERE InvoiceId NOT IN (SELECT InvoiceId FROM run2))
SELECT {_INVOICE_SELECT} FROM final
"""

_LINES = """
doc AS (SELECT * FROM shop_invoice_details QUALIFY row_number() OVER (PARTITION BY InvoiceId ORDER BY seq DESC) = 1),
lst AS (SELECT InvoiceId, CustomerId,
               CASE WHEN InvocieDetails IS NOT NULL THEN InvocieDetails ELSE InvoiceDetails END AS l FROM doc),
flat AS (SELECT lst.InvoiceId, lst.CustomerId, x.pos, x.e
         FROM lst LEFT JOIN LATERAL (SELECT generate_subscripts(lst.l, 1) AS pos, unnest(lst.l) AS e) x ON true),
lines AS (
  SELECT InvoiceId, CustomerId, e.SKU AS SKU, e.InvoiceDetailType AS InvoiceDetailType, e.Name AS Name,
         e.Quantity AS Quantity, e.UnitName AS UnitName, e.UnitPrice AS UnitPrice, e.Amount AS Amount,
         e.TotalAmount AS TotalAmount, e.DiscountAmount AS DiscountAmount, e.SortOrder AS SortOrder
  FROM flat
  QUALIFY row_number() OVER (PARTITION BY InvoiceId, e.SKU ORDER BY e.SortOrder DESC NULLS LAST, pos DESC NULLS LAST) = 1
)"""

LINES_OF_LATEST_DOCUMENT_SQL = f"WITH {_LINES} SELECT * FROM lines"

DAILY_LINES_OF_WINDOW_SQL = f"""
WITH {_TYPED_INVOICES},
queue AS (SELECT DISTINCT InvoiceId FROM typed
          WHERE d >= TIMESTAMP '2024-06-01 00:00:00' AND d < TIMESTAMP '2024-06-03 00:00:00'),
{_LINES.replace("FROM shop_invoice_details", "FROM shop_invoice_details WHERE InvoiceId IN (SELECT InvoiceId FROM queue)")}
SELECT * FROM lines
"""

PENDING_DETAIL_KEYS_SQL = """
SELECT DISTINCT InvoiceId FROM shop_invoices
WHERE InvoiceId NOT IN (SELECT InvoiceId FROM shop_invoice_details)
"""

STOCK_ROWS_SQL = r"""
WITH item AS (SELECT * FROM shop_inventory QUALIFY row_number() OVER (PARTITION BY Id ORDER BY seq DESC) = 1),
flat AS (SELECT item.*, x.pos, x.s
         FROM item LEFT JOIN LATERAL (SELECT generate_subscripts(item.Inventories, 1) AS pos,
                                             unnest(item.Inventories) AS s) x ON true)
SELECT Id, Code, Name, ItemType, ItemCategoryId, ItemCategoryName, Barcode, CostPrice,
       nullif(Color, '') AS Color, nullif(Size, '') AS Size, nullif(Description, '') AS Description,
       IsItem, Inactive, UnitId, UnitName, AvgUnitPrice,
       s.ProductId AS ProductId, s.ProductCode AS ProductCode, s.ProductName AS ProductName,
       s.BranchId AS BranchId, s.BranchName AS BranchName,
       CASE WHEN s.SellingPrice IS NULL OR s.SellingPrice = 0 THEN SellingPrice ELSE s.SellingPrice END AS SellingPrice,
       s.OnHand AS OnHand, s.Ordered AS Ordered, s.PreOrdered AS PreOrdered,
       try_cast(left(regexp_replace(trim(ModifiedDate), '(Z|[+-]\d\d:\d\d)$', ''), 26) AS TIMESTAMP) AS ModifiedDate
FROM flat
QUALIFY row_number() OVER (PARTITION BY Id, s.BranchId ORDER BY pos DESC NULLS LAST) = 1
"""

CURRENT_INVOICE_STATE_SQL = """
WITH t AS (SELECT * FROM shop_invoices WHERE fetched_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY InvoiceId ORDER BY seq DESC) = 1),
b AS (SELECT * FROM shop_invoices WHERE fetched_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY InvoiceId ORDER BY seq DESC) = 1)
SELECT coalesce(b.InvoiceId, t.InvoiceId) AS InvoiceId,
       CASE WHEN t.InvoiceId IS NULL THEN 'inserted' WHEN b.InvoiceId IS NULL THEN 'kept' ELSE 'updated' END AS action,
       CASE WHEN b.InvoiceId IS NOT NULL THEN b.PaymentStatus ELSE t.PaymentStatus END AS PaymentStatus,
       CASE WHEN b.InvoiceId IS NOT NULL THEN b.ActualAmount ELSE t.ActualAmount END AS ActualAmount
FROM t FULL OUTER JOIN b ON t.InvoiceId = b.InvoiceId
"""

ITEMS_AFTER_REPLAY_SQL = r"""
WITH v AS (SELECT Id, try_cast(left(regexp_replace(trim(ModifiedDate), '(Z|[+-]\d\d:\d\d)$', ''), 26) AS TIMESTAMP) AS ModifiedDate,
                  SellingPrice, seq, fetched_at FROM shop_inventory),
r1 AS (SELECT * FROM v WHERE fetched_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
       QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ModifiedDate DESC NULLS LAST, seq DESC) = 1),
r2 AS (SELECT * FROM v WHERE fetched_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
       QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ModifiedDate DESC NULLS LAST, seq DESC) = 1)
SELECT coalesce(r1.Id, r2.Id) AS Id,
       CASE WHEN r1.Id IS NULL OR r2.ModifiedDate > r1.ModifiedDate
                 OR (r1.ModifiedDate IS NULL AND r2.ModifiedDate IS NOT NULL) THEN r2.ModifiedDate ELSE r1.ModifiedDate END AS ModifiedDate,
       CASE WHEN r1.Id IS NULL OR r2.ModifiedDate > r1.ModifiedDate
                 OR (r1.ModifiedDate IS NULL AND r2.ModifiedDate IS NOT NULL) THEN r2.SellingPrice ELSE r1.SellingPrice END AS SellingPrice,
       CASE WHEN r1.Id IS NULL OR r2.ModifiedDate > r1.ModifiedDate
                 OR (r1.ModifiedDate IS NULL AND r2.ModifiedDate IS NOT NULL) THEN r2.seq ELSE r1.seq END AS seq
FROM r1 FULL OUTER JOIN r2 ON r1.Id = r2.Id
"""

INVOICE_LINE_MISMATCH_SQL = f"""
WITH {_LINES},
inv AS (SELECT * FROM shop_invoices QUALIFY row_number() OVER (PARTITION BY InvoiceId ORDER BY seq DESC) = 1),
sums AS (SELECT InvoiceId, sum(Amount) AS lines_amount, count(SKU) AS line_count FROM lines GROUP BY InvoiceId)
SELECT inv.InvoiceId, inv.TotalItemAmount AS invoice_amount, CAST(sums.lines_amount AS DECIMAL(20,4)) AS lines_amount,
       sums.line_count
FROM inv JOIN sums ON inv.InvoiceId = sums.InvoiceId
WHERE sums.lines_amount IS NULL OR inv.TotalItemAmount IS NULL OR sums.lines_amount <> inv.TotalItemAmount
"""

BRANCH_DAY_TOTALS_SQL = f"""
WITH {_TYPED_INVOICES},
cur AS (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY InvoiceId ORDER BY seq DESC) = 1)
SELECT BranchId, CAST(d AS DATE) AS sale_date, count(*) AS invoices,
       CAST(coalesce(sum(TotalAmount), 0) AS DECIMAL(38,4)) AS total_amount,
       CAST(coalesce(sum(DiscountAmount), 0) AS DECIMAL(38,4)) AS discount_amount,
       CAST(coalesce(sum(ActualAmount), 0) AS DECIMAL(38,4)) AS actual_amount
FROM cur WHERE d IS NOT NULL GROUP BY 1, 2
"""

STOCK_AGAINST_SALES_SQL = f"""
WITH stock AS (SELECT BranchId, Code, sum(OnHand) AS on_hand FROM ({STOCK_ROWS_SQL}) s
               WHERE BranchId IS NOT NULL AND Code IS NOT NULL GROUP BY 1, 2),
{_LINES},
inv AS (SELECT * FROM shop_invoices QUALIFY row_number() OVER (PARTITION BY InvoiceId ORDER BY seq DESC) = 1),
sales AS (SELECT inv.BranchId, lines.SKU AS Code, sum(lines.Quantity) AS sold_qty
          FROM lines JOIN inv ON lines.InvoiceId = inv.InvoiceId WHERE lines.SKU IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(stock.BranchId, sales.BranchId) AS BranchId, coalesce(stock.Code, sales.Code) AS Code,
       CAST(coalesce(on_hand, 0) AS DECIMAL(38,4)) AS on_hand, CAST(coalesce(sold_qty, 0) AS DECIMAL(38,4)) AS sold_qty
FROM stock FULL OUTER JOIN sales ON stock.BranchId IS NOT DISTINCT FROM sales.BranchId AND stock.Code = sales.Code
"""

DETAIL_QUEUE_STATE_SQL = f"""
WITH {_TYPED_INVOICES},
queue AS (SELECT DISTINCT InvoiceId FROM typed
          WHERE d >= TIMESTAMP '2024-06-01 00:00:00' AND d < TIMESTAMP '2024-06-03 00:00:00'),
docs AS (SELECT DISTINCT InvoiceId FROM shop_invoice_details)
SELECT q.InvoiceId, docs.InvoiceId IS NOT NULL AS done,
       CASE WHEN docs.InvoiceId IS NOT NULL THEN 'done' ELSE 'pending' END AS state
FROM queue q LEFT JOIN docs ON q.InvoiceId = docs.InvoiceId
"""
