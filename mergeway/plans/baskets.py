"""Which shop items are sold together, for bundles and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mergeway.plans.common import Job
from mergeway.plans.shop import LINES_OF_LATEST_DOCUMENT_SQL, invoice_lines

BLOCK_SIZE = 128


def pairs_in_groups(rows: DataFrame, group: str, item: str, block_size: int = BLOCK_SIZE) -> DataFrame:
    """How many groups hold both of two items: ``item_a < item_b`` and ``groups``.

    ``rows`` holds each item of a group once, without null items. A group is
    cut into blocks of about ``block_size`` items. Each two blocks meet in a
    row of their own, which Spark places by group and both block numbers, so
    the pairs of a very large group are made and counted in many tasks. Groups
    of one block need no meeting.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy(group))
    blocks = (
        rows.select(F.col(group).alias("_group"), F.col(item).alias("_item"), F.ceil(size / block_size).alias("_blocks"))
        .withColumn("_block", F.pmod(F.xxhash64("_item"), F.col("_blocks")))
        .groupBy("_group", "_blocks", "_block").agg(F.collect_list("_item").alias("_items"))
    )
    single = blocks.where("_blocks = 1").select(F.lit(True).alias("_same"), F.col("_items").alias("_a"), F.col("_items").alias("_b"))
    large = blocks.where("_blocks > 1")
    lower = large.select("_group", F.col("_block").alias("_i"), F.explode(F.sequence("_block", F.col("_blocks") - 1)).alias("_j"),
                         F.col("_items").alias("_a"))
    upper = large.select(F.col("_group").alias("_of"), F.explode(F.sequence(F.lit(0).cast("long"), "_block")).alias("_k"),
                         F.col("_block").alias("_l"), F.col("_items").alias("_b"))
    met = lower.join(
        upper, F.col("_group").eqNullSafe(F.col("_of")) & (F.col("_i") == F.col("_k")) & (F.col("_j") == F.col("_l"))
    ).select((F.col("_i") == F.col("_j")).alias("_same"), "_a", "_b")
    pairs = (
        single.unionByName(met)
        .select("_same", F.explode("_a").alias("_x"), "_b").select("_same", "_x", F.explode("_b").alias("_y"))
        .where(~F.col("_same") | (F.col("_x") < F.col("_y")))
    )
    return pairs.groupBy(F.least("_x", "_y").alias("item_a"), F.greatest("_x", "_y").alias("item_b")).agg(
        F.count(F.lit(1)).alias("groups")
    )


def items_bought_together(spark: SparkSession, landing_root: str) -> DataFrame:
    """Pairs of items on the same invoice, with how much more often than chance they meet (``lift``).

    Counts every invoice with at least one named item, whatever the
    quantities. No pair is left out for being rare.
    """
    job = Job.start(spark, landing_root, "items_bought_together")
    lines = invoice_lines(job.table("shop_invoice_details")).where(F.col("SKU").isNotNull()).select("InvoiceId", "SKU")
    lines = job.store.write("basket_items", lines)  # read three times below
    baskets = lines.select("InvoiceId").distinct().count()
    sold = lines.groupBy("SKU").agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs_in_groups(lines, "InvoiceId", "SKU").select(
        F.col("item_a").alias("sku_a"), F.col("item_b").alias("sku_b"), F.col("groups").alias("invoices")
    )
    return (
        pairs.join(sold.select(F.col("SKU").alias("sku_a"), F.col("n").alias("invoices_a")), "sku_a")
        .join(sold.select(F.col("SKU").alias("sku_b"), F.col("n").alias("invoices_b")), "sku_b")
        .select("sku_a", "sku_b", "invoices", "invoices_a", "invoices_b",
                (F.col("invoices").cast("double") * baskets / (F.col("invoices_a").cast("double") * F.col("invoices_b"))).alias("lift"))
    )


# Reference SQL (DuckDB, landing tables as views).
ITEM_PAIRS_SQL = f"""
WITH item AS MATERIALIZED (SELECT DISTINCT InvoiceId, SKU FROM ({LINES_OF_LATEST_DOCUMENT_SQL}) WHERE SKU IS NOT NULL),
sold AS (SELECT SKU, count(*) AS n FROM item GROUP BY SKU),
pair AS (SELECT a.SKU AS sku_a, b.SKU AS sku_b, count(*) AS invoices
         FROM item a JOIN item b ON a.InvoiceId IS NOT DISTINCT FROM b.InvoiceId AND a.SKU < b.SKU GROUP BY ALL)
SELECT sku_a, sku_b, invoices, a.n AS invoices_a, b.n AS invoices_b,
       invoices::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT InvoiceId FROM item)) / (a.n::DOUBLE * b.n) AS lift
FROM pair JOIN sold a ON a.SKU = sku_a JOIN sold b ON b.SKU = sku_b
"""
