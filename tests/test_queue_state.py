"""The detail work queue after a daily run, with one document missing."""

import os

from pyspark.sql import functions as F

from mergeway.plans import shop
from tests.oracle import assert_same, duck


def test_missing_document_stays_pending(spark, sf0001, tmp_path):
    root = str(tmp_path)
    invoices = spark.read.parquet(os.path.join(sf0001, "shop_invoices.parquet"))
    queued = shop.shop_invoice_queue_state(spark, sf0001).where("done").orderBy("InvoiceId").first()
    assert queued is not None
    missing = queued["InvoiceId"]
    details = spark.read.parquet(os.path.join(sf0001, "shop_invoice_details.parquet"))
    invoices.write.parquet(os.path.join(root, "shop_invoices.parquet"))
    details.where(F.col("InvoiceId") != missing).write.parquet(os.path.join(root, "shop_invoice_details.parquet"))
    got = shop.shop_invoice_queue_state(spark, root)
    assert [r.state for r in got.where(F.col("InvoiceId") == missing).collect()] == ["pending"]
    assert got.where("state = 'pending'").count() == 1
    con = duck(root)
    for name in ("shop_invoices", "shop_invoice_details"):
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet/*.parquet')")
    assert_same(got, con, shop.DETAIL_QUEUE_STATE_SQL)
