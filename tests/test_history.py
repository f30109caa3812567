"""Invoice history equals its SQL, and several loads give the same history as one."""

from pyspark.sql import functions as F

from mergeway.plans.history import INVOICE_HISTORY_SQL, load_history, shop_invoice_history
from mergeway.session import new_work_dir
from mergeway.sinks.tables import TableStore
from tests.oracle import assert_same, duck, rows_of_spark


def test_history_equals_its_sql(spark, sf001):
    assert_same(shop_invoice_history(spark, sf001), duck(sf001), INVOICE_HISTORY_SQL)


def test_loads_in_order_continue_the_history(spark, sf0001):
    landed = spark.read.parquet(f"{sf0001}/shop_invoices.parquet")
    # One made-up invoice with very many rows goes back and forth between two states, three rows each.
    long = landed.limit(1).drop("seq", "InvoiceId", "PaymentStatus").crossJoin(spark.range(10**7, 10**7 + 3000).withColumnRenamed("id", "seq"))
    long = long.withColumns({"InvoiceId": F.lit("long"), "PaymentStatus": F.expr("CAST(seq DIV 3 % 2 AS INT)")})
    rows = landed.unionByName(long)
    whole = load_history(TableStore(spark, new_work_dir(spark, "history-at-once")), rows)
    assert whole.where("InvoiceId = 'long'").count() == 1001

    store = TableStore(spark, new_work_dir(spark, "history-in-parts"))
    middle = rows.approxQuantile("seq", [0.3], 0)[0]
    for part in (f"seq <= {middle}", f"seq > {middle} AND seq < 10001000", f"seq <= {middle}", "seq >= 10000500"):
        history = load_history(store, rows.where(part))
    assert rows_of_spark(history) == rows_of_spark(whole)
