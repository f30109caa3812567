"""Landing files: JSON lines named by their path, read back unchanged."""

import tempfile

from pyspark.sql import functions as F

from mergeway.sinks.jsonl import write_jsonl_by_path


def test_jsonl_round_trip_keeps_nulls_and_overwrites(spark):
    # Made-up CRM-like records for the test.
    df = spark.createDataFrame(
        [("1", "contacts", None, "crm/contacts/2024/06/02/08/contacts_page_1.json", 1),
         ("2", "contacts", "x", "crm/contacts/2024/06/02/08/contacts_page_1.json", 2),
         ("3", "deals", "y", "crm/deals/2024/06/02/09/deals_page_1.json", 1)],
        "id string, object_type string, note string, landed_path string, line_no int",
    )
    root = tempfile.mkdtemp(prefix="landing-")
    for _ in range(2):
        manifest = write_jsonl_by_path(df, root, "landed_path", "object_type")
        got = sorted((r.landed_path, r.object_type, r.lines) for r in manifest.collect())
    assert got == [("crm/contacts/2024/06/02/08/contacts_page_1.json", "contacts", 2),
                   ("crm/deals/2024/06/02/09/deals_page_1.json", "deals", 1)]
    back = spark.read.schema(df.schema).json(f"{root}/crm/*/*/*/*/*/*.json")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    text = spark.read.text(f"{root}/crm/contacts/2024/06/02/08/contacts_page_1.json")
    assert text.where(F.col("value").contains('"note":null')).count() == 1
