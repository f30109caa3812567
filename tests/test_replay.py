"""The table rebuilt from landed files equals its SQL over the records, and replaying again changes nothing."""

import datetime as dt

from mergeway.plans.replay import REPLAYED_RECORDS_SQL, crm_landing_replay, replay_runs
from mergeway.session import new_work_dir
from mergeway.sinks.jsonl import write_jsonl_by_path
from mergeway.sinks.tables import TableStore
from mergeway.sources.files import scan_jsonl_folders
from tests.oracle import assert_same, duck, rows_of_spark


def test_rebuilt_records_equal_their_sql(spark, sf001):
    assert_same(crm_landing_replay(spark, sf001), duck(sf001), REPLAYED_RECORDS_SQL)


def test_replaying_again_changes_nothing(spark, sf0001):
    store = TableStore(spark, new_work_dir(spark, "replay-twice"))
    write_jsonl_by_path(spark.read.parquet(f"{sf0001}/crm_records.parquet"), f"{store.root}/landing", "landed_path").count()
    once, again = (rows_of_spark(replay_runs(store, f"{store.root}/landing", dt.datetime(2025, 1, 1))) for _ in range(2))
    assert once == again and once
    assert store.read("crm_records__staging") is None


def test_landed_files_are_found_by_the_tasks_at_any_depth(spark):
    root = f"{new_work_dir(spark, 'json-folders')}/landing"
    # Made up for the test: runs of two depths, one of them deeper than the folders that are dealt out.
    rows = [(1, "a/x.json"), (2, "a/x.json"), (3, "a/b/c/d/e/f/g/y.json"), (4, "a/b/z.json")]
    write_jsonl_by_path(spark.createDataFrame(rows, "id int, path string"), root, "path").count()
    found = scan_jsonl_folders(spark, root, "id int, path string")
    assert sorted(map(tuple, found.collect())) == rows
    assert not found.inputFiles()  # a list of them would lie in Spark's driver
