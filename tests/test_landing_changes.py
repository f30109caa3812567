"""Property changes between the last two landings of each record."""

import datetime as dt

from mergeway.plans.crm import landing_changes

T = [dt.datetime(2024, 6, d) for d in range(1, 5)]


def test_changes_between_last_two_landings(spark):
    rows = [
        # Three landings: only the last two are compared.
        ("c1", {"email": "a@x", "phone": "1"}, "p/1", 1, T[0]),
        ("c1", {"email": "b@x", "phone": "1", "gone": "v"}, "p/2", 1, T[1]),
        ("c1", {"email": "c@x", "phone": None, "new": "n"}, "p/3", 1, T[2]),
        # One landing: nothing to compare.
        ("c2", {"email": "z@x"}, "p/1", 2, T[0]),
        # Landed again unchanged.
        ("c3", {"email": "same"}, "p/1", 3, T[0]),
        ("c3", {"email": "same"}, "p/2", 3, T[1]),
        # Same time: the later path, then the later line, is newer.
        ("c4", {"k": "old"}, "p/1", 9, T[3]),
        ("c4", {"k": "new"}, "p/1", 10, T[3]),
    ]
    df = spark.createDataFrame(
        rows, "id string, properties map<string,string>, landed_path string, line_no int, ingested_at timestamp"
    )
    got = sorted(
        (r.id, r.field, r.old_value, r.new_value, r.was_present, r.is_present)
        for r in landing_changes(df).collect()
    )
    assert got == [
        ("c1", "email", "b@x", "c@x", True, True),
        ("c1", "gone", "v", None, True, False),
        ("c1", "new", None, "n", False, True),
        ("c1", "phone", "1", None, True, True),
        ("c4", "k", "old", "new", True, True),
    ]
