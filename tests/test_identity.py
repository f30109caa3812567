"""Identity groups on hand-built record-phone graphs."""

from mergeway.plans.identity import connected_identities


def test_chain_and_star_and_loners(spark):
    # A chain r00 - r01 - ... - r39 linked by one phone per neighbour pair,
    # listed in reverse so the smallest node sits at the far end.
    chain = [(f"r{i:02d}", f"p{i}") for i in range(39)] + [(f"r{i + 1:02d}", f"p{i}") for i in range(39)]
    # A star: one phone shared by many records.
    star = [(f"s{i:02d}", "hub") for i in range(25)]
    loners = [("x1", None), ("x2", "only-x2"), ("x2", None)]
    edges = spark.createDataFrame(list(reversed(chain)) + star + loners, "node string, phone string")
    got = {r["node"]: r["label"] for r in connected_identities(edges).collect()}
    assert all(got[f"r{i:02d}"] == "r00" for i in range(40))
    assert all(got[f"s{i:02d}"] == "s00" for i in range(25))
    assert got["x1"] == "x1" and got["x2"] == "x2"
    assert len(got) == 40 + 25 + 2
