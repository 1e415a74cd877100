"""Expanding combined rows: every copy comes back, also for groups far larger than a chunk."""

import collections

from tavola.operators.copies import expand_copies


def test_expand_copies_small_and_large_groups(spark):
    # Made-up keyed counts for the test: one hot group, a few ordinary ones and a NULL key.
    rows = [("hot", 10_001), ("a", 1), ("b", 3), (None, 2), ("edge", 8)]
    df = spark.createDataFrame(rows, "k string, n long")
    got = collections.Counter(r.k for r in expand_copies(df, "n", chunk=8).collect())
    assert got == collections.Counter({k: n for k, n in rows})
    assert expand_copies(df, "n", chunk=8).columns == ["k"]
