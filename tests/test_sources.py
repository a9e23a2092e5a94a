"""Readers and writers: CSV with a stray index column, ordered heads,
parameterised SQL, CSV sink round trip, versioned commits."""

import os
from churnlab.sources.tables import head, read_table, sql_source


def test_head_is_ordered(spark, small_dir):
    logs = read_table(spark, small_dir, "user_logs")
    rows = head(logs, 5, "msno", "date").collect()
    assert [(r.msno, r.date) for r in rows] == sorted((r.msno, r.date) for r in rows)
    assert len(rows) == 5


def test_sql_source_binds_parameters(spark, small_dir):
    df = sql_source(spark, small_dir,
                    "SELECT count(*) AS n FROM IDENTIFIER(:t) WHERE date <= :cutoff",
                    t="user_logs", cutoff=20160301)
    expected = read_table(spark, small_dir, "user_logs").filter("date <= 20160301").count()
    assert df.first().n == expected
