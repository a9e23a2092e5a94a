"""Files that land again, or late, in a stream that is restarted in between."""

import datetime as dt
import os

from churnlab import schemas
from churnlab.streaming.incremental_features import _process_batch, current_features, start_incremental_features


def deliver(spark, landing_dir, file_name, day, plays):
    """One file with a header and a line for each user; all made up for the test."""
    landed = dt.datetime(2017, 3, 1) + dt.timedelta(days=day)
    lines = ["header", *(f"{user},20170301,{n},0,0,0,0,{n},10.5" for user, n in plays)]
    rows = [("user_logs", file_name, i, line, landed) for i, line in enumerate(lines, start=1)]
    spark.createDataFrame(rows, schemas.FEED_LINES).coalesce(1).write.mode("append").parquet(landing_dir)


def test_summary_follows_replaced_lines_and_repeated_batches(spark, tmp_out):
    landing, table, state = (f"{tmp_out}/{name}" for name in ("landing", "table", "state"))
    logs = spark.createDataFrame([("a", 20170228, 1, 0, 0, 0, 0, 1, 10.5), ("b", 20170301, 7, 0, 0, 0, 0, 7, 10.5)], schemas.USER_LOGS)

    def update():
        start_incremental_features(spark, logs, landing, table, state).awaitTermination()
        return {r.msno: (r.user_log_entries, r.sum_num_25) for r in current_features(spark, table).collect()}

    # b's line is in the log table already.
    deliver(spark, landing, "first.csv", 9, [("a", 4), ("b", 7), ("c", 3)])
    assert update() == {"a": (2, 5), "b": (1, 7), "c": (1, 3)}
    # An earlier delivery of the file has other users on the second and third line.
    deliver(spark, landing, "first.csv", 5, [("a", 4), ("d", 6), ("a", 2)])
    deliver(spark, landing, "second.csv", 9, [("b", 1)])
    expected = {"a": (3, 7), "b": (2, 8), "d": (1, 6)}
    assert update() == expected
    # As after a failure, the last batch runs again.
    last = max(int(name.split("=")[1]) for name in os.listdir(f"{table}/lines") if name.startswith("batch="))
    lines = spark.read.parquet(f"{table}/lines/batch={last}").select(schemas.FEED_LINES.names).collect()
    _process_batch(spark, logs, table)(spark.createDataFrame(lines, schemas.FEED_LINES), last)
    assert {r.msno: (r.user_log_entries, r.sum_num_25) for r in current_features(spark, table).collect()} == expected
