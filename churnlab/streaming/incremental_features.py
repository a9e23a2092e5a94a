"""A per-user listening summary kept current from a stream of feed rows.

The first batch sums up the log table once.  Every batch then writes its parsed lines,
finds the users that they concern, and writes these users' new rows; a user's row in a
later batch replaces the earlier ones.  New rows are worked out from the summary of the
log table and all lines so far, not added to the previous row, so repeated batches,
repeated deliveries and late files change nothing but what they should.

The log table is read in the first batch, and after that only on the dates of a batch, to
leave out rows that it already holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.sources import feed as FD
from churnlab.sources.sinks import read_parts, write_part
from churnlab.streaming.feed_stream import feed_line_stream, first_deliveries, parsed_schema, started

MEASURES = ["num_25", "num_50", "num_75", "num_985", "num_100", "num_unq"]
_SUMS = ["user_log_entries"] + [f"sum_{m}" for m in MEASURES]
SUMMARY_SCHEMA = "msno string, " + ", ".join(f"{c} bigint" for c in _SUMS) + ", batch int"
LINE_SCHEMA = parsed_schema("user_logs").replace("batch int", "in_logs boolean, batch int")

#: The part that sums up the log table.
SEED = -1


def summarise(logs: DataFrame) -> DataFrame:
    """Row count and sums per user."""
    return logs.groupBy("msno").agg(
        F.count(F.lit(1)).alias("user_log_entries"),
        *[F.sum(m).cast("long").alias(f"sum_{m}") for m in MEASURES])


def feature_view(summary: DataFrame) -> DataFrame:
    """The published features: counts, sums and means truncated toward zero."""
    n = F.col("user_log_entries")
    return summary.select(
        "msno", "user_log_entries",
        *[(F.col(f"sum_{m}") / n).cast("int").alias(f"avg_{m}") for m in MEASURES],
        *[f"sum_{m}" for m in MEASURES])


def mark_known(parsed: DataFrame, logs: DataFrame) -> DataFrame:
    """Parsed lines with ``in_logs``: whether the log table holds an equal row.  Only the
    dates of the lines are looked up."""
    first, last = parsed.agg(F.min("date"), F.max("date")).first()
    known = logs.filter(F.col("date").between(first, last) if first else F.lit(False)).distinct()
    same = [parsed[c].eqNullSafe(known[c]) for c in known.columns]
    return parsed.join(known.withColumn("_found", F.lit(True)), same, "left").select(
        *[parsed[c] for c in parsed.columns], F.coalesce("_found", F.lit(False)).alias("in_logs"))


def _process_batch(spark: SparkSession, logs: DataFrame, table_root: str):
    lines_dir, users_dir = f"{table_root}/lines", f"{table_root}/users"

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            write_part(summarise(logs), users_dir, "batch", SEED)
        write_part(mark_known(FD.parse_lines(batch, "user_logs"), logs), lines_dir, "batch", batch_id)
        lines = read_parts(spark, lines_dir, LINE_SCHEMA).filter(F.col("batch") <= batch_id)
        # A line may replace one of another user from a later delivery of its file.
        mine = lines.filter(F.col("batch") == batch_id).select("file_name", "line_no").distinct()
        users = lines.filter("reason is null").join(mine, ["file_name", "line_no"]).select("msno").distinct()
        streamed = summarise(first_deliveries(lines).filter("reason is null and not in_logs").join(users, "msno"))
        seed = read_parts(spark, users_dir, SUMMARY_SCHEMA).filter(F.col("batch") == SEED).drop("batch").join(users, "msno")
        rows = seed.unionByName(streamed).groupBy("msno").agg(*[F.sum(c).alias(c) for c in _SUMS])
        # A user whose only line was replaced keeps a row, with nothing in it.
        rows = users.join(rows, "msno", "left").fillna(0)
        write_part(rows, users_dir, "batch", batch_id)
    return process


def start_incremental_features(spark: SparkSession, logs: DataFrame, landing_dir: str,
                               table_root: str, checkpoint_dir: str,
                               max_files_per_trigger: int = 1, available_now: bool = True):
    """Start the update stream; its first batch sums up ``logs``."""
    lines = feed_line_stream(spark, landing_dir, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(_process_batch(spark, logs, table_root)).option("checkpointLocation", checkpoint_dir)
    return started(writer, available_now)


def current_features(spark: SparkSession, table_root: str) -> DataFrame:
    """The feature table as of the latest batch: each user's last row."""
    rows = read_parts(spark, f"{table_root}/users", SUMMARY_SCHEMA)
    last = rows.groupBy("msno").agg(F.max_by(F.struct(*_SUMS), "batch").alias("last"))
    return feature_view(last.select("msno", "last.*").filter("user_log_entries > 0"))
