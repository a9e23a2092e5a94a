"""What became of scored members, followed as payments stream in.

Two streams write what arrives, part by part: the scoring requests, and the payment lines
of the feed.  Outcomes are worked out on reading, from the request that was received first
and the delivery of each file that landed first.  So late, repeated and reordered files
change nothing but what they should, and no state outgrows a request's window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.dates import date_to_ymd, utc_day
from churnlab.session import materialize
from churnlab.sources.sinks import read_parts, write_part
from churnlab.streaming.feed_stream import ingested_rows, start_feed_ingest, started
from churnlab.streaming.scoring import delivered_requests

#: Days that a member has to renew, the day of the request included.
WINDOW_DAYS = 30

REQUEST_SCHEMA = "request_id bigint, msno string, sent_at timestamp, received_at timestamp, batch int"


def start_request_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int = 1, available_now: bool = True):
    """Start to write who was asked about and when, retries included."""
    def process(batch: DataFrame, batch_id: int) -> None:
        write_part(batch.select("request_id", "msno", "sent_at", "received_at"), out_dir, "batch", batch_id)

    requests = delivered_requests(spark, landing_dir, max_files_per_trigger)
    return started(requests.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir), available_now)


def start_following(spark: SparkSession, requests_dir: str, feed_dir: str, out_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int = 1, available_now: bool = True) -> list:
    """Start both streams: requests landing in ``requests_dir`` and feed lines in ``feed_dir``."""
    return [start_request_ingest(spark, requests_dir, f"{out_dir}/requests", f"{checkpoint_dir}/requests",
                                 max_files_per_trigger, available_now),
            start_feed_ingest(spark, feed_dir, f"{out_dir}/payments", f"{checkpoint_dir}/payments",
                              max_files_per_trigger, available_now, "transactions")]


def outcomes(requests: DataFrame, payments: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """One row per request: ``renewed_on``, the first day in the request's window with an
    uncancelled payment of the member, and ``renewed``: 1, or 0 once payments reach the
    window's last day without one, or null while it is open."""
    first = requests.groupBy("request_id").agg(F.min_by(F.struct("msno", "sent_at"), "received_at").alias("first"))
    # A member has at most one entry per calendar day, so the join adds no rows.
    paid = materialize(payments.groupBy("msno").agg(
        F.collect_set(F.when(F.col("is_cancel") == 0, F.col("transaction_date"))).alias("paid_on"),
        F.max("transaction_date").alias("latest")))
    reached = paid.agg(F.max("latest")).first()[0]
    opened = utc_day(F.col("sent_at"))
    windows = first.select("request_id", "first.*").withColumns(
        {"opens": date_to_ymd(opened), "closes": date_to_ymd(F.date_add(opened, days - 1))})
    inside = F.filter("paid_on", lambda day: day.between(F.col("opens"), F.col("closes")))
    return (windows.join(paid, "msno", "left").withColumn("renewed_on", F.array_min(inside))
            .select("request_id", "msno", "sent_at", "renewed_on",
                    F.when(F.col("renewed_on").isNotNull(), 1).when(F.lit(reached) >= F.col("closes"), 0).alias("renewed")))


def request_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The outcomes by what both streams have written so far."""
    return outcomes(read_parts(spark, f"{out_dir}/requests", REQUEST_SCHEMA),
                    ingested_rows(spark, f"{out_dir}/payments", "transactions"))
