"""Sequence jobs: per-user padded sequences and class activity profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.operators import sequences as SQ
from churnlab.operators.cohort import DEFAULT_SEED, split_column
from churnlab.plans.context import Tables


def daily_activity_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return SQ.daily_activity_sequences(t.logs, t.members)


def write_daily_sequences(spark: SparkSession, tables_dir: str, out_path: str,
                          seed: int = DEFAULT_SEED) -> str:
    """Save the daily sequences partitioned by each user's split so a model
    can reload one split with partition pruning."""
    from pyspark.sql import functions as F
    df = daily_activity_sequences(spark, tables_dir)
    df.withColumn("split", split_column(F.col("msno"), seed)) \
        .write.mode("errorifexists").partitionBy("split").parquet(out_path)
    return out_path


def load_sequences(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Reload one split of saved sequences."""
    from pyspark.sql import functions as F
    return spark.read.parquet(path).filter(F.col("split") == split).drop("split")


def weekly_activity_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return SQ.weekly_activity_sequences(t.logs, t.members)


def monthly_payment_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return SQ.monthly_payment_sequences(t.payments, t.members)


def padded_recent_activity(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    return SQ.padded_recent_activity(Tables(spark, tables_dir).logs, n)


def activity_trend_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return SQ.activity_trend_by_class(t.logs, t.members, t.labels)


def weekly_class_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return SQ.weekly_class_profile(t.logs, t.members, t.labels)


def play_count_long_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SQ.play_count_long_form(Tables(spark, tables_dir).logs)


def user_week_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return SQ.user_week_matrix(t.logs, t.members)
