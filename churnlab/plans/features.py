"""Feature jobs: member, listening and payment feature tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import features as FT
from churnlab.plans.context import Tables


def validated_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned member row per user with a plausible-age flag."""
    return FT.validated_members(Tables(spark, tables_dir).members)


def write_validated_members(spark: SparkSession, tables_dir: str, out_path: str) -> dict:
    """Write the cleaned member table and return how many users had repeated
    rows and how many of those disagreed on their attributes."""
    members = Tables(spark, tables_dir).members
    FT.validated_members(members).write.mode("errorifexists").parquet(out_path)
    stats = (members.groupBy("msno")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count_distinct("city", "bd", "gender", "registered_via",
                                   "registration_init_time").alias("variants"))
             .agg(F.count_if(F.col("n") > 1).alias("repeated_users"),
                  F.count_if(F.col("variants") > 1).alias("conflicting_users"))
             .first())
    return stats.asDict()


def member_feature_table(spark: SparkSession, tables_dir: str, as_of: int = FT.AS_OF) -> DataFrame:
    """Per-member features with days since registration."""
    return FT.member_features(Tables(spark, tables_dir).members, as_of)


def log_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user listening summary."""
    return FT.log_features(Tables(spark, tables_dir).logs)


def transaction_row_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-payment features."""
    return FT.transaction_row_features(Tables(spark, tables_dir).payments)


def transaction_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """35 per-user payment features."""
    return FT.transaction_features(Tables(spark, tables_dir).payments)


def plan_price_repair(spark: SparkSession, tables_dir: str, drop_zero_days: bool = False) -> DataFrame:
    """Payments with overpayments repaired."""
    return FT.plan_price_repair(Tables(spark, tables_dir).payments, drop_zero_days)


def repaired_transaction_features(spark: SparkSession, tables_dir: str,
                                  gap_policy: str = "null") -> DataFrame:
    """Per-user payment features after price repair."""
    return FT.repaired_transaction_features(Tables(spark, tables_dir).payments, gap_policy)


def payment_profile_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Always-auto-renew, mean discount and 45 payment-method flags per user."""
    return FT.payment_profile_flags(Tables(spark, tables_dir).payments)


def merged_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled users with all member, listening and payment features."""
    t = Tables(spark, tables_dir)
    return FT.merged_training_table(t.labels, t.members, t.logs, t.payments)


def logs_only_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled members with their 22 listening features."""
    t = Tables(spark, tables_dir)
    return FT.logs_only_training_table(t.labels, t.members, t.logs)


def members_without_logs_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled members who paid but have no listening rows."""
    t = Tables(spark, tables_dir)
    return FT.members_without_logs_table(t.labels, t.members, t.payments, t.logs)


def write_feature_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the member, listening and payment feature tables side by side."""
    for name, fn in (("member_features", member_feature_table),
                     ("log_features", log_feature_table),
                     ("transaction_features", transaction_feature_table)):
        fn(spark, tables_dir).write.mode("errorifexists").parquet(os.path.join(out_dir, name))
    return out_dir
