"""Descriptive-statistics jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import stats as ST
from churnlab.operators.features import merged_training_table
from churnlab.plans.context import Tables


def table_profile(spark: SparkSession, tables_dir: str, table: str = "members") -> DataFrame:
    """Column profile of one table (default the member table)."""
    return ST.table_profile(Tables(spark, tables_dir).table(table))


def value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ST.value_frequencies(t.labels, t.members, t.payments)


def member_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ST.member_crosstab(t.members, t.labels)


def churn_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ST.churn_rate_by_segment(t.members, t.labels)


def churn_rate_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ST.churn_rate_by_activity(t.logs, t.labels)


def churn_rate_by_usual_behaviour(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ST.churn_rate_by_usual_behaviour(t.payments, t.labels)


def male_share_by_city_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.male_share_by_city_method(Tables(spark, tables_dir).members)


def user_behaviour_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ST.user_behaviour_by_class(t.labels, t.logs, t.payments)


def boxplot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ST.boxplot_stats(t.logs, t.labels)


def value_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ST.value_histograms(t.members, t.logs)


def kernel_density_by_class(spark: SparkSession, tables_dir: str, bandwidth: float = 1.0) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ST.kernel_density_by_class(t.members, t.labels, bandwidth)


def tenure_density_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long members stay and how soon they first pay, by churn class."""
    t = Tables(spark, tables_dir)
    return ST.tenure_density_by_class(t.labels, t.members, t.payments)


def age_ecdf_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ST.age_ecdf_by_class(t.members, t.labels)


def age_rank_sum_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ST.age_rank_sum_test(t.members, t.labels)


def correlated_feature_pairs(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    t = Tables(spark, tables_dir)
    merged = merged_training_table(t.labels, t.members, t.logs, t.payments)
    return ST.correlated_feature_pairs(merged, threshold)


def daily_volume_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ST.daily_volume_seasonality(t.members, t.payments, t.logs)


def price_discrepancy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.price_discrepancy_report(Tables(spark, tables_dir).payments)


def median_age_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.median_age_grid(Tables(spark, tables_dir).members)


def activity_vs_payment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ST.activity_vs_payment_profile(t.logs, t.labels, t.payments, t.members)


def outlier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ST.outlier_counts(t.members, t.logs)


def plausible_rows_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member and listening rows with plausible values, as one table."""
    t = Tables(spark, tables_dir)
    return ST.plausible_rows(t.members, t.logs)


def write_plausible_rows(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the member rows with 10 < bd < 100 and the log rows with
    |total_secs| < 1e5."""
    t = Tables(spark, tables_dir)
    t.members.filter(ST.outlier_rules()["age_kept"][1]) \
        .write.mode("errorifexists").parquet(os.path.join(out_dir, "members"))
    t.logs.filter(ST.outlier_rules()["secs_kept"][1]) \
        .write.mode("errorifexists").parquet(os.path.join(out_dir, "user_logs"))
    return out_dir


def user_history_lookup(spark: SparkSession, tables_dir: str, msno: str | None = None) -> DataFrame:
    """One user's member rows, payments and logs.  Without ``msno`` the
    member with the smallest key is shown."""
    t = Tables(spark, tables_dir)
    if msno is None:
        msno = t.members.agg(F.min("msno")).first()[0]
    return ST.user_history(t.members, t.payments, t.logs, msno)


def approx_listening_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.approx_listening_quantiles(Tables(spark, tables_dir).logs)


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.approx_daily_active_users(Tables(spark, tables_dir).logs)


def plan_price_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.plan_price_catalog(Tables(spark, tables_dir).payments)


def top_active_users(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ST.top_active_users(t.logs, t.members, k)


def unknown_member_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ST.unknown_member_keys(t.members, t.payments, t.logs)
