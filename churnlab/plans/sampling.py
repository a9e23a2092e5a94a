"""Split, resample and audit jobs."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import encoding as EN
from churnlab.operators import sampling as S
from churnlab.plans.cohort import expiry_cohort_feature_export
from churnlab.plans.context import Tables
from churnlab.session import materialize

log = logging.getLogger(__name__)


def random_split_assignment(spark: SparkSession, tables_dir: str,
                            seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Per-user 60/20/20 draw over the cohort export's users."""
    users = expiry_cohort_feature_export(spark, tables_dir, seed=None)
    return S.random_split_assignment(users, seed)


def user_holdout_split(spark: SparkSession, tables_dir: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Exact-size 64/16/20 split of the labelled members."""
    t = Tables(spark, tables_dir)
    return S.user_holdout_split(t.labels, t.members, seed)


def split_audit(spark: SparkSession, tables_dir: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Rows, users and churn share per table and split of the holdout split."""
    t = Tables(spark, tables_dir)
    assignment = S.user_holdout_split(t.labels, t.members, seed)
    return S.split_audit(assignment, {"labels": t.labels, "members": t.members,
                                      "user_logs": t.logs, "payment_txns": t.payments})


def write_holdout_split(spark: SparkSession, tables_dir: str, out_dir: str,
                        seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Write members, labels, logs and payments of each split (one
    partitioned write per table), log the audit and return it."""
    t = Tables(spark, tables_dir)
    assignment = S.user_holdout_split(t.labels, t.members, seed)
    assignment = materialize(assignment)
    tables = {"labels": t.labels, "members": t.members, "user_logs": t.logs,
              "payment_txns": t.payments}
    for name, table in tables.items():
        (S.carry_split(table, assignment).write.mode("errorifexists")
         .partitionBy("split").parquet(os.path.join(out_dir, name)))
    audit = S.split_audit(assignment, tables)
    for row in audit.orderBy("table_name", "split").collect():
        log.warning("split audit %s/%s: rows=%s users=%s churn_share=%s", row.table_name,
                    row.split, row.rows, row.users, row.churn_share)
    return audit


def undersampled_user_set(spark: SparkSession, tables_dir: str, ratio: float = 1.0,
                          seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Every minority user and as many majority users drawn without replacement."""
    return S.undersampled_user_set(Tables(spark, tables_dir).labels, ratio, seed)


def write_undersampled_tables(spark: SparkSession, tables_dir: str, out_dir: str,
                              ratio: float = 1.0, seed: int = S.DEFAULT_SEED) -> str:
    """Write the undersampled labels and the members, logs and payments of
    the kept users."""
    t = Tables(spark, tables_dir)
    kept = materialize(S.undersampled_user_set(t.labels, ratio, seed))
    kept.write.mode("errorifexists").parquet(os.path.join(out_dir, "labels"))
    for name, table in (("members", t.members), ("user_logs", t.logs), ("payment_txns", t.payments)):
        table.join(kept.select("msno"), "msno", "left_semi") \
            .write.mode("errorifexists").parquet(os.path.join(out_dir, name))
    return out_dir


def oversampled_rows(spark: SparkSession, tables_dir: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Training rows of the cohort export rebalanced, with all export columns."""
    rows = expiry_cohort_feature_export(spark, tables_dir)
    return S.oversample_minority(rows.filter(F.col("split") == "train"), seed)


def oversampled_training_rows(spark: SparkSession, tables_dir: str,
                              seed: int = S.DEFAULT_SEED) -> DataFrame:
    """The rebalanced training rows: key and label."""
    return oversampled_rows(spark, tables_dir, seed).select("msno", "is_churn")


def write_oversampled_rows(spark: SparkSession, tables_dir: str, out_path: str,
                           seed: int = S.DEFAULT_SEED) -> str:
    """Write the rebalanced training rows with every export column."""
    oversampled_rows(spark, tables_dir, seed).write.mode("errorifexists").parquet(out_path)
    return out_path


def five_percent_log_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.05,
                            seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Repeatable 5% sample of the listening rows."""
    return S.five_percent_log_sample(Tables(spark, tables_dir).logs, fraction, seed)


def aligned_user_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each table keeps when restricted to labelled members."""
    t = Tables(spark, tables_dir)
    report, _ = S.aligned_user_tables(t.labels, t.members, t.logs, t.payments)
    return report


def write_aligned_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the four restricted tables and return the report."""
    t = Tables(spark, tables_dir)
    report, after = S.aligned_user_tables(t.labels, t.members, t.logs, t.payments)
    for name, df in after.items():
        df.write.mode("errorifexists").parquet(os.path.join(out_dir, name))
    return report


def encoded_member_features(spark: SparkSession, tables_dir: str,
                            seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Indicator-encoded, train-standardised member features of the split users."""
    t = Tables(spark, tables_dir)
    assignment = S.user_holdout_split(t.labels, t.members, seed)
    return EN.encoded_member_features(assignment, t.members)
