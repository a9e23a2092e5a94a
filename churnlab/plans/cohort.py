"""Cohort jobs: labels, cohorts and the cohort training table."""

from __future__ import annotations

import logging
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import cohort as C
from churnlab.operators import labels as L
from churnlab.plans.context import Tables
from churnlab.sources.tables import read_validated, rejection_counts

log = logging.getLogger(__name__)


def calendar_churn_labels(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Calendar churn label of every user with an expiry in the target month."""
    return L.calendar_churn_labels(Tables(spark, tables_dir).payments, **params)


def grace_period_labels(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Grace-period churn label of every user with an anchor payment."""
    return L.grace_period_labels(Tables(spark, tables_dir).payments, **params)


def write_grace_period_labels(spark: SparkSession, tables_dir: str, out_path: str,
                              **params) -> str:
    """Write the grace-period labels table."""
    grace_period_labels(spark, tables_dir, **params).write.mode("errorifexists").parquet(out_path)
    return out_path


def expiry_cohort_history(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Whole payment history of users with an expiry in the target month."""
    return L.expiry_cohort_history(Tables(spark, tables_dir).payments, **params)


def activity_history_cohort(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Users whose listening began by the cutoff, with a compact summary."""
    return L.activity_history_cohort(Tables(spark, tables_dir).logs, **params)


def label_definition_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per combination of calendar, grace-period and provider labels."""
    t = Tables(spark, tables_dir)
    return L.label_definition_agreement(t.payments, t.labels)


def established_member_extract(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """January listening rows of labelled users registered before 2016."""
    t = Tables(spark, tables_dir)
    return L.established_member_extract(t.labels, t.members, t.logs, **params)


def write_established_member_extract(spark: SparkSession, tables_dir: str, out_dir: str,
                                     registered_before: int = 20160101,
                                     log_from: int = 20170101, log_to: int = 20170131) -> str:
    """Write the established users' labels, member rows and log extract."""
    t = Tables(spark, tables_dir)
    established = t.labels.join(
        t.members.filter(F.col("registration_init_time") < registered_before).select("msno"),
        "msno", "left_semi")
    established.write.mode("errorifexists").parquet(os.path.join(out_dir, "labels"))
    t.members.join(established.select("msno"), "msno", "left_semi") \
        .write.mode("errorifexists").parquet(os.path.join(out_dir, "members"))
    L.established_member_extract(t.labels, t.members, t.logs, registered_before,
                                 log_from, log_to) \
        .write.mode("errorifexists").parquet(os.path.join(out_dir, "user_logs"))
    return out_dir


def expiry_cohort_feature_export(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """The cohort training table with its split column (flags as one array)."""
    t = Tables(spark, tables_dir)
    return C.cohort_feature_rows(t.members, t.payments, t.logs, **params)


def leak_free_feature_export(spark: SparkSession, tables_dir: str,
                             feature_cutoff: int | None = None, **params) -> DataFrame:
    """The cohort table with features cut off before the target month."""
    t = Tables(spark, tables_dir)
    target_start = params.get("target_start", L.TARGET_START)
    return C.cohort_feature_rows(t.members, t.payments, t.logs,
                                 feature_cutoff=feature_cutoff or target_start,
                                 seed=None, **params)


def export_cohort_features(spark: SparkSession, tables_dir: str, out_dir: str,
                           run_stamp: str | None = None, **params) -> str:
    """Batch job: build the cohort table and write train, val and test.

    The three tables are written by one job below ``out_dir/run=<stamp>``,
    partitioned by split, each in the 62-column layout with the method
    flags spread into ``payment_method_id_1`` .. ``_45``.  Input rows that
    cannot be used (null keys, impossible dates) are counted and logged, not
    fatal.  Returns the run folder.
    """
    started = time.time()
    run_stamp = run_stamp or str(int(started))
    names = ("members", "payment_txns", "user_logs")
    members, payments, logs = (read_validated(spark, tables_dir, n) for n in names)
    rows = C.cohort_feature_rows(members, payments, logs, **params)
    path = os.path.join(out_dir, f"run={run_stamp}")
    (C.spread_method_flags(rows).write.mode("errorifexists")
     .partitionBy("split").parquet(path))
    for name in names:
        rejection_counts(spark, tables_dir, name)
    log.warning("cohort export written to %s in %.1f s", path, time.time() - started)
    return path


def export_leak_free_features(spark: SparkSession, tables_dir: str, out_dir: str,
                              feature_cutoff: int = L.TARGET_START, **params) -> str:
    """Write the leak-free cohort table, recording the feature cutoff in the
    path and as a column so a reader cannot mistake which rows fed it."""
    df = leak_free_feature_export(spark, tables_dir, feature_cutoff=feature_cutoff, **params)
    path = os.path.join(out_dir, f"feature_cutoff={feature_cutoff}")
    C.spread_method_flags(df).withColumn("feature_cutoff", F.lit(feature_cutoff)) \
        .write.mode("errorifexists").parquet(path)
    return path


def grace_period_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate of the grace-period label for grace lengths 7 to 90 days."""
    return L.grace_period_sensitivity(Tables(spark, tables_dir).payments)


def monthly_churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar churn rate of every monthly expiry cohort."""
    return L.monthly_churn_rate(Tables(spark, tables_dir).payments)
