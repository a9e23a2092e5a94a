"""Metric jobs over the cohort table scored by the stand-in formula."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.operators import metrics as MT
from churnlab.plans.cohort import expiry_cohort_feature_export


def stand_in_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort rows (all splits) with the stand-in probability and class."""
    rows = expiry_cohort_feature_export(spark, tables_dir)
    scored = rows.select("msno", "is_churn", MT.stand_in_score(rows).alias("probability"))
    return MT.with_prediction(scored)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MT.confusion_matrix(stand_in_scored(spark, tables_dir))


def churn_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MT.class_metrics(stand_in_scored(spark, tables_dir))


def roc_curve_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MT.roc_curve(stand_in_scored(spark, tables_dir))


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MT.log_loss(stand_in_scored(spark, tables_dir))
