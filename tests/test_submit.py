"""The command-line jobs write what their arguments ask for."""

import os

from pyspark.ml import PipelineModel

from churnlab.operators.models import forest, random_forest_trials
from churnlab.plans.cohort import calendar_churn_labels
from churnlab.submit import main


def test_export_of_another_month(spark, small_dir, tmp_out):
    path = main(["export", "--tables", small_dir, "--out", tmp_out, "--month", "201612"], spark)
    users = {r.msno for r in spark.read.parquet(path).select("msno").collect()}
    cohort = calendar_churn_labels(spark, small_dir, target_start=20161201, target_end=20161231)
    assert users and users <= {r.msno for r in cohort.select("msno").collect()}


def test_training_saves_a_model(spark, small_dir, tmp_out):
    path = main(["train", "--tables", small_dir, "--model", os.path.join(tmp_out, "model"), "--c", "0.5"], spark)
    assert PipelineModel.load(path).stages[-1].getRegParam() > 0


def test_forest_runs_the_settings_it_reports(spark):
    for trial in random_forest_trials(40, 5):
        model = forest(trial, 5)
        assert model.getMaxDepth() == trial["max_depth"]
        # A split leaves at least the least number of rows on each side.
        assert 2 * model.getMinInstancesPerNode() == trial["min_to_split"]
