"""Backtests, the risk list, the monthly refresh and the comparison of inputs."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from churnlab import schemas
from churnlab.functions.ranking import global_rank
from churnlab.operators.cohort import expiring_memberships
from churnlab.plans import memberships, models, monitoring
from churnlab.submit import main
from tests.fixtures import frames


def test_global_rank_has_no_gaps_or_repeats(spark):
    values = [5.0, None, 5.0, 1.0, 9.0, None, 5.0] * 30
    rows = spark.createDataFrame(list(enumerate(values)), "id int, v double").repartition(7)
    got = {r.id: r.rank for r in global_rank(rows, [F.desc_nulls_last("v"), F.asc("id")]).collect()}
    order = sorted(range(len(values)), key=lambda i: (values[i] is None, -(values[i] or 0), i))
    assert got == {i: place for place, i in enumerate(order, start=1)}


def test_expiring_memberships_by_hand(spark):
    members, payments, logs = frames(spark)
    more = [("silent", 9, 30, 80.0, 70.0, 0, 20170401, 20170501, 0),  # paid in April, so not known yet
            ("stranger", 9, 30, 80.0, 75.0, 0, 20170302, 20170401, 0)]  # no member row
    payments = payments.unionByName(spark.createDataFrame(more, schemas.PAYMENT_TXNS))
    got = {r.msno: r for r in expiring_memberships(members, payments, logs, 201704).collect()}
    assert set(got) == {"loyal", "returned", "stranger"}
    loyal = got["loyal"]
    assert (loyal.membership_expire_date, loyal.last_paid, loyal.n_logs, loyal.registration_length) == (20170417, 140.0, 2, 456)
    assert (loyal.avg_num_25, loyal.sum_num_unq, loyal.feature_discount_mean) == (3, 41, 10.0)
    # The listening of 1 April came too late.
    assert (got["returned"].n_logs, got["returned"].sum_num_25) == (2, 1)
    assert got["stranger"].n_logs is None and got["stranger"].last_paid == 75.0


def test_risk_list(spark, small_dir):
    rows = monitoring.expiring_member_risk_list(spark, small_dir).collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
    losses = [r.expected_loss for r in sorted(rows, key=lambda r: r["rank"])]
    scored = [x for x in losses if x is not None]
    assert scored == sorted(scored, reverse=True) and losses[:len(scored)] == scored
    for r in rows:
        assert r.probability is None or 0 <= r.probability <= 1 and r.expected_loss == pytest.approx(r.probability * r.last_paid)


def test_backtest_trains_on_settled_rows_only(spark, small_dir):
    panel = memberships.rolling_churn_panel(spark, small_dir).select("target_month", "is_churn", "expire_date").toPandas()
    months = (201608, 201701)
    rows = {r.target_month: r for r in monitoring.rolling_month_backtest(spark, small_dir, months).collect()}
    assert set(rows) == set(months)
    # An expiry up to 2 July, or 2 December, was settled 30 days later.
    for month, last in ((201608, 20160702), (201701, 20161202)):
        assert rows[month].train_rows == ((panel.target_month < month) & (panel.expire_date <= last)).sum()
        cohort = panel[panel.target_month == month]
        assert (rows[month].test_rows, rows[month].test_churned) == (len(cohort), cohort.is_churn.sum())
        assert 0 <= rows[month].f1 <= 1


def test_refresh_from_the_command_line_repeats_itself(spark, small_dir, tmp_out):
    first = main(["refresh", "--tables", small_dir, "--out", os.path.join(tmp_out, "a")], spark)
    again = main(["refresh", "--tables", small_dir, "--out", os.path.join(tmp_out, "b")], spark)
    for name in ("payment_txns", "user_logs", "training", "scoring", "scores"):
        one, two = (spark.read.parquet(os.path.join(path, name)) for path in (first, again))
        assert one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty(), name
    training = spark.read.parquet(os.path.join(first, "training"))
    if training.select("is_churn").distinct().count() == 2:
        assert PipelineModel.load(os.path.join(first, "model")).stages
    assert spark.read.parquet(os.path.join(first, "scores")).filter("probability not between 0 and 1").isEmpty()


def test_one_class_needs_no_model(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 1)], "msno string, is_churn int")
    model = monitoring.fit_or_constant(rows, 1.0, 1e-4, 1)
    assert [(r.p1, r.pred) for r in monitoring.with_probability(model, rows).collect()] == [(1.0, 1)] * 2


def test_input_sets_score_the_same_users(spark, small_dir):
    rows = models.sequence_input_comparison(spark, small_dir, ("weekly", "members_payments")).collect()
    users = {name: sorted(r.msno for r in rows if r.input_set == name) for name in ("weekly", "members_payments")}
    assert users["weekly"] and users["weekly"] == users["members_payments"]
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability >= 0.5) for r in rows)


def test_logs_only_selection_chooses_one(spark, mid_dir):
    rows = models.logs_only_model_selection(spark, mid_dir).collect()
    best, = [r for r in rows if r.chosen]
    assert len(rows) == 10 and best.test_f1 is not None and all(r.test_f1 is None for r in rows if not r.chosen)
    assert best == min(rows, key=lambda r: (-r.val_f1, r.c, r.penalty != "l2"))


def test_calibration_by_hand(spark):
    """0.2 and 0.3 are out of order, so they share one value; between neighbours the curve is
    straight, and beyond the ends flat."""
    known = spark.createDataFrame([(0.1, 0), (0.2, 1), (0.3, 0), (0.5, 1), (0.5, 0), (0.9, 1)], "probability double, is_churn int")
    asked = spark.createDataFrame([(p,) for p in (0.0, 0.1, 0.15, 0.25, 0.5, 0.7, 0.99)], "probability double")
    got = monitoring.fit_calibration(known).transform(asked).orderBy("probability").collect()
    assert [r.calibrated for r in got] == pytest.approx([0.0, 0.0, 0.25, 0.5, 0.5, 0.75, 1.0])


def test_calibrated_scores(spark, mid_dir):
    rows = monitoring.calibrated_churn_scores(spark, mid_dir).collect()
    val = [r for r in rows if r.split == "val"]
    assert {r.split for r in rows} == {"val", "test"}
    assert sum(r.calibrated for r in val) == pytest.approx(sum(r.is_churn for r in val))
    order = [r.calibrated for r in sorted(rows, key=lambda r: r.probability)]
    assert all(0 <= a <= b + 1e-12 <= 1 + 1e-9 for a, b in zip(order, order[1:]))
