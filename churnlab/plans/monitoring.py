"""Jobs that keep a churn model useful: backtests, input drift, the monthly refresh, and
the members at risk with the reasons for their scores."""

from __future__ import annotations

import logging
import os
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.dates import month_bounds, ymd_to_date
from churnlab.functions.ranking import global_rank
from churnlab.operators import models as MD
from churnlab.operators.cohort import cohort_feature_rows, expiring_memberships, spread_method_flags
from churnlab.operators.labels import LOG_CUTOFF
from churnlab.operators.metrics import log_loss
from churnlab.operators.sampling import DEFAULT_SEED
from churnlab.operators.stats import input_drift
from churnlab.plans.context import Tables
from churnlab.plans.feed import release_log_merge, release_transaction_merge
from churnlab.plans.memberships import rolling_churn_panel
from churnlab.plans.models import DEFAULT_C, DEFAULT_TOL
from churnlab.session import materialize, scratch_dir

log = logging.getLogger(__name__)

#: The months that the backtest scores: July 2016 to February 2017.
BACKTEST_MONTHS = (201607, 201608, 201609, 201610, 201611, 201612, 201701, 201702)


def rolling_month_backtest(spark: SparkSession, tables_dir: str, months: tuple[int, ...] = BACKTEST_MONTHS,
                           c: float = 1.0, tol: float = 1e-4, settled_after: int = 30) -> DataFrame:
    """Train on what was settled when each month began, and test on that month.

    The panel is built once.  A row can train month M's model if it is from an earlier
    month and its outcome was settled, ``settled_after`` days after the expiry, by M's
    first day.  Encoders and scalers are fitted on these rows alone.  Months without test
    rows are left out; scores are null if the training rows hold fewer than two classes.
    """
    panel = rolling_churn_panel(spark, tables_dir)
    numeric = [name for name in panel.columns if name not in ("msno", "target_month", "is_churn", "expire_date", "city")]
    settled = F.date_add(ymd_to_date(F.col("expire_date")), settled_after)
    rows = MD.right_sized(MD.prepare_inputs(panel.withColumn("settled", settled), ["city"], numeric))

    def test(month: int) -> tuple | None:
        first_day = F.to_date(F.lit(str(month)), "yyyyMM")
        cohort = rows.filter(F.col("target_month") == month)
        known = rows.filter((F.col("target_month") < month) & (F.col("settled") <= first_day))
        n_test, churned = cohort.agg(F.count(F.lit(1)), F.coalesce(F.sum("is_churn"), F.lit(0))).first()
        n_train, classes = known.agg(F.count(F.lit(1)), F.count_distinct("is_churn")).first()
        if not n_test:
            return None
        if classes < 2:
            return month, n_train, n_test, churned, None, None, None, None
        model = MD.fit_merged(MD.right_sized(known), ["city"], numeric, c, tol, n=n_train)
        found = MD.evaluate(MD.churn_probability(model.transform(cohort)))
        return month, n_train, n_test, churned, found["f1"], found["precision"], found["recall"], found["auc"]
    # The months are independent; their Spark jobs overlap.
    with ThreadPoolExecutor(max_workers=4) as pool:
        found = [row for row in pool.map(test, months) if row]
    return spark.createDataFrame(found, "target_month int, train_rows bigint, test_rows bigint, test_churned bigint, "
                                        "f1 double, precision double, recall double, auc double")


def scoring_input_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each model input of the scoring requests with the training table.  A
    request counts once, as first received, if its inputs are complete."""
    t = Tables(spark, tables_dir)
    cohort = spread_method_flags(cohort_feature_rows(t.members, t.payments, t.logs))
    training = cohort.select(F.array(*[F.col(c).cast("double") for c in MD.COHORT_FEATURES]).alias("inputs"))
    first = t.requests.groupBy("request_id").agg(F.min(F.struct("received_at", "instance")).alias("first"))
    complete = (F.size("inputs") == len(MD.COHORT_FEATURES)) & F.forall("inputs", lambda x: x.isNotNull())
    incoming = first.select(F.col("first.instance").alias("inputs")).filter(complete)
    return input_drift(training, incoming, MD.COHORT_FEATURES)


# ------------------------------------------------------------- settled cohorts

def settled_cohort(members: DataFrame, payments: DataFrame, logs: DataFrame, month: int,
                   log_cutoff: int = LOG_CUTOFF) -> DataFrame:
    """A month's cohort with features known before it began, ready for the model."""
    start, end = month_bounds(month)
    return spread_method_flags(cohort_feature_rows(members, payments, logs, start, end, feature_cutoff=start,
                                                   log_cutoff=log_cutoff, seed=None))


def fit_or_constant(rows: DataFrame, c: float, tol: float, seed: int) -> PipelineModel | float:
    """The cohort model fitted on all rows, or the only class that they hold."""
    classes = [r.is_churn for r in rows.select("is_churn").distinct().collect()]
    if len(classes) < 2:
        return float(classes[0]) if classes else 0.0
    return MD.fit_cohort_model(MD.right_sized(MD.prepare_cohort(rows)), c, tol, seed)


def with_probability(model: PipelineModel | float, rows: DataFrame) -> DataFrame:
    """``rows`` with their churn probability ``p1`` and class ``pred``."""
    if isinstance(model, float):
        return rows.withColumns({"p1": F.lit(model), "pred": F.lit(int(model >= 0.5))})
    return MD.churn_probability(model.transform(MD.prepare_cohort(rows)))


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """The function that never falls as ``probability`` rises and comes nearest to
    ``is_churn``, in a straight line between neighbouring probabilities."""
    return IsotonicRegression(featuresCol="probability", labelCol="is_churn", predictionCol="calibrated").fit(scored)


def calibrated_churn_scores(spark: SparkSession, tables_dir: str, c: float = DEFAULT_C, tol: float = DEFAULT_TOL,
                            seed: int = DEFAULT_SEED, correction_dir: str | None = None) -> DataFrame:
    """Churn probabilities of validation and test users, as the model gives them and
    corrected.

    Training on rebalanced classes makes churn look more likely than it is.  The correction
    is fitted on the validation users, saved for use with the model, and judged by the log
    loss on the test users.  Without validation users ``calibrated`` is null.
    """
    t = Tables(spark, tables_dir)
    rows = materialize(spread_method_flags(cohort_feature_rows(t.members, t.payments, t.logs, seed=seed)))
    model = fit_or_constant(rows.filter(F.col("split") == "train"), c, tol, seed)
    scored = materialize(with_probability(model, rows.filter(F.col("split") != "train")).select(
        "msno", "split", "is_churn", F.col("p1").alias("probability")))
    known = scored.filter(F.col("split") == "val")
    if known.isEmpty():
        return scored.withColumn("calibrated", F.lit(None).cast("double"))
    correction = fit_calibration(known)
    path = correction_dir or scratch_dir(spark, "calibration")
    correction.write().save(path)
    corrected = correction.transform(scored)
    test = corrected.filter(F.col("split") == "test")
    before, after = (log_loss(test, prob=name).first().log_loss for name in ("probability", "calibrated"))
    log.warning("log loss on test users: %s before and %s after the correction saved to %s", before, after, path)
    return corrected


def model_and_expiring_members(spark: SparkSession, tables_dir: str, month: int, trained_on: int,
                               seed: int) -> tuple[PipelineModel | float, DataFrame]:
    """The model that learned from the cohort of ``trained_on``, and the members whose
    membership runs out in ``month`` with their inputs as known before it begins."""
    t = Tables(spark, tables_dir)
    model = fit_or_constant(settled_cohort(t.members, t.payments, t.logs, trained_on), DEFAULT_C, DEFAULT_TOL, seed)
    return model, spread_method_flags(expiring_memberships(t.members, t.payments, t.logs, month))


def expiring_member_risk_list(spark: SparkSession, tables_dir: str, month: int = 201704, trained_on: int = 201702,
                              seed: int = DEFAULT_SEED) -> DataFrame:
    """Members whose membership runs out in ``month``, ranked by the revenue that their
    churn would cost, for retention offers.

    The model learns from the cohort of ``trained_on`` and scores each member on what is
    known before ``month`` begins.  Members without a member row or any listening have no
    probability and come last.
    """
    model, members = model_and_expiring_members(spark, tables_dir, month, trained_on, seed)
    scored = with_probability(model, members)
    probability = F.when(F.col("n_logs").isNotNull(), F.col("p1"))
    rows = scored.select("msno", "membership_expire_date", "last_paid", probability.alias("probability"),
                         (probability * F.col("last_paid")).alias("expected_loss"))
    ranked = global_rank(rows, [F.desc_nulls_last("expected_loss"), F.asc("msno")])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def churn_score_reasons(spark: SparkSession, tables_dir: str, month: int = 201704, trained_on: int = 201702,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """How far each model input raises or lowers the score of each member in
    :func:`expiring_member_risk_list`, so that an offer can address the cause.

    Members without a probability are left out, and there are no rows at all if the
    training cohort holds a single class.
    """
    model, members = model_and_expiring_members(spark, tables_dir, month, trained_on, seed)
    if isinstance(model, float):
        return spark.createDataFrame([], "msno string, feature string, value double, log_odds double, contribution double, rank int")
    return MD.score_reasons(model, members.filter("n_logs is not null"))


def refresh_release(spark: SparkSession, tables_dir: str, out_dir: str, train_month: int = 201701, score_month: int = 201703,
                    log_cutoff: int = LOG_CUTOFF, c: float = DEFAULT_C, tol: float = DEFAULT_TOL,
                    seed: int = DEFAULT_SEED, run_stamp: str | None = None) -> str:
    """The monthly job: take in the delivered release, retrain on the last settled cohort,
    and score and evaluate the newest one.

    Everything is written below ``out_dir/run=<stamp>``: the merged ``payment_txns`` and
    ``user_logs``, the ``training`` and ``scoring`` tables, the ``model`` with its
    encoders and scalers (none if the training rows hold one class), and the ``scores``.
    Nothing that exists is changed, so after a failure the job can run again under a new
    stamp; the same release and seed give the same tables and scores.  Returns the run's
    folder.
    """
    folder = os.path.join(out_dir, f"run={run_stamp or time.strftime('%Y%m%d%H%M%S')}")

    def written(name: str, rows: DataFrame) -> DataFrame:
        path = os.path.join(folder, name)
        rows.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    members = Tables(spark, tables_dir).members
    payments = written("payment_txns", release_transaction_merge(spark, tables_dir))
    logs = written("user_logs", release_log_merge(spark, tables_dir))
    training = written("training", settled_cohort(members, payments, logs, train_month, log_cutoff))
    scoring = written("scoring", settled_cohort(members, payments, logs, score_month, log_cutoff))
    with MD.timed("monthly model training"):
        model = fit_or_constant(training, c, tol, seed)
    if isinstance(model, PipelineModel):
        model.write().save(os.path.join(folder, "model"))
    scores = written("scores", with_probability(model, scoring).select(
        "msno", "is_churn", F.col("p1").alias("probability"), F.col("pred").alias("prediction")))
    log.warning("cohort %s: F1 %.4f, written to %s", score_month, MD.f1_of(scores.withColumnRenamed("prediction", "pred"))["f1"], folder)
    return folder


def monthly_release_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **settings) -> DataFrame:
    """The newest cohort's churn scores after :func:`refresh_release`.  Without ``out_dir``
    the run is written to the shared scratch folder."""
    folder = refresh_release(spark, tables_dir, out_dir or scratch_dir(spark, "release"), **settings)
    return spark.read.parquet(os.path.join(folder, "scores"))
