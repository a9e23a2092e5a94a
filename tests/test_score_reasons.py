"""What each input adds to a churn score, and how scores change with more training users."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from churnlab.operators import models as MD
from churnlab.plans import models, monitoring


def users(spark, n=60, seed=5):
    """Made-up members; those of city 1 and those who listen little churn more often."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        row = {"msno": f"u{i}", **{name: float(draw.randint(0, 9)) for name in MD.COHORT_SCALED},
               **{name: draw.randint(0, 1) for name in MD.COHORT_PASSTHROUGH}, "city": draw.choice([1, 4, 13])}
        row["is_churn"] = int(draw.random() < (0.7 if row["city"] == 1 else 0.2) + (row["avg_num_unq"] < 3) * 0.2)
        rows.append(row)
    rows[7]["bd"] = None
    kinds = ", ".join(f"{name} {'double' if name in MD.COHORT_SCALED else 'int'}" for name in MD.COHORT_FEATURES)
    return spark.createDataFrame([[r["msno"], *(r[name] for name in MD.COHORT_FEATURES), r["is_churn"]] for r in rows],
                                 f"msno string, {kinds}, is_churn int")


def test_reasons_add_up_and_tell_what_a_change_would_do(spark):
    rows = users(spark).cache()
    model = MD.fit_cohort_model(MD.prepare_cohort(rows), 1.0, 1e-6, 1)
    found = defaultdict(dict)
    for r in MD.score_reasons(model, rows).collect():
        found[r.msno][r.feature] = r
    assert len(found) == 60 and all(list(sorted(f)) == sorted(MD.COHORT_FEATURES) for f in found.values())

    log_odds = {name: next(iter(f.values())).log_odds for name, f in found.items()}
    mean = sum(log_odds.values()) / len(log_odds)
    for name, reasons in found.items():
        assert sum(r.contribution for r in reasons.values()) == pytest.approx(log_odds[name] - mean, abs=1e-9)
        order = sorted(reasons.values(), key=lambda r: (-r.contribution, MD.COHORT_FEATURES.index(r.feature)))
        assert [r["rank"] for r in order] == list(range(1, 61))
    for feature in MD.COHORT_FEATURES:
        assert sum(f[feature].contribution for f in found.values()) == pytest.approx(0, abs=1e-9)
    assert found["u7"]["bd"].value is None

    # Give everyone the value of user 0, one input at a time, and score them again.
    for feature in ("city", "avg_num_unq", "payment_method_id_3"):
        same = rows.withColumn(feature, F.lit(found["u0"][feature].value).cast(rows.schema[feature].dataType))
        for r in monitoring.with_probability(model, same).select("msno", "p1").collect():
            change = found["u0"][feature].contribution - found[r.msno][feature].contribution
            assert math.log(r.p1 / (1 - r.p1)) == pytest.approx(log_odds[r.msno] + change, abs=1e-6)


def test_reasons_of_no_one(spark):
    rows = users(spark)
    model = MD.fit_cohort_model(MD.prepare_cohort(rows), 1.0, 1e-4, 1)
    assert MD.score_reasons(model, rows.limit(0)).collect() == []


def test_reasons_explain_the_risk_list(spark, mid_dir):
    risks = {r.msno: r.probability for r in monitoring.expiring_member_risk_list(spark, mid_dir).collect() if r.probability is not None}
    reasons = monitoring.churn_score_reasons(spark, mid_dir).filter("rank = 1").collect()
    assert {r.msno for r in reasons} == set(risks)
    assert all(1 / (1 + math.exp(-r.log_odds)) == pytest.approx(risks[r.msno], abs=1e-6) for r in reasons)


def test_scaling_curve(spark, mid_dir):
    rows = models.training_scaling_curve(spark, mid_dir, (1, 30, 100)).collect()
    cohort = models.cohort_rows(spark, mid_dir)
    train, test = (cohort.filter(F.col("split") == name).count() for name in ("train", "test"))
    assert [r.train_users for r in rows] == [math.ceil(train * p / 100) for p in (1, 30, 100)]
    assert rows[-1].train_churned == cohort.filter("split = 'train' and is_churn = 1").count()
    assert {r.test_users for r in rows} == {test} and all(r.train_seconds >= 0 for r in rows)
    assert all((r.f1 is None) == (r.train_churned in (0, r.train_users)) for r in rows)
    # All users make the model of the training job.
    whole = MD.f1_of(models.logistic_training_job(spark, mid_dir).withColumnRenamed("prediction", "pred"))
    assert (rows[-1].precision, rows[-1].recall, rows[-1].f1) == pytest.approx((whole["precision"], whole["recall"], whole["f1"]))
