"""Model stages and fits: scaler statistics, save and load, a NumPy check
of the penalised logistic fit, and GLM aliasing."""

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from churnlab.operators import models as MD
from churnlab.operators.ml_stages import PopulationScaler


def test_population_scaler_and_round_trip(spark, tmp_out):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (6.0, 5.0)], "a double, b double")
    model = Pipeline(stages=[PopulationScaler(inputCols=["a", "b"], outputCols=["az", "bz"])]).fit(df)
    path = f"{tmp_out}/scaler"
    model.write().save(path)
    out = PipelineModel.load(path).transform(df).select("az", "bz").collect()
    a = np.array([1.0, 2.0, 3.0, 6.0])
    assert np.allclose([r.az for r in out], (a - a.mean()) / a.std())
    assert all(r.bz == 0.0 for r in out)


def _newton_logistic(x, y, lam, iters=50):
    """Mean log-loss plus lam/2 |w|^2 (intercept unpenalised), by Newton steps."""
    n, k = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(k + 1)
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        reg = np.r_[lam * w[:k], 0.0]
        g = xb.T @ (p - y) / n + reg
        h = (xb.T * (p * (1 - p))) @ xb / n + np.diag(np.r_[[lam] * k, 0.0])
        w -= np.linalg.solve(h, g)
    return w


def test_logistic_matches_newton(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 3))
    y = (x @ np.array([1.0, -2.0, 0.5]) + rng.normal(size=300) > 0).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(x, y)],
                               "a double, b double, c double, is_churn int")
    data = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    c_value = 2.0
    model = MD.logistic(c_value, 300, tol=1e-10, max_iter=500).fit(data)
    w = _newton_logistic(x, y, 1.0 / (c_value * 300))
    assert np.allclose(model.coefficients.toArray(), w[:3], atol=1e-4)
    assert abs(model.intercept - w[3]) < 1e-4


def test_glm_reports_aliased_columns_as_null(spark):
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(200):
        a = float(rng.normal())
        rows.append((a, 2 * a, 1.0, int(rng.random() < 1 / (1 + np.exp(-a)))))
    df = spark.createDataFrame(rows, "a double, a2 double, one double, is_churn int")
    table, report = MD.glm_inference(df, ["a", "a2", "one"])
    got = {r.term: r for r in table.collect()}
    assert got["a"].estimate is not None and got["a"].std_error > 0
    assert got["a2"].estimate is None and got["one"].estimate is None
    assert set(report["aliased"]) == {"a2", "one"}


def test_folds_are_balanced_and_cover_users(spark):
    rows = spark.createDataFrame([(f"u{i}", int(i % 4 == 0)) for i in range(90)],
                                 "msno string, is_churn int")
    out = MD.assign_folds(rows, 3, 9).collect()
    assert len({r.msno for r in out}) == 90
    per = {}
    for r in out:
        per[(r.fold, r.is_churn)] = per.get((r.fold, r.is_churn), 0) + 1
    for cls in (0, 1):
        sizes = [v for (f, c), v in per.items() if c == cls]
        assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1


def test_glm_matches_numpy_irls(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 2))
    p = 1 / (1 + np.exp(-(0.3 + x @ np.array([1.2, -0.7]))))
    y = (rng.random(400) < p).astype(float)
    df = spark.createDataFrame([(float(a), float(b), int(t)) for (a, b), t in zip(x, y)],
                               "a double, b double, is_churn int")
    table, _ = MD.glm_inference(df, ["a", "b"])
    got = {r.term: r for r in table.collect()}
    xb = np.hstack([np.ones((400, 1)), x])
    w = np.zeros(3)
    for _ in range(30):
        mu = 1 / (1 + np.exp(-xb @ w))
        h = (xb.T * (mu * (1 - mu))) @ xb
        w += np.linalg.solve(h, xb.T @ (y - mu))
    mu = 1 / (1 + np.exp(-xb @ w))
    se = np.sqrt(np.diag(np.linalg.inv((xb.T * (mu * (1 - mu))) @ xb)))
    for term, est, s in zip(["(Intercept)", "a", "b"], w, se):
        assert abs(got[term].estimate - est) < 1e-6
        assert abs(got[term].std_error - s) < 1e-6
