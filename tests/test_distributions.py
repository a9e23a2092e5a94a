"""Densities, drift between two tables and plausible rows, on rows made up for the tests."""

import math

import numpy as np
import pytest

from churnlab import schemas
from churnlab.operators import stats as ST
from churnlab.operators.stats_sql import PLAUSIBLE_ROWS_EXPORT_SQL
from churnlab.plans import stats as jobs
from churnlab.plans.context import Tables
from tests.helpers import diff_rows, duck


def test_density_takes_its_bandwidth_from_the_data(spark):
    data = {"a": [1, 1, 2, 7, 30], "b": [-4, 9]}
    rows = [(g, v) for g, values in data.items() for v in values] + [("same", 5), ("same", 5), ("one", 5)]
    got = ST.gaussian_density(spark.createDataFrame(rows, "g string, v int"), ["g"], "v").collect()
    assert {r.g for r in got} == set(data) and len(got) == 2 * 512
    for g, values in data.items():
        h = np.std(values, ddof=1) * len(values) ** -0.2
        grid = np.linspace(min(values) - 3 * h, max(values) + 3 * h, 512)
        expected = [sum(math.exp(-((x - v) / h) ** 2 / 2) for v in values) / (len(values) * h * math.sqrt(2 * math.pi)) for x in grid]
        mine = sorted((r.point, r.x, r.density) for r in got if r.g == g)
        assert np.allclose([x for _, x, _ in mine], grid) and np.allclose([d for *_, d in mine], expected)


def test_tenure_density(spark):
    labels = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1), ("no member", 1)], schemas.CHURN_LABELS)
    members = spark.createDataFrame([(u, 1, 30, None, 7, 20160101) for u in "abc"], schemas.MEMBERS)
    paid = [("a", 20160111, 20160210), ("b", 20151222, 20160201), ("c", 20160101, 20190301), ("no member", 20160101, 20160102)]
    payments = spark.createDataFrame([(u, 1, 30, 1.0, 1.0, 1, day, expires, 0) for u, day, expires in paid], schemas.PAYMENT_TXNS)
    spans = {}
    for r in ST.tenure_density_by_class(labels, members, payments).collect():
        spans.setdefault(r.measure, []).append(r.x)
    # 30 and 41 days of membership, as 1,155 are too many; first paid 10 days after, 10 before, or with the registration.
    h = np.std([30, 41], ddof=1) * 2 ** -0.2
    assert (min(spans["membership_days"]), max(spans["membership_days"])) == pytest.approx((30 - 3 * h, 41 + 3 * h))
    h = np.std([10, -10, 0], ddof=1) * 3 ** -0.2
    assert (min(spans["register_member_sub"]), max(spans["register_member_sub"])) == pytest.approx((-10 - 3 * h, 10 + 3 * h))


def test_drift_finds_the_largest_gap(spark):
    training = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([2.0, 5.0],), ([4.0, 5.0],)], "inputs array<double>")
    incoming = spark.createDataFrame([([2.0, 6.0],), ([9.0, 6.0],)], "inputs array<double>")
    got = [tuple(r) for r in ST.input_drift(training, incoming, ["x", "y"]).orderBy("position").collect()]
    # At or below 4: all of the training rows, half of the others.
    assert got == [(1, "x", 4, 2, 2.25, 5.5, 0.5), (2, "y", 4, 2, 5.0, 6.0, 1.0)]
    got = [tuple(r) for r in ST.input_drift(training, incoming.limit(0), ["x", "y"]).orderBy("position").collect()]
    assert got == [(1, "x", 4, 0, 2.25, None, None), (2, "y", 4, 0, 5.0, None, None)]
    got = ST.input_drift(training.limit(0), incoming.limit(0), ["x", "y"]).collect()
    assert sorted(map(tuple, got)) == [(1, "x", 0, 0, None, None, None), (2, "y", 0, 0, None, None, None)]


def test_plausible_rows(spark, small_dir):
    rows = jobs.plausible_rows_export(spark, small_dir)
    expected = duck(small_dir).execute(PLAUSIBLE_ROWS_EXPORT_SQL)
    assert [d[0] for d in expected.description] == rows.columns
    assert diff_rows(map(tuple, rows.collect()), expected.fetchall()) is None
    t = Tables(spark, small_dir)
    counts = {r.rule: r.n for r in ST.outlier_counts(t.members, t.logs).collect()}
    assert {r.source: r["count"] for r in rows.groupBy("source").count().collect()} == {
        "members": counts["age_kept"], "user_logs": counts["secs_kept"]}
