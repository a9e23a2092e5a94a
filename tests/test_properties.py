"""Laws of the sampling, labelling and sequence operators, checked on the
sample tables and on small generated histories."""

import random
from pyspark.sql import functions as F

from churnlab import schemas
from churnlab.functions.dates import py_date
from churnlab.operators import labels as L
from churnlab.operators import sampling as S
from churnlab.plans.context import Tables


def test_holdout_split_sizes_disjoint_and_stable(spark, small_dir):
    t = Tables(spark, small_dir)
    a = {r.msno: r.split for r in S.user_holdout_split(t.labels, t.members, 7).collect()}
    n = t.labels.join(t.members.select("msno"), "msno", "left_semi").count()
    train, val, test = S.holdout_sizes(n)
    counts = {s: sum(1 for v in a.values() if v == s) for s in ("train", "val", "test")}
    assert len(a) == n and counts == {"train": train, "val": val, "test": test}
    shuffled = t.labels.repartition(7, "is_churn")
    b = {r.msno: r.split for r in S.user_holdout_split(shuffled, t.members, 7).collect()}
    assert a == b


def test_undersample_keeps_minority_and_draws_exactly(spark, small_dir):
    labels = Tables(spark, small_dir).labels
    counts = S.class_counts(labels)
    minority = min(counts, key=lambda k: (counts[k], k))
    kept = S.undersampled_user_set(labels, 1.0, 3).collect()
    assert len({r.msno for r in kept}) == len(kept)
    assert sum(1 for r in kept if r.is_churn == minority) == counts[minority]
    assert len(kept) == 2 * min(counts.values())


def test_oversample_count_and_rows(spark):
    rows = spark.createDataFrame([(f"u{i}", 0 if i < 10 else 1) for i in range(14)],
                                 "msno string, is_churn int")
    out = S.oversample_minority(rows, 5).collect()
    assert sum(1 for r in out if r.is_churn == 0) == 10
    ones = [r.msno for r in out if r.is_churn == 1]
    assert len(ones) == round(10 / 3) and set(ones) <= {"u10", "u11", "u12", "u13"}


def test_sample_is_sub_multiset_and_repeatable(spark, small_dir):
    logs = Tables(spark, small_dir).logs
    a = S.five_percent_log_sample(logs, 0.05, 11)
    b = S.five_percent_log_sample(logs.repartition(5), 0.05, 11)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.exceptAll(logs).count() == 0
    n, k = logs.count(), a.count()
    assert 0.02 * n < k < 0.08 * n


def _brute_grace(rows, t_start=20170201, t_end=20170228, grace=30):
    """Plain per-user loop over sorted payments, written from the rule."""
    out = {}
    users = {r[0] for r in rows}
    for u in users:
        live = sorted([r for r in rows if r[0] == u and r[8] == 0], key=lambda r: (r[6], r[7]))
        anchors = [r for r in live if t_start <= r[7] <= t_end and r[6] < t_start]
        if not anchors:
            continue
        a = anchors[-1]
        renewed = any(r[6] >= a[6] and r[7] > a[7]
                      and (py_date(r[6]) - py_date(a[7])).days < grace for r in live)
        out[u] = 0 if renewed else 1
    return out


def test_grace_labels_match_a_sequential_scan(spark):
    rnd = random.Random(1)
    days = [20161201 + d for d in range(0, 31)] + [20170101 + d for d in range(31)] + \
           [20170201 + d for d in range(28)] + [20170301 + d for d in range(31)]
    rows = []
    for u in range(60):
        for _ in range(rnd.randint(1, 5)):
            td = rnd.choice(days)
            exp = rnd.choice(days)
            rows.append((f"u{u}", 41, 30, 149.0, 149.0, 0, td, exp, int(rnd.random() < 0.2)))
    df = spark.createDataFrame(rows, schemas.PAYMENT_TXNS)
    got = {r.msno: r.is_churn for r in L.grace_period_labels(df).collect()}
    assert got == _brute_grace(rows)


def test_exact_quantiles_of_one_large_and_many_small_groups(spark):
    import numpy as np
    from churnlab.functions import quantiles as Q
    rng = np.random.default_rng(3)
    groups = {"big": rng.normal(size=100_000).round(3) * 1e3,  # rounding makes many ties
              None: np.array([5.0, 1.0, 3.0]), "one": np.array([-2.5]), "wide": np.array([-1e300, 0.0, -0.5, 1e300]),
              **{f"g{i}": rng.integers(-50, 50, size=i + 1).astype(float) for i in range(40)}}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("one", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}
    got = {r.g: r for r in Q.exact_quantiles(df, ["g"], "v", probs).collect()}
    assert set(got) == set(groups)
    for g, data in groups.items():
        assert got[g].n == len(data)
        for name, p in probs.items():
            assert np.isclose(got[g][name], np.quantile(data, p), rtol=1e-9, atol=1e-9)


def test_no_window_sorts_a_whole_group(spark):
    """Of 20,000 different values in one group, no window partition gets over a tenth."""
    from churnlab.functions.ranking import running_totals
    df = spark.range(20_000).select((F.col("id") % 1).alias("g"), F.col("id").alias("v"), F.lit(1).alias("n"))
    plan = running_totals(df, ["g"], "v", ["n"])._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(g#" in plan and "_class#" in plan
    classes = df.groupBy(F.floor(F.log2(1 + F.col("v")) * 256)).count()
    assert classes.agg(F.max("count")).first()[0] < 2_000


def _scan_gaps(rows, policy):
    """Sequential scan of each user's payments in full order."""
    out = []
    by_user = {}
    for r in rows:
        by_user.setdefault(r[0], []).append(r)
    for user_rows in by_user.values():
        ordered = sorted(user_rows, key=lambda r: (r[6], r[7], r[1], r[2], r[3], r[4], r[5], r[8]))
        prev = None
        for r in ordered:
            if prev is None:
                dt = de = None
            else:
                dt = (py_date(r[6]) - py_date(prev[6])).days
                de = (py_date(r[7]) - py_date(prev[7])).days
                if policy == "null":
                    dt = dt if dt >= 1 else None
                    de = de if de >= 1 else None
                else:
                    dt, de = max(dt, 0), max(de, 0)
            out.append((*r, dt, de))
            prev = r
    return sorted(out, key=repr)


def test_payment_gaps_match_a_sequential_scan(spark):
    from churnlab.operators.features import payment_gaps
    rnd = random.Random(5)
    days = [20170101 + d for d in range(10)]
    rows = []
    for u in range(40):
        for _ in range(rnd.randint(1, 8)):
            r = (f"u{u}", rnd.choice([36, 41]), 30, 149.0, rnd.choice([149.0, 0.0]), 0,
                 rnd.choice(days), rnd.choice(days + [20170301]), rnd.choice([0, 1]))
            rows.append(r)
            if rnd.random() < 0.2:
                rows.append(r)  # an exact copy
    df = spark.createDataFrame(rows, schemas.PAYMENT_TXNS)
    for policy in ("null", "zero"):
        got = sorted((tuple(r) for r in payment_gaps(df, policy).collect()), key=repr)
        assert got == _scan_gaps(rows, policy), policy


def test_new_label_views_agree_with_the_labels(spark, mid_dir):
    payments = Tables(spark, mid_dir).payments
    grace = {r.grace_days: r for r in L.grace_period_sensitivity(payments).collect()}
    labels = L.grace_period_labels(payments)
    assert grace[30].users == labels.count()
    assert grace[30].churned == labels.filter("is_churn = 1").count()
    assert [grace[g].churned for g in sorted(grace)] == sorted(grace[g].churned for g in grace)[::-1]
    monthly = {r.target_month: r for r in L.monthly_churn_rate(payments).collect()}
    cal = L.calendar_churn_labels(payments)
    assert monthly[201702].users == cal.count()
    assert monthly[201702].churned == cal.filter("is_churn = 1").count()


def test_approximate_quantiles_meet_their_rank_bound(spark, mid_dir):
    import numpy as np
    from churnlab.operators.stats import approx_listening_quantiles
    logs = Tables(spark, mid_dir).logs
    frame = logs.toPandas()
    n = len(frame)
    for r in approx_listening_quantiles(logs).collect():
        col = np.sort(frame[r.measure].to_numpy(dtype=float))
        assert r.value in set(col)
        below = np.searchsorted(col, r.value, side="left")
        upto = np.searchsorted(col, r.value, side="right")
        target = r.q * n
        assert below - 0.001 * n <= target <= upto + 0.001 * n, (r.measure, r.q)


def test_daily_active_users_within_bound(spark, mid_dir):
    from churnlab.operators.stats import approx_daily_active_users
    logs = Tables(spark, mid_dir).logs
    exact = {r.day: r.n for r in logs.groupBy(F.try_to_date(F.col("date").cast("string"),
                                                            "yyyyMMdd").alias("day"))
             .agg(F.count_distinct("msno").alias("n")).collect()}
    for r in approx_daily_active_users(logs).collect():
        e = exact[r.day]
        if e < 100:
            assert r.active_users == e
        else:
            assert abs(r.active_users - e) <= 0.05 * e
