"""One small test per decision on an edge of the rules.  All rows are made
up for the tests."""

import numpy as np
import pytest

from churnlab import schemas
from churnlab.functions import aggregates as A
from churnlab.functions.binomial import clopper_pearson
from churnlab.operators import features as FT
from churnlab.operators import labels as L
from churnlab.operators.stats import usual_behaviour


def _tx(spark, rows):
    return spark.createDataFrame(rows, schemas.PAYMENT_TXNS)


def _row(user, paid_on, expires, cancel=0, method=41, days=30, listed=149.0, paid=149.0, auto=0):
    return (user, method, days, listed, paid, auto, paid_on, expires, cancel)


@pytest.mark.parametrize("renew_on,churn", [(20170311, 0), (20170312, 1)])
def test_grace_day_29_renews_day_30_churns(spark, renew_on, churn):
    rows = [_row("u", 20170110, 20170210), _row("u", renew_on, 20170411)]
    got = L.grace_period_labels(_tx(spark, rows)).collect()
    assert [(r.msno, r.is_churn) for r in got] == [("u", churn)]


def test_grace_cancelled_or_not_extending_next_row_churns(spark):
    rows = [_row("a", 20170110, 20170210), _row("a", 20170215, 20170411, cancel=1),
            _row("b", 20170110, 20170210), _row("b", 20170215, 20170209),
            _row("c", 20170110, 20170210), _row("c", 20170215, 20170411),
            _row("c", 20170220, 20170225, cancel=1)]
    got = {r.msno: r.is_churn for r in L.grace_period_labels(_tx(spark, rows)).collect()}
    assert got == {"a": 1, "b": 1, "c": 0}


def test_calendar_cancelled_expiry_is_in_cohort(spark):
    rows = [_row("u", 20170101, 20170215, cancel=1)]
    assert [tuple(r) for r in L.calendar_churn_labels(_tx(spark, rows)).collect()] == [("u", 1)]


def test_activity_cohort_first_log_on_cutoff_kept(spark):
    logs = spark.createDataFrame([("u", 20160301, 1, 1, 1, 1, 1, 1, 1.0),
                                  ("v", 20160302, 1, 1, 1, 1, 1, 1, 1.0)], schemas.USER_LOGS)
    assert [r.msno for r in L.activity_history_cohort(logs).collect()] == ["u"]


def test_first_gap_is_per_user(spark):
    rows = [_row("a", 20170101, 20170131), _row("a", 20170201, 20170303),
            _row("b", 20170401, 20170501)]
    got = {(r.msno, r.transaction_date): r.d_transaction
           for r in FT.transaction_row_features(_tx(spark, rows)).collect()}
    assert got[("b", 20170401)] is None and got[("a", 20170201)] == 31


def test_price_per_day_with_zero_plan_days(spark):
    rows = [_row("a", 20170101, 20170131, days=0, paid=149.0),
            _row("b", 20170101, 20170131, days=0, paid=0.0)]
    got = {r.msno: r.amtperday for r in FT.transaction_row_features(_tx(spark, rows)).collect()}
    assert got == {"a": 0.0, "b": None}


def test_price_repair_infers_plan_days(spark):
    rows = [_row("a", 20170101, 20170131, days=0, listed=0.0, paid=149.0)]
    r = FT.plan_price_repair(_tx(spark, rows)).first()
    assert (r.plan_list_price, r.payment_plan_days, r.discount_amount, r.repaired) == (149.0, 30, 0.0, 1)


def test_single_payment_features(spark):
    rows = [_row("a", 20170101, 20170131)]
    r = FT.transaction_features(_tx(spark, rows)).first()
    assert r.length_std == 0.0 and r.plan_list_price_std is None
    assert r.membership_days == 30


def test_mode_ties(spark):
    rows = [_row("a", 20170101 + i, 20170131, method=m) for i, m in enumerate([41, 36, 36, 41])]
    df = _tx(spark, rows)
    assert df.agg(A.most_common("payment_method_id")).first()[0] == 36
    first_seen = {r.behaviour: r.value for r in usual_behaviour(df).collect()}
    assert first_seen["method"] == 41


def test_always_free_does_not_vary(spark):
    rows = [_row("a", 20170101 + i, 20170131, paid=0.0) for i in range(3)]
    r = FT.transaction_features(_tx(spark, rows)).first()
    assert r.free_binary_has == 0 and r.free_mean == 1.0


def test_clopper_pearson_known_values():
    lo, up = clopper_pearson(np.array([3, 1, 0]), np.array([6, 10, 10]))
    assert np.allclose(lo, [0.118117, 0.002529, 0.0], atol=1e-6)
    assert np.allclose(up, [0.881883, 0.445016, 0.308497], atol=1e-6)
