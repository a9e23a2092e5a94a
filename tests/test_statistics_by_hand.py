"""Statistics on a handful of users, made up for the tests and worked out by hand."""

import math

import pytest

from churnlab import schemas
from churnlab.operators import stats as ST


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([("a", 1), ("b", 0), ("c", 0), ("d", 0)], schemas.CHURN_LABELS)


def log(user, day, songs):
    return (user, day, 0, 0, 0, 0, 0, songs, 60.0)


def test_churn_rate_by_activity(spark, labels):
    logs = [log("a", 20170101, 1), log("b", 20170101, 1), log("b", 20170101, 1), log("c", 20170102, 1), log("x", 20170101, 1)]
    got = {r.log_rows: r for r in ST.churn_rate_by_activity(spark.createDataFrame(logs, schemas.USER_LOGS), labels).collect()}
    assert {k: (r.users, r.churned, r.churn_pct) for k, r in got.items()} == {1: (2, 1, 50.0), 2: (1, 0, 0.0)}
    # One of two: the exact 95% bounds solve p^2 = 0.025 and (1 - p)^2 = 0.025.
    assert got[1].lower_pct == pytest.approx(100 * (1 - math.sqrt(0.975))) and got[1].upper_pct == pytest.approx(100 * math.sqrt(0.975))
    assert (got[2].lower_pct, got[2].upper_pct) == pytest.approx((0.0, 97.5))


def test_churn_rate_by_usual_behaviour(spark, labels):
    def pay(user, method, auto, day):
        return (user, method, 30, 1.0, 1.0, auto, day, 20170301, 0)
    payments = [pay("a", 7, 1, 20170102), pay("a", 5, 1, 20170101), pay("b", 5, 0, 20170101), pay("b", 7, 0, 20170102),
                pay("b", 7, 1, 20170103), pay("x", 5, 1, 20170101)]
    got = {(r.behaviour, r.value): (r.users, r.churned) for r in ST.churn_rate_by_usual_behaviour(
        spark.createDataFrame(payments, schemas.PAYMENT_TXNS), labels).collect()}
    # a used 5 and 7 once each, and 5 first; b mostly used 7.
    assert got == {("method", 5): (1, 1), ("method", 7): (1, 0), ("auto_renew", 1): (1, 1), ("auto_renew", 0): (1, 0),
                   ("cancel", 0): (2, 1), ("plan_days", 30): (2, 1)}


def member(user, age, gender=None, via=7, city=1):
    return (user, city, age, gender, via, 20160101)


def test_male_share(spark):
    members = [member("a", 1, " Male"), member("b", 1, "female"), member("c", 1, "male"), member("d", 1, ""), member("e", 1),
               member("f", 1, "male", via=13), member("g", 1, "female", city=4)]
    got = {(r.city, r.registered_via): (r.male, r.female, r.male_pct) for r in ST.male_share_by_city_method(
        spark.createDataFrame(members, schemas.MEMBERS)).collect()}
    assert got == {(1, 7): (2, 1, pytest.approx(200 / 3)), (4, 7): (0, 1, 0.0)}


def test_rank_sum(spark, labels):
    members = spark.createDataFrame([member("a", 20), member("b", 20), member("c", 30), member("d", 40)], schemas.MEMBERS)
    row, = ST.age_rank_sum_test(members, labels).collect()
    # a shares ranks 1 and 2 with b: W = 1.5 - 1; its mean is 1.5 and its variance 1 * 3 / 12 * (5 - 6 / 12).
    z = (0.5 - 1.5 + 0.5) / math.sqrt(3 / 12 * (5 - 6 / 12))
    assert (row.n_churned, row.n_retained, row.w) == (1, 3, 0.5)
    assert row.z == pytest.approx(z) and row.p_value == pytest.approx(0.5 * math.erfc(-z / math.sqrt(2)))


def test_user_behaviour(spark, labels):
    logs = spark.createDataFrame([log("a", 20170101, 1), log("a", 20170102, 2), log("a", 20170103, 9), log("b", 20170101, 4), log("b", 20170102, 7)], schemas.USER_LOGS)
    payments = spark.createDataFrame([("a", 1, 30, 9.0, 5.0, 1, 20170101, 20170201, 0), ("a", 1, 90, 9.0, 6.0, 1, 20170101, 20170201, 0)], schemas.PAYMENT_TXNS)
    got = {r.msno: tuple(r)[1:] for r in ST.user_behaviour_by_class(labels, logs, payments).collect()}
    assert got == {"a": (1, 3, 4.0, 2.0, 60.0, 60.0, 11.0, 60.0), "b": (0, 2, 5.5, 5.5, 60.0, 60.0, None, None),
                   "c": (0, 0, None, None, None, None, None, None), "d": (0, 0, None, None, None, None, None, None)}
