"""Spells, survival and the monthly panel on hand-worked users, all made up."""

import datetime as dt

import pytest

from churnlab import schemas
from churnlab.operators import labels, memberships as MS
from churnlab.plans import memberships as jobs
from churnlab.plans.context import Tables
from tests.helpers import diff_rows, duck


def payment(msno, paid, expires, amount=100.0, cancel=0, auto=1):
    return (msno, 41, 30, 120.0, amount, auto, paid, expires, cancel)


PAYMENTS = [
    # Renews 29 days after the expiry, then comes back after 30.
    payment("gaps", 20160101, 20160131), payment("gaps", 20160229, 20160330), payment("gaps", 20160429, 20160529),
    # A short payment inside a long one, twice the same row, and two payments on a day.
    payment("overlaps", 20160101, 20161231), payment("overlaps", 20160301, 20160331), payment("overlaps", 20160301, 20160331),
    payment("overlaps", 20170115, 20170215, 60.0), payment("overlaps", 20170115, 20170315, 40.0),
    # Still runs, beyond the day of the report.
    payment("open", 20170301, 20170401),
    # Nothing that counts: cancelled, expired when paid, paid too late, an impossible day.
    payment("none", 20160101, 20160131, cancel=1), payment("none", 20160105, 19700101), payment("none", 20170401, 20170501),
    payment("none", 20170230, 20170330),
]


@pytest.fixture(scope="module")
def payments(spark):
    return spark.createDataFrame(PAYMENTS, schemas.PAYMENT_TXNS).repartition(3)


def test_spells(payments):
    day = dt.date
    got = sorted(map(tuple, MS.membership_spells(payments).collect()))
    assert got == [
        ("gaps", 1, day(2016, 1, 1), day(2016, 3, 30), 89, 2, 200.0, 1),
        ("gaps", 2, day(2016, 4, 29), day(2016, 5, 29), 30, 1, 100.0, 1),
        ("open", 1, day(2017, 3, 1), day(2017, 4, 1), 31, 1, 100.0, 0),
        ("overlaps", 1, day(2016, 1, 1), day(2017, 3, 15), 439, 4, 300.0, 0),
    ]


def test_survival_by_hand(spark, payments):
    members = spark.createDataFrame([("gaps", 1, 30, None, 7, 20150101), ("open", 1, 30, None, 9, 20150101)], schemas.MEMBERS)
    got = {(r.segment, r.day): (r.at_risk, r.ended, r.survival) for r in MS.membership_survival_curve(payments, members).collect()}
    # Lasted 30 and 89 days and ended; 30 and 439 days and still run.
    assert got == {("all", 30): (4, 1, 0.75), ("all", 89): (2, 1, 0.375), ("7", 30): (2, 1, 0.5), ("7", 89): (1, 1, 0.0)}


def test_panel_labels_agree_with_single_months(spark, small_dir):
    source = Tables(spark, small_dir).payments
    panel = MS.grace_period_panel(source).select("target_month", "msno", "is_churn").collect()
    for month in (201601, 201607, 201612, 201702):
        single = labels.grace_period_labels(source, month).collect()
        assert sorted((r.msno, r.is_churn) for r in panel if r.target_month == month) == sorted(map(tuple, single))


def test_panel_features_are_known_before_the_month(spark, payments):
    members = spark.createDataFrame([("gaps", 5, 30, None, 7, 20160110), ("gaps", 4, 31, None, 9, 20160110)], schemas.MEMBERS)
    logs = [("gaps", 20160229, 1, 0, 0, 0, 0, 5, 1.0), ("gaps", 20160201, 2, 0, 0, 0, 0, 6, 1.0), ("gaps", 20160301, 9, 9, 9, 9, 9, 9, 9.0)]
    logs = spark.createDataFrame(logs, schemas.USER_LOGS)
    march, = MS.rolling_churn_panel(payments, logs, members, (201603,)).filter("msno = 'gaps'").collect()
    assert march.asDict() == {
        "target_month": 201603, "msno": "gaps", "is_churn": 1, "expire_date": 20160330, "city": 4, "bd": 31, "registration_length": 51,
        "payment_rows": 2, "feature_autorenew": 1, "feature_discount_mean": 20.0, "log_rows": 2,
        "avg_num_25": 1, "avg_num_50": 0, "avg_num_75": 0, "avg_num_985": 0, "avg_num_unq": 5,
        "sum_num_25": 3, "sum_num_50": 0, "sum_num_75": 0, "sum_num_985": 0, "sum_num_unq": 11}
    # In May the payment of 29 April counts, and the log of 1 March.
    may, = MS.rolling_churn_panel(payments, logs, members, (201605,)).filter("msno = 'gaps'").collect()
    assert (may.payment_rows, may.log_rows, may.sum_num_25, may.is_churn) == (3, 3, 12, 1)


def test_later_rows_change_labels_only(spark, payments):
    later = payments.unionByName(spark.createDataFrame([payment("gaps", 20160415, 20160515, 1.0, auto=0)], schemas.PAYMENT_TXNS))
    empty = spark.createDataFrame([], schemas.USER_LOGS), spark.createDataFrame([], schemas.MEMBERS)
    before, after = (MS.rolling_churn_panel(p, *empty, (201603,)).filter("msno = 'gaps'").first().asDict() for p in (payments, later))
    assert (before.pop("is_churn"), after.pop("is_churn")) == (1, 0) and before == after


def test_revenue_by_hand(spark):
    payments = [payment("a", 20150110, 20150209, 100.0), payment("a", 20150210, 20150311, 150.0),  # dearer, then gone in March
                payment("a", 20150405, 20150505, 90.0),  # and back
                payment("b", 20150201, 20150601, 60.0), payment("b", 20150401, 20150401, 60.0, cancel=1),
                payment("b", 20150201, 20150601, 60.0)]  # a repeated row
    rows = MS.monthly_recurring_revenue(spark.createDataFrame(payments, schemas.PAYMENT_TXNS), 201501, 201505).orderBy("month").collect()
    assert [tuple(r) for r in rows] == [
        (201501, 1, 100.0, 1, 100.0, 0, 0.0, 0.0, 0.0, 0, 0.0),
        (201502, 2, 210.0, 1, 60.0, 0, 0.0, 50.0, 0.0, 0, 0.0),
        (201503, 1, 60.0, 0, 0.0, 0, 0.0, 0.0, 0.0, 1, 150.0),
        (201504, 1, 90.0, 0, 0.0, 1, 90.0, 0.0, 0.0, 1, 60.0),
        (201505, 0, 0.0, 0, 0.0, 0, 0.0, 0.0, 0.0, 1, 90.0)]


@pytest.mark.parametrize("job,sql", [
    (jobs.membership_spells, MS.MEMBERSHIP_SPELLS_SQL), (jobs.membership_survival_curve, MS.MEMBERSHIP_SURVIVAL_CURVE_SQL),
    (jobs.rolling_churn_panel, MS.ROLLING_CHURN_PANEL_SQL), (jobs.monthly_recurring_revenue, MS.MONTHLY_RECURRING_REVENUE_SQL)],
    ids=["spells", "survival", "panel", "revenue"])
def test_matches_result_sql(spark, small_dir, job, sql):
    difference = diff_rows(map(tuple, job(spark, small_dir).collect()), duck(small_dir).execute(sql).fetchall())
    assert difference is None, difference
