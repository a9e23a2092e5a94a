"""The subscribers' stories through the labels and the cohort table."""

from churnlab.operators.cohort import cohort_feature_rows
from churnlab.operators.labels import calendar_churn_labels, grace_period_labels
from tests import fixtures


def test_cohort_table(spark):
    members, payments, logs = fixtures.frames(spark)
    rows = {r.msno: r for r in cohort_feature_rows(members, payments, logs).collect()}
    assert set(rows) == set(fixtures.EXPECTED_COHORT)
    for user, (reg, auto, disc, churn, avgs, sums, flags) in fixtures.EXPECTED_COHORT.items():
        r = rows[user]
        assert r.registration_length == reg
        assert r.feature_autorenew == auto
        assert abs(r.feature_discount_mean - disc) < 1e-9
        assert r.is_churn == churn
        got_avg = tuple(r[f"avg_num_{m}"] for m in ("25", "50", "75", "985", "unq"))
        got_sum = tuple(r[f"sum_num_{m}"] for m in ("25", "50", "75", "985", "unq"))
        assert got_avg == avgs and got_sum == sums
        assert {k for k, flag in enumerate(r.payment_method_flags, start=1) if flag} == flags
        assert r.split in ("train", "val", "test")


def test_labels(spark):
    _, payments, _ = fixtures.frames(spark)
    calendar = {r.msno: r.is_churn for r in calendar_churn_labels(payments).collect()}
    grace = {r.msno: r.is_churn for r in grace_period_labels(payments).collect()}
    assert {user: (calendar[user], grace[user]) for user in calendar} == fixtures.EXPECTED_LABELS
    assert calendar.keys() == grace.keys()
