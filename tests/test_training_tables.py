"""The subscribers' stories through the training tables and the churn statistics."""

import pytest

from churnlab import schemas
from churnlab.operators.features import merged_training_table, repaired_transaction_features
from churnlab.operators.stats import churn_rate_by_segment, correlated_feature_pairs
from tests import fixtures


def labels(spark):
    return spark.createDataFrame([(user, grace) for user, (_, grace) in fixtures.EXPECTED_LABELS.items()], schemas.CHURN_LABELS)


def test_merged_training_table(spark):
    members, payments, logs = fixtures.frames(spark)
    table = merged_training_table(labels(spark), members, logs, payments)
    rows = {r.msno: r for r in table.collect()}
    # "silent" never listened, so there is nothing to join.
    assert set(rows) == {"loyal", "lapsed", "returned", "cancelled"}
    assert len(table.columns) == 66
    # Days from the first payment to its expiry, then from expiry to expiry.
    assert {user: r.membership_days for user, r in rows.items()} == {
        "loyal": 30 + 31 + 31, "lapsed": 30, "returned": 7 + 82, "cancelled": 30 + 6}
    loyal = rows["loyal"]
    assert (loyal.is_churn, loyal.date_count, loyal.num_25_sum, loyal.total_secs_sum) == (0, 2, 7, 12400.5)
    assert (loyal.discount_amount_sum, loyal.d_transaction_mean, loyal.register_member_sub) == (30.0, 31.0, 380)
    assert loyal.listen_member_pct == pytest.approx(2 / 92)
    assert rows["returned"].d_transaction_mean == 59.0
    assert rows["cancelled"].is_cancel_mean == 0.5


def test_repair_comes_before_the_features(spark):
    payments = spark.createDataFrame([
        # Paid 149 for a plan without a price or days, then the same plan as listed.
        ("user", 41, 0, 0.0, 149.0, 1, 20170101, 20170131, 0),
        ("user", 41, 30, 149.0, 149.0, 1, 20170131, 20170302, 0)], schemas.PAYMENT_TXNS)
    row, = repaired_transaction_features(payments).collect()
    assert (row.payment_plan_days_nunique, row.payment_plan_days_most_common) == (1, 30)
    assert (row.plan_list_price_nunique, row.plan_list_price_range) == (1, 0.0)
    assert (row.discount_positive_has_discount, row.discount_amount_sum) == (0, 0.0)


def test_churn_rate_by_segment(spark):
    members, _, _ = fixtures.frames(spark)
    rows = {(r.segment_type, r.segment): r for r in churn_rate_by_segment(members, labels(spark)).collect()}
    assert {key: (r.churned, r.users) for key, r in rows.items()} == {
        ("gender", "female"): (0, 2), ("gender", "male"): (1, 1),
        ("registered_via", "3"): (0, 1), ("registered_via", "4"): (1, 1),
        ("registered_via", "7"): (1, 2), ("registered_via", "9"): (1, 1),
        ("city", "1"): (1, 2), ("city", "5"): (1, 1), ("city", "13"): (0, 1), ("city", "22"): (1, 1)}
    assert rows["registered_via", "7"].churn_pct == pytest.approx(50)


def test_correlated_pairs_use_rows_that_have_both(spark):
    # b follows a wherever both are present; c runs against a; d never changes.
    rows = [(float(i), None if i == 3 else 2.0 * i + 1, -float(i), 5.0) for i in range(8)]
    found = correlated_feature_pairs(spark.createDataFrame(rows, "a double, b double, c double, d double")).collect()
    assert [{"a", "b"} <= set(r) for r in found] == [True]
