"""Results do not depend on how the input is partitioned."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from churnlab.operators import features as FT
from churnlab.operators import labels as L
from churnlab.operators import sampling as S
from churnlab.plans.context import Tables
from tests.helpers import diff_rows


@settings(max_examples=3, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(min_value=1, max_value=13))
def test_results_survive_repartitioning(spark, small_dir, parts):
    t = Tables(spark, small_dir)
    pay, logs = t.payments, t.logs
    cases = [
        (L.calendar_churn_labels(pay), L.calendar_churn_labels(pay.repartition(parts))),
        (L.grace_period_labels(pay), L.grace_period_labels(pay.repartition(parts, "is_cancel"))),
        (FT.transaction_features(pay), FT.transaction_features(pay.repartition(parts))),
        (FT.log_features(logs), FT.log_features(logs.repartition(parts))),
        (S.five_percent_log_sample(logs, 0.05, 1),
         S.five_percent_log_sample(logs.repartition(parts), 0.05, 1)),
    ]
    for a, b in cases:
        msg = diff_rows(a.collect(), b.collect())
        assert msg is None, msg
