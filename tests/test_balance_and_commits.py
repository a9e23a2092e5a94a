"""Classes of equal or no size, and tables that grow part by part."""

from churnlab import schemas
from churnlab.operators.sampling import undersampled_user_set
from churnlab.operators.stats import age_rank_sum_test


def test_equal_classes_keep_every_user(spark):
    labels = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1), ("d", 1)], schemas.CHURN_LABELS)
    got = sorted((r.msno, r.is_churn) for r in undersampled_user_set(labels).collect())
    assert got == [("a", 0), ("b", 0), ("c", 1), ("d", 1)]


def test_rank_sum_with_an_empty_class(spark):
    members = spark.createDataFrame([("a", 1, 30, "male", 7, 20150101), ("b", 1, 40, "male", 7, 20150101)], schemas.MEMBERS)
    labels = spark.createDataFrame([("a", 0), ("b", 0)], schemas.CHURN_LABELS)
    row, = age_rank_sum_test(members, labels).collect()
    assert (row.n_churned, row.n_retained, row.z, row.p_value) == (0, 2, None, None)
