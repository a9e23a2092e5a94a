"""Physical plans: no row-at-a-time Python, filters and columns reach the scan."""

from churnlab.plans import cohort, features, stats


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_queries_stay_in_the_jvm(spark, small_dir):
    for job in (cohort.expiry_cohort_feature_export, cohort.grace_period_labels,
                features.transaction_feature_table, features.log_feature_table):
        plan = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_lookup_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(stats.user_history_lookup(spark, small_dir, "some-key"))
    assert "PushedFilters: [IsNotNull(msno), EqualTo(msno,some-key)]" in plan


def test_projection_prunes_columns(spark, small_dir):
    plan = _plan(cohort.activity_history_cohort(spark, small_dir))
    assert "total_secs" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_fact_table_queries_never_gather_into_one_partition(spark, small_dir):
    from churnlab.plans import sampling, sequences
    jobs = (cohort.expiry_cohort_feature_export, features.transaction_feature_table,
            features.log_feature_table, sequences.daily_activity_sequences,
            sequences.padded_recent_activity, sampling.user_holdout_split,
            stats.user_behaviour_by_class, stats.unknown_member_keys)
    for job in jobs:
        df = job(spark, small_dir)
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert "SinglePartition" not in plan, job.__name__


def test_payment_features_read_payments_once(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for job in (features.transaction_row_features, features.transaction_feature_table, features.merged_training_table):
            assert _plan(job(spark, small_dir)).count("payment_txns.parquet") == 1, job.__name__
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
