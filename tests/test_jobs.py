"""Write jobs: run-stamped exports, release merges and split tables."""

import os

from churnlab.plans import cohort, sampling


def test_export_writes_62_columns_per_split(spark, small_dir, tmp_out):
    path = cohort.export_cohort_features(spark, small_dir, tmp_out, run_stamp="1")
    assert os.path.basename(path) == "run=1"
    for split in ("train", "val", "test"):
        df = spark.read.parquet(os.path.join(path, f"split={split}"))
        assert len(df.columns) == 62
        assert df.columns[-1] == "payment_method_id_45"
    assert spark.read.parquet(path).count() == \
        cohort.expiry_cohort_feature_export(spark, small_dir).count()


def test_holdout_tables_follow_their_users(spark, small_dir, tmp_out):
    audit = sampling.write_holdout_split(spark, small_dir, tmp_out).collect()
    by = {(r.table_name, r.split): r for r in audit}
    for split in ("train", "val", "test"):
        assert by[("labels", split)].users == by[("members", split)].users
    logs = spark.read.parquet(os.path.join(tmp_out, "user_logs"))
    assert logs.groupBy("msno").agg({"split": "count"}).count() == \
        logs.select("msno", "split").distinct().count()
