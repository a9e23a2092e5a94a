"""Jobs that write tables write what their queries return."""

import os

from churnlab.plans import cohort, features, sampling, sequences, stats


def same(spark, path, frame):
    found = spark.read.parquet(path)
    assert sorted(found.columns) == sorted(frame.columns)
    found = found.select(*frame.columns)
    assert found.exceptAll(frame).isEmpty() and frame.exceptAll(found).isEmpty()


def test_labels_and_cohorts(spark, small_dir, tmp_out):
    same(spark, cohort.write_grace_period_labels(spark, small_dir, os.path.join(tmp_out, "grace")), cohort.grace_period_labels(spark, small_dir))
    path = cohort.write_established_member_extract(spark, small_dir, os.path.join(tmp_out, "established"))
    same(spark, os.path.join(path, "user_logs"), cohort.established_member_extract(spark, small_dir))
    members = spark.read.parquet(os.path.join(path, "members"))
    labels = spark.read.parquet(os.path.join(path, "labels"))
    assert members.count() >= labels.count() > 0 and members.join(labels, "msno", "left_anti").isEmpty()
    path = cohort.export_leak_free_features(spark, small_dir, os.path.join(tmp_out, "leak-free"))
    assert path.endswith("feature_cutoff=20170201")
    same(spark, path, cohort.C.spread_method_flags(cohort.leak_free_feature_export(spark, small_dir)).selectExpr("*", "20170201 as feature_cutoff"))


def test_samples(spark, small_dir, tmp_out):
    kept = sampling.undersampled_user_set(spark, small_dir)
    path = sampling.write_undersampled_tables(spark, small_dir, os.path.join(tmp_out, "under"))
    same(spark, os.path.join(path, "labels"), kept)
    for name in ("members", "user_logs", "payment_txns"):
        source = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        same(spark, os.path.join(path, name), source.join(kept.select("msno"), "msno", "left_semi"))
    same(spark, sampling.write_oversampled_rows(spark, small_dir, os.path.join(tmp_out, "over")), sampling.oversampled_rows(spark, small_dir))
    report = sampling.write_aligned_tables(spark, small_dir, os.path.join(tmp_out, "aligned"))
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, sampling.aligned_user_tables(spark, small_dir).collect()))
    assert spark.read.parquet(os.path.join(tmp_out, "aligned", "members")).count() > 0


def test_members_sequences_and_plausible_rows(spark, small_dir, tmp_out):
    features.write_validated_members(spark, small_dir, os.path.join(tmp_out, "members"))
    assert spark.read.parquet(os.path.join(tmp_out, "members")).count() == features.validated_members(spark, small_dir).count()
    path = stats.write_plausible_rows(spark, small_dir, os.path.join(tmp_out, "plausible"))
    rows = stats.plausible_rows_export(spark, small_dir)
    for name in ("members", "user_logs"):
        kept = spark.read.parquet(os.path.join(path, name))
        same(spark, os.path.join(path, name), rows.filter(rows.source == name).select(*kept.columns))


def test_sequences_load_as_written(spark, small_dir, tmp_out):
    path = os.path.join(tmp_out, "sequences")
    sequences.write_daily_sequences(spark, small_dir, path)
    parts = [sequences.load_sequences(spark, path, split) for split in ("train", "val", "test")]
    users = [r.msno for part in parts for r in part.select("msno").collect()]
    assert users and len(users) == len(set(users))
    written = parts[0].select("msno", "days")
    assert written.join(sequences.daily_activity_sequences(spark, small_dir), ["msno", "days"], "left_anti").isEmpty()
