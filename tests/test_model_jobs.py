"""What the model jobs report and save agrees with the rows and with each other."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from churnlab.operators import models as MD
from churnlab.plans import models


@pytest.fixture(scope="module")
def job(spark, mid_dir):
    """The training job, run once."""
    return models.train_cohort_model(spark, mid_dir)


@pytest.fixture(scope="module")
def merged(spark, mid_dir):
    """The merged table with its split, built once."""
    return models.merged_split(spark, mid_dir)


def test_saved_model_scores_like_the_fitted_one(spark, mid_dir, job):
    fitted = {r.msno: (r.probability, r.prediction) for r in models.score_cohort(job["model"], job["rows"]).collect()}
    loaded = {r.msno: (r.probability, r.prediction) for r in models.batch_churn_scoring(spark, mid_dir, job["path"]).collect()}
    assert fitted.keys() == loaded.keys()
    for name, (probability, prediction) in fitted.items():
        assert loaded[name] == (pytest.approx(probability, abs=1e-12), prediction)
        assert prediction == (probability >= 0.5)


def test_folds_hold_out_every_training_user_once(spark, job):
    *_, mean = rows = sorted(MD.cv_frame(spark, job["folds"]).collect(), key=lambda r: -r.fold)
    assert [r.fold for r in rows] == [3, 2, 1, 0]
    assert mean.n_rows == sum(r.n_rows for r in rows[:3]) == job["rows"].filter("split = 'train'").count()
    assert mean.f1 == pytest.approx(sum(r.f1 for r in rows[:3]) / 3)


def test_a_fold_is_scored_by_a_model_that_never_saw_it(spark):
    """City 9 always churns, but only in the held-out fold; a model that saw it would know."""
    rows = spark.createDataFrame([(f"u{i}", int(i % 3 == 0), i % 2) for i in range(90)], "msno string, is_churn int, city int")
    folds = MD.assign_folds(rows, 3, 4)
    leaked = folds.withColumn("city", F.when((F.col("fold") == 1) & (F.col("is_churn") == 1), 9).otherwise(F.col("city"))).drop("fold")
    leaked = leaked.withColumns({c: F.lit(0) for c in MD.COHORT_FEATURES if c != "city"})
    scores = {fold: f1 for fold, f1, _ in MD.cross_validated_f1(MD.prepare_cohort(leaked), 1000.0, 1e-6, 4)}
    assert scores[1] < 0.9


def test_objective_falls(spark, mid_dir, monkeypatch, job):
    monkeypatch.setattr(models, "train_cohort_model", lambda *_: job)
    rows = models.training_objective_history(spark, mid_dir).orderBy("iteration").collect()
    assert [r.iteration for r in rows] == list(range(len(rows))) and len(rows) > 2
    assert all(a.objective >= b.objective for a, b in zip(rows, rows[1:])) and rows[0].objective > rows[-1].objective


def test_search_saves_its_best_trial(spark, mid_dir, tmp_out):
    rows = models.logistic_hyperparameter_search(spark, mid_dir, trials=3, model_dir=f"{tmp_out}/best").collect()
    assert all(0.01 <= r.c <= 1000 and 1e-5 <= r.tol <= 1e-4 for r in rows) and len({r.c for r in rows}) == 3
    best, = [r for r in rows if r.best]
    assert best.mean_f1 == max(r.mean_f1 for r in rows)
    assert PipelineModel.load(f"{tmp_out}/best").stages[-1].getTol() == pytest.approx(best.tol)


def test_importance_belongs_to_the_best_model_of_the_sweep(spark, mid_dir, monkeypatch, merged):
    monkeypatch.setattr(models, "merged_split", lambda *_: merged)
    monkeypatch.setattr(models, "SWEEP", [("l2", 1.0), ("l1", 0.1)])
    swept = models.lr_validation_sweep(spark, mid_dir).collect()
    for r in swept:
        both = r.val_precision + r.val_recall
        assert r.val_f1 == pytest.approx(2 * r.val_precision * r.val_recall / both if both else 0.0)
    rows = models.coefficient_importance(spark, mid_dir).orderBy("rank").collect()
    largest = max(abs(r.coefficient) for r in rows)
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and rows[0].importance == 100
    assert all(r.importance == pytest.approx(100 * abs(r.coefficient) / largest) for r in rows)
    assert [r.importance for r in rows] == sorted((r.importance for r in rows), reverse=True)
    cities = [r for r in rows if r.feature.startswith("city_")]
    assert {r.source_width for r in cities} == {len(cities)}
    # An L1 penalty this strong leaves inputs out, an L2 penalty none that vary.
    best = max(swept, key=lambda r: (r.val_f1, r.penalty == "l2"))
    assert (sum(r.coefficient == 0 for r in rows) > len(rows) / 2) == (best.penalty == "l1")


def test_feature_sets_are_scored_on_their_own_users(spark, mid_dir, merged):
    rows = {(r.feature_set, r.split): r for r in models.feature_set_comparison(spark, mid_dir).collect()}
    assert set(rows) == {(name, part) for name in ("all", "logs", "no_logs") for part in ("val", "test")}
    for part in ("val", "test"):
        assert rows["all", part].n_rows == merged[0].filter(F.col("split") == part).count()
        # Everyone with all features has listened; those without listening are others.
        assert rows["logs", part].n_rows >= rows["all", part].n_rows
    assert all(r.auc is None or 0 <= r.auc <= 1 for r in rows.values())


def test_forest_search_saves_its_best_trial(spark, mid_dir, tmp_out, monkeypatch, merged):
    monkeypatch.setattr(models, "merged_split", lambda *_: merged)
    small = [{"trial": i, "num_trees": trees, "max_depth": 3, "min_to_split": 2, "min_per_leaf": 1,
              "features_per_split": "sqrt", "bootstrap": True} for i, trees in ((1, 3), (2, 5))]
    monkeypatch.setattr(MD, "random_forest_trials", lambda n, seed: small)
    rows = models.forest_random_search(spark, mid_dir, model_dir=f"{tmp_out}/forest").collect()
    best = max(rows, key=lambda r: (r.mean_f1, -r.trial))
    assert PipelineModel.load(f"{tmp_out}/forest").stages[-1].getNumTrees == best.num_trees


def test_forest_of_copies_is_scored_by_one_tree(merged):
    rows, categorical, numeric = merged
    data = Pipeline(stages=MD.encoder_stages(categorical, numeric, [], scale=False)).fit(rows).transform(rows)
    trial = {"num_trees": 4, "max_depth": 6, "min_per_leaf": 1, "features_per_split": "all", "bootstrap": False}
    whole, one = (MD.forest(params, 3).fit(data) for params in (trial, MD.without_copies(trial)))
    assert whole.getNumTrees == 4 and one.getNumTrees == 1
    assert {tree.toDebugString.split("\n", 1)[1] for tree in whole.trees} == {one.trees[0].toDebugString.split("\n", 1)[1]}
    predicted = [{r.msno: r.prediction for r in model.transform(data).collect()} for model in (whole, one)]
    assert predicted[0] == predicted[1]
    for other in ({"bootstrap": True}, {"features_per_split": "sqrt"}):
        assert MD.without_copies(trial | other) == trial | other


def test_rows_of_a_lone_forest_are_spread(spark):
    rows = spark.range(3_000).select(F.col("id").cast("string").alias("msno"), "id").coalesce(1)
    spread = MD.spread_for_forest(rows)
    assert spread.rdd.getNumPartitions() == 3
    assert sorted(spread.collect()) == sorted(rows.collect())
    assert MD.spread_for_forest(rows.limit(500)).rdd.getNumPartitions() == 1


def test_sequence_classifier_scores_the_test_users(spark, mid_dir, tmp_out):
    scored = {r.msno: r for r in models.sequence_churn_classifier(spark, mid_dir, model_dir=f"{tmp_out}/network").collect()}
    inputs = models.SEQUENCE_INPUTS["weekly_all"]
    rows = models.sequence_rows(spark, mid_dir, set(inputs)).filter("split = 'test'")
    again = models.score_sequences(PipelineModel.load(f"{tmp_out}/network"), rows, inputs).collect()
    assert scored and {r.msno for r in again} == set(scored)
    assert all(r.probability == pytest.approx(scored[r.msno].probability) and r.is_churn == scored[r.msno].is_churn for r in again)
