"""Model jobs: training, validation, searches, inference and scoring."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.draws import uniform
from churnlab.functions.ranking import exact_rank
from churnlab.operators import models as MD
from churnlab.operators.cohort import cohort_feature_rows, spread_method_flags
from churnlab.operators.encoding import encoded_member_features
from churnlab.operators.features import (
    logs_only_training_table, members_without_logs_table, merged_training_table,
)
from churnlab.operators.sampling import DEFAULT_SEED, undersampled_user_set, user_holdout_split
from churnlab.operators.sequences import (
    daily_activity_sequences, monthly_payment_sequences, weekly_activity_sequences,
)
from churnlab.plans.context import Tables
from churnlab.session import materialize, scratch_dir

log = logging.getLogger(__name__)

DEFAULT_C, DEFAULT_TOL = 1.0, 1e-4


def cohort_rows(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The cohort table with flags spread and inputs prepared, checkpointed
    because every fit of a search reads it."""
    t = Tables(spark, tables_dir)
    rows = spread_method_flags(cohort_feature_rows(t.members, t.payments, t.logs, seed=seed))
    return MD.right_sized(MD.prepare_cohort(rows))


def train_cohort_model(spark: SparkSession, tables_dir: str, c: float = DEFAULT_C,
                       tol: float = DEFAULT_TOL, seed: int = DEFAULT_SEED,
                       model_dir: str | None = None) -> dict:
    """The training job: rebalance, encode, report 3-fold cross-validated
    F1 (folds by user, resampling inside training folds), fit on all
    training rows, save the pipeline with its encoders and scalers, and log
    the elapsed time.  Returns the model, its path, the fold scores and the
    prepared rows."""
    with MD.timed("cohort model training") as timer:
        rows = cohort_rows(spark, tables_dir, seed)
        train = rows.filter(F.col("split") == "train")
        folds = MD.cross_validated_f1(train, c, tol, seed)
        model = MD.fit_cohort_model(train, c, tol, seed)
    path = model_dir or scratch_dir(spark, "cohort-model")
    model.write().save(path)
    mean_f1 = sum(f for _, f, _ in folds) / len(folds)
    log.warning("cohort model: mean cross-validated F1 %.4f, saved to %s", mean_f1, path)
    return {"model": model, "path": path, "folds": folds, "rows": rows,
            "elapsed": timer.elapsed, "mean_f1": mean_f1}


def score_cohort(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = MD.churn_probability(model.transform(rows))
    return scored.select("msno", "is_churn", F.col("p1").alias("probability"),
                         F.col("pred").alias("prediction"))


def logistic_training_job(spark: SparkSession, tables_dir: str, c: float = DEFAULT_C,
                          tol: float = DEFAULT_TOL, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train the cohort model and score the test users."""
    job = train_cohort_model(spark, tables_dir, c, tol, seed)
    return score_cohort(job["model"], job["rows"].filter(F.col("split") == "test"))


def batch_churn_scoring(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every cohort row with a saved cohort model (trained first when
    no path is given)."""
    path = model_path or train_cohort_model(spark, tables_dir)["path"]
    model = PipelineModel.load(path)
    rows = cohort_rows(spark, tables_dir)
    return score_cohort(model, rows).select("msno", "probability", "prediction")


def training_objective_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objective per iteration of the cohort model's final fit."""
    lr = train_cohort_model(spark, tables_dir)["model"].stages[-1]
    hist = lr.summary.objectiveHistory
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(hist)],
                                 "iteration int, objective double")


def cross_validated_f1(spark: SparkSession, tables_dir: str, c: float = DEFAULT_C,
                       tol: float = DEFAULT_TOL, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per-fold and mean churn-class F1 of the cohort model."""
    rows = cohort_rows(spark, tables_dir, seed)
    folds = MD.cross_validated_f1(rows.filter(F.col("split") == "train"), c, tol, seed)
    return MD.cv_frame(spark, folds)


def logistic_hyperparameter_search(spark: SparkSession, tables_dir: str, trials: int = 10,
                                   seed: int = DEFAULT_SEED, model_dir: str | None = None) -> DataFrame:
    """Seeded random search of C and tol scored by cross-validated F1; the
    best trial is refitted on all training rows and saved."""
    rows = cohort_rows(spark, tables_dir, seed)
    train = rows.filter(F.col("split") == "train")
    draws = MD.random_logistic_trials(trials, seed)

    prepared = MD.prepare_folds(train, seed)

    def run(trial):
        t, c, tol = trial
        folds = MD.cross_validated_f1(train, c, tol, seed, prepared=prepared)
        return t, c, tol, sum(f for _, f, _ in folds) / len(folds)
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(run, draws))
    best = max(results, key=lambda r: (r[3], -r[0]))
    model = MD.fit_cohort_model(train, best[1], best[2], seed)
    path = model_dir or scratch_dir(spark, "search-best")
    model.write().save(path)
    log.warning("best trial %s (C=%.4g, tol=%.3g, F1=%.4f) saved to %s", best[0], best[1],
                best[2], best[3], path)
    return spark.createDataFrame([(t, c, tol, f, t == best[0]) for t, c, tol, f in results],
                                 "trial int, c double, tol double, mean_f1 double, best boolean")


def training_scaling_curve(spark: SparkSession, tables_dir: str, percentages: tuple[int, ...] = (10, 25, 50, 100),
                           c: float = DEFAULT_C, tol: float = DEFAULT_TOL, seed: int = DEFAULT_SEED) -> DataFrame:
    """Training time and test scores of the cohort model by the share of training users
    that it learns from, to show how the training job scales.

    Users are drawn by a seeded order, so each smaller set lies within the next larger
    one.  The fits run one after the other, as they would compete for the cluster and
    spoil the times.  Scores are null if the drawn users hold a single class.
    """
    t = Tables(spark, tables_dir)
    rows = materialize(spread_method_flags(cohort_feature_rows(t.members, t.payments, t.logs, seed=seed)))
    # The split and the resampling use the draws of the seed and the one after it.
    train = materialize(exact_rank(rows.filter("split = 'train'"), uniform(F.col("msno"), seed + 2), "msno", rank_col="place"))
    test = MD.right_sized(MD.prepare_cohort(rows.filter("split = 'test'")))
    n_train, n_test = train.count(), test.count()

    def measure(percentage: int) -> tuple:
        drawn = train.filter(F.col("place") <= -(-n_train * percentage // 100)).drop("place")
        users, churned = drawn.agg(F.count(F.lit(1)), F.count_if(F.col("is_churn") == 1)).first()
        with MD.timed(f"training on {percentage}% of the users") as timer:
            model = MD.fit_cohort_model(MD.right_sized(MD.prepare_cohort(drawn)), c, tol, seed) if 0 < churned < users else None
        found = MD.f1_of(MD.churn_probability(model.transform(test))) if model else {}
        return percentage, users, churned, timer.elapsed, n_test, found.get("precision"), found.get("recall"), found.get("f1")

    return spark.createDataFrame([measure(percentage) for percentage in percentages],
                                 "percentage int, train_users bigint, train_churned bigint, train_seconds double, "
                                 "test_users bigint, precision double, recall double, f1 double")


# --------------------------------------------------------------- merged table

def merged_split(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> tuple:
    """Merged feature table joined to the holdout split, prepared and
    checkpointed; returns (rows, categorical, numeric)."""
    t = Tables(spark, tables_dir)
    split = user_holdout_split(t.labels, t.members, seed).select("msno", "split")
    merged = merged_training_table(t.labels, t.members, t.logs, t.payments).join(split, "msno")
    numeric = MD.merged_numeric(merged)
    return MD.right_sized(MD.prepare_inputs(merged, MD.MERGED_CATEGORICAL, numeric)), \
        MD.MERGED_CATEGORICAL, numeric


SWEEP = [("l2", c) for c in (0.1, 1.0, 10.0, 100.0, 1000.0)] + \
        [("l1", c) for c in (0.1, 1.0, 10.0, 100.0)]


def _sweep(spark: SparkSession, tables_dir: str, seed: int) -> tuple:
    """Fit every (penalty, C) on the encoded training split and score the
    validation split; encoders are fitted once on train."""
    from pyspark.ml import Pipeline
    rows, cat, num = merged_split(spark, tables_dir, seed)
    train = rows.filter(F.col("split") == "train")
    enc = Pipeline(stages=MD.encoder_stages(cat, num, [])).fit(train)
    tr = MD.right_sized(enc.transform(train).select("features", "is_churn"))
    val = MD.right_sized(enc.transform(rows.filter(F.col("split") == "val"))
                         .select("msno", "features", "is_churn"))
    n = tr.count()

    def run(item):
        penalty, c = item
        model = MD.logistic(c, n, 7e-4, penalty, 1500).fit(tr)
        m = MD.f1_of(MD.churn_probability(model.transform(val)))
        return penalty, c, float(m["f1"]), float(m["precision"]), float(m["recall"])
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(run, SWEEP))
    return results, rows, cat, num, n


def lr_validation_sweep(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Validation precision, recall and F1 for each penalty and C."""
    results, *_ = _sweep(spark, tables_dir, seed)
    return spark.createDataFrame(results, "penalty string, c double, val_f1 double, "
                                          "val_precision double, val_recall double")


def coefficient_importance(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Coefficients of the best swept model (highest validation F1, first
    in sweep order on ties) ranked by size relative to the largest."""
    results, rows, cat, num, n = _sweep(spark, tables_dir, seed)
    penalty, c = max(results, key=lambda r: (r[2], -SWEEP.index((r[0], r[1]))))[:2]
    model = MD.fit_merged(rows.filter(F.col("split") == "train"), cat, num, c, 7e-4, penalty,
                          1500, n)
    coefs = model.stages[-1].coefficients.toArray()
    names = MD.slot_names(model, cat, num)
    widths = {}
    for _, src in names:
        widths[src] = widths.get(src, 0) + 1
    top = max(abs(float(x)) for x in coefs) or 1.0
    data = [(name, float(w), 100.0 * abs(float(w)) / top, widths[src])
            for (name, src), w in zip(names, coefs)]
    df = spark.createDataFrame(data, "feature string, coefficient double, importance double, "
                                     "source_width int")
    from pyspark.sql import Window
    # One row per encoded slot: bounded by the model width.
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return df.select("feature", "coefficient", "importance", F.row_number().over(w).alias("rank"),
                     "source_width")


def feature_set_comparison(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The same logistic model on all features, listening only and
    payments without listening, scored on validation and test."""
    t = Tables(spark, tables_dir)
    split = user_holdout_split(t.labels, t.members, seed).select("msno", "split")
    sets = {
        "all": (merged_training_table(t.labels, t.members, t.logs, t.payments), 1000.0),
        "logs": (logs_only_training_table(t.labels, t.members, t.logs), 1.0),
        "no_logs": (members_without_logs_table(t.labels, t.members, t.payments, t.logs), 1.0),
    }
    def run(item):
        name, (table, c) = item
        table = table.join(split, "msno")
        cat = [x for x in MD.MERGED_CATEGORICAL if x in table.columns]
        num = [x for x in MD.merged_numeric(table)]
        rows = MD.right_sized(MD.prepare_inputs(table, cat, num))
        train = rows.filter(F.col("split") == "train")
        model = MD.fit_merged(train, cat, num, c)
        found = []
        for part in ("val", "test"):
            scored = MD.churn_probability(model.transform(rows.filter(F.col("split") == part)))
            m = MD.evaluate(scored)
            found.append((name, part, m["n_rows"], m["f1"], m["precision"], m["recall"],
                          m["log_loss"], m["auc"]))
        return found
    # The three fits are independent; their Spark jobs overlap.
    with ThreadPoolExecutor(max_workers=len(sets)) as pool:
        out = [row for rows in pool.map(run, sets.items()) for row in rows]
    return spark.createDataFrame(out, "feature_set string, split string, n_rows bigint, f1 double, "
                                      "precision double, recall double, log_loss double, auc double")


LOGS_ONLY_SWEEP = [("l2", c) for c in (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)] + \
                  [("l1", c) for c in (0.1, 1.0, 10.0, 100.0)]


def logs_only_model_selection(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Choose the listening-only model's penalty and C by validation F1 (of equals the
    smallest C, then L2) and report how the chosen model does on test users, which no
    other figure depends on."""
    t = Tables(spark, tables_dir)
    split = user_holdout_split(t.labels, t.members, seed).select("msno", "split")
    table = logs_only_training_table(t.labels, t.members, t.logs).join(split, "msno")
    numeric = MD.merged_numeric(table)
    rows = MD.right_sized(MD.prepare_inputs(table, [], numeric))
    parts = {part: rows.filter(F.col("split") == part) for part in ("train", "val", "test")}
    n = parts["train"].count()
    fitted = {}

    def scores(model, part: str) -> tuple[float, float, float]:
        m = MD.f1_of(MD.churn_probability(model.transform(parts[part])))
        return float(m["f1"]), float(m["precision"]), float(m["recall"])

    def run(setting):
        fitted[setting] = MD.fit_merged(parts["train"], [], numeric, setting[1], 7e-4, setting[0], 1500, n)
        return setting, scores(fitted[setting], "val")
    with ThreadPoolExecutor(max_workers=4) as pool:
        found = dict(pool.map(run, LOGS_ONLY_SWEEP))
    best = min(LOGS_ONLY_SWEEP, key=lambda setting: (-found[setting][0], setting[1], setting[0] != "l2"))
    tested = scores(fitted[best], "test")
    data = [(*setting, *found[setting], setting == best, *(tested if setting == best else (None,) * 3)) for setting in LOGS_ONLY_SWEEP]
    return spark.createDataFrame(data, "penalty string, c double, val_f1 double, val_precision double, val_recall double, "
                                       "chosen boolean, test_f1 double, test_precision double, test_recall double")


def forest_random_search(spark: SparkSession, tables_dir: str, trials: int = 10,
                         seed: int = DEFAULT_SEED, model_dir: str | None = None) -> DataFrame:
    """Seeded random search of forest settings with two user folds per
    class on unscaled training rows; the best is refitted and saved."""
    from pyspark.ml import Pipeline
    rows, cat, num = merged_split(spark, tables_dir, seed)
    train = rows.filter(F.col("split") == "train")
    draws = MD.random_forest_trials(trials, seed)

    def pipeline(params):
        return Pipeline(stages=MD.encoder_stages(cat, num, [], scale=False)
                        + [MD.forest(params, seed)])
    prepared = MD.prepare_folds(
        train, seed, 2, encoder=lambda: Pipeline(stages=MD.encoder_stages(cat, num, [], scale=False)),
        resample=False)

    def run(params):
        folds = MD.fold_scores(prepared, lambda n: MD.forest(MD.without_copies(params), seed))
        return params, sum(f for _, f, _ in folds) / len(folds)
    # Forest fits spend most of their time building trees on the driver, so
    # all trials run at once and their Spark jobs share the executors.
    with ThreadPoolExecutor(max_workers=len(draws)) as pool:
        results = list(pool.map(run, draws))
    best = max(results, key=lambda r: (r[1], -r[0]["trial"]))[0]
    path = model_dir or scratch_dir(spark, "forest-best")
    pipeline(best).fit(MD.spread_for_forest(train)).write().save(path)
    log.warning("best forest trial %s saved to %s", best["trial"], path)
    data = [(p["trial"], p["num_trees"], p["max_depth"], p["min_to_split"], p["min_per_leaf"],
             p["features_per_split"], p["bootstrap"], f1) for p, f1 in results]
    return spark.createDataFrame(data, "trial int, num_trees int, max_depth int, min_to_split int, "
                                       "min_per_leaf int, features_per_split string, "
                                       "bootstrap boolean, mean_f1 double")


def member_glm_inference(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Unpenalised binomial GLM of churn on encoded member features of the
    undersampled training users, with standard errors and p-values."""
    t = Tables(spark, tables_dir)
    assignment = user_holdout_split(t.labels, t.members, seed)
    enc = encoded_member_features(assignment, t.members)
    train_labels = assignment.filter(F.col("split") == "train").select("msno", "is_churn")
    kept = undersampled_user_set(train_labels, 1.0, seed)
    data = MD.right_sized(enc.join(kept, "msno"))
    cols = [c for c in enc.columns if c not in ("msno", "split")]
    table, report = MD.glm_inference(data, cols)
    log.warning("member GLM: deviance %.4f, null deviance %.4f, AIC %.4f, aliased %s",
                report["deviance"], report["null_deviance"], report["aic"], report["aliased"])
    return table


#: The inputs of each choice for the sequence classifier.
SEQUENCE_INPUTS = {
    "weekly": ("weeks",),
    "daily": ("days",),
    "members_payments": ("member", "months"),
    "weekly_all": ("weeks", "member", "months"),
    "daily_all": ("days", "member", "months"),
}


def sequence_rows(spark: SparkSession, tables_dir: str, inputs: set[str], seed: int = DEFAULT_SEED) -> DataFrame:
    """Labelled users with their split and the given sequences (``weeks``, ``days``,
    ``months``) and encoded member features (``member``); users who lack one are left
    out."""
    t = Tables(spark, tables_dir)
    assignment = user_holdout_split(t.labels, t.members, seed)
    rows = assignment.select("msno", "split", "is_churn")
    if "weeks" in inputs:
        rows = rows.join(weekly_activity_sequences(t.logs, t.members), "msno")
    if "days" in inputs:
        rows = rows.join(daily_activity_sequences(t.logs, t.members), "msno")
    if "months" in inputs:
        rows = rows.join(monthly_payment_sequences(t.payments, t.members), "msno")
    if "member" in inputs:
        encoded = encoded_member_features(assignment, t.members)
        values = F.array(*[F.col(c).cast("double") for c in encoded.columns if c not in ("msno", "split")])
        rows = rows.join(encoded.select("msno", F.array(values).alias("member")), "msno")
    return rows


def fit_sequence_model(rows: DataFrame, inputs: tuple[str, ...], seed: int) -> tuple[PipelineModel, dict]:
    """The classifier on the chosen inputs, scaled and fitted on the training users, and
    its churn-class scores on validation and test users."""
    flat = MD.right_sized(MD.flatten_sequences(rows, inputs), rows_per_partition=20_000)
    n_inputs = flat.select("features_raw").first().features_raw.size
    model = MD.sequence_classifier(n_inputs, seed).fit(flat.filter(F.col("split") == "train"))
    scored = MD.churn_probability(model.transform(flat))
    found = {part: MD.f1_of(scored.filter(F.col("split") == part)) for part in ("val", "test")}
    for part, m in found.items():
        log.warning("sequence classifier on %s, %s: F1 %.4f, precision %.4f, recall %.4f", "+".join(inputs), part,
                    m["f1"], m["precision"], m["recall"])
    return model, found


def score_sequences(model: PipelineModel, rows: DataFrame, inputs: tuple[str, ...]) -> DataFrame:
    """Churn probability and class of every user."""
    scored = MD.churn_probability(model.transform(MD.flatten_sequences(rows, inputs)))
    return scored.select("msno", "is_churn", F.col("p1").alias("probability"), F.col("pred").alias("prediction"))


def sequence_churn_classifier(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                              model_dir: str | None = None) -> DataFrame:
    """Feed-forward classifier on weekly activity, encoded member features and monthly
    payments; reports validation and test scores, saves the model and scores the test
    users."""
    inputs = SEQUENCE_INPUTS["weekly_all"]
    rows = materialize(sequence_rows(spark, tables_dir, set(inputs), seed))
    model, _ = fit_sequence_model(rows, inputs, seed)
    model.write().save(model_dir or scratch_dir(spark, "sequence-model"))
    return score_sequences(model, rows.filter(F.col("split") == "test"), inputs)


def sequence_input_comparison(spark: SparkSession, tables_dir: str, input_sets: tuple[str, ...] = tuple(SEQUENCE_INPUTS),
                              seed: int = DEFAULT_SEED) -> DataFrame:
    """The sequence classifier once for each choice of inputs, all trained and scored on
    the users who have every input, to show which data carries the signal."""
    every = {name for inputs in SEQUENCE_INPUTS.values() for name in inputs}
    rows = materialize(sequence_rows(spark, tables_dir, every, seed))
    test = rows.filter(F.col("split") == "test")

    def run(name: str) -> DataFrame:
        model, _ = fit_sequence_model(rows, SEQUENCE_INPUTS[name], seed)
        return score_sequences(model, test, SEQUENCE_INPUTS[name]).select(F.lit(name).alias("input_set"), "*")
    # The fits are independent; their Spark jobs overlap.
    with ThreadPoolExecutor(max_workers=len(input_sets)) as pool:
        return reduce(DataFrame.unionByName, pool.map(run, input_sets))


def model_path_for(spark: SparkSession, tables_dir: str) -> str:
    return train_cohort_model(spark, tables_dir)["path"]
