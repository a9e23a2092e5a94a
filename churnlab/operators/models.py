"""Churn models on MLlib: preparation pipelines, fits, cross-validation,
searches and scoring.

Data stays on the executors; only parameters, fitted statistics and metric
rows reach the driver.  Training tables are small per user but are reused by
many fits, so they are checkpointed once into the shared checkpoint folder,
which also cuts their lineage against executor loss.  Independent fits run
in a few driver threads so their Spark jobs overlap.
"""

from __future__ import annotations

import logging
import random
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression, MultilayerPerceptronClassifier, RandomForestClassifier,
)
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.draws import uniform
from churnlab.functions.ranking import exact_rank
from churnlab.operators.metrics import class_metrics, log_loss, roc_curve
from churnlab.operators.sampling import class_counts, oversample_minority
from churnlab.session import materialize

log = logging.getLogger(__name__)

#: The cohort table's model inputs in training-table order.
COHORT_FEATURES = (["city", "bd", "registration_length", "feature_autorenew",
                    "feature_discount_mean"]
                   + [f"avg_num_{m}" for m in ("25", "50", "75", "985", "unq")]
                   + [f"sum_num_{m}" for m in ("25", "50", "75", "985", "unq")]
                   + [f"payment_method_id_{k}" for k in range(1, 46)])
COHORT_CATEGORICAL = ["city"]
COHORT_PASSTHROUGH = ["feature_autorenew"] + [f"payment_method_id_{k}" for k in range(1, 46)]
COHORT_SCALED = [c for c in COHORT_FEATURES if c not in COHORT_CATEGORICAL + COHORT_PASSTHROUGH]

#: Categorical inputs of the merged feature table.
MERGED_CATEGORICAL = ["city", "gender", "registered_via", "payment_method_id_most_common",
                      "payment_plan_days_most_common", "is_auto_renew_change_or_not",
                      "is_auto_renew_most_common", "is_cancel_change_or_not",
                      "discount_positive_binary_has", "potential_churn_binary_has",
                      "free_binary_has"]


ROWS_PER_PARTITION = 200_000


def right_sized(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Checkpoint a training table into the shared checkpoint folder with a
    partition count that fits its size.

    Iterative fits run one Spark job per optimiser step over every
    partition, so a small table in many partitions pays scheduling overhead
    on every step while a large one needs enough partitions to use the
    cluster.  Checkpointing also cuts lineage, so a lost executor re-reads
    the table instead of recomputing it.
    """
    saved = materialize(df)
    n = saved.count()
    parts = max(1, -(-n // rows_per_partition))
    if parts < saved.rdd.getNumPartitions():
        saved = saved.coalesce(parts)
    return saved


def encoder_stages(categorical: list[str], scaled: list[str], passthrough: list[str],
                   scale: bool = True) -> list:
    """Index and one-hot encode categoricals (levels learned on the fitting
    rows; an unseen level encodes as all zeros), scale numbers with the
    population std (optional), and assemble one ``features`` vector."""
    from churnlab.operators.ml_stages import PopulationScaler
    stages, inputs = [], []
    for c in categorical:
        stages.append(StringIndexer(inputCol=f"_{c}_txt", outputCol=f"_{c}_idx",
                                    handleInvalid="keep", stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCol=f"_{c}_idx", outputCol=f"{c}_ohe", dropLast=True))
        inputs.append(f"{c}_ohe")
    if scale and scaled:
        stages.append(PopulationScaler(inputCols=scaled, outputCols=[f"{c}_z" for c in scaled]))
        inputs += [f"{c}_z" for c in scaled]
    else:
        inputs += scaled
    inputs += passthrough
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"))
    return stages


def prepare_inputs(df: DataFrame, categorical: list[str], numeric: list[str]) -> DataFrame:
    """Categoricals as text (null as its own level) and numbers as doubles
    with nulls filled with 0."""
    return df.withColumns({
        **{f"_{c}_txt": F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in categorical},
        **{c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numeric},
    })


def logistic(c: float, n: int, tol: float = 1e-4, penalty: str = "l2",
             max_iter: int = 1500) -> LogisticRegression:
    """Logistic regression with inverse regularisation strength ``C`` on
    ``n`` training rows: the summed-loss penalty ``1 / C`` becomes MLlib's
    mean-loss ``regParam = 1 / (C n)``."""
    return LogisticRegression(featuresCol="features", labelCol="is_churn",
                              regParam=1.0 / (c * max(n, 1)),
                              elasticNetParam=1.0 if penalty == "l1" else 0.0,
                              standardization=False, tol=tol, maxIter=max_iter)


def churn_probability(pred: DataFrame) -> DataFrame:
    """Probability of class 1 and the class at 0.5."""
    p = vector_to_array(F.col("probability"))[1]
    return pred.withColumn("p1", p).withColumn("pred", (p >= 0.5).cast("int"))


def f1_of(scored: DataFrame) -> dict:
    m = class_metrics(scored.select("is_churn", F.col("pred").alias("prediction"))).first()
    return m.asDict()


def assign_folds(rows: DataFrame, k: int, seed: int) -> DataFrame:
    """Fold 1..k per user, balanced within each class: users are ranked by
    a seeded draw inside their class and cut into k equal runs."""
    sizes = class_counts(rows)
    ranked = exact_rank(rows, uniform(F.col("msno"), seed + 7), "msno", rank_col="_r",
                        partition=["is_churn"])
    size = F.create_map(*[x for cls, n in sizes.items() for x in (F.lit(cls), F.lit(n))])
    n = F.element_at(size, F.col("is_churn"))
    return ranked.withColumn("fold", (F.floor((F.col("_r") - 1) * k / n) + 1).cast("int")).drop("_r")


# ---------------------------------------------------------------- cohort model

def cohort_pipeline(c: float, n: int, tol: float) -> Pipeline:
    stages = encoder_stages(COHORT_CATEGORICAL, COHORT_SCALED, COHORT_PASSTHROUGH)
    return Pipeline(stages=stages + [logistic(c, n, tol)])


def prepare_cohort(rows: DataFrame) -> DataFrame:
    """Cohort rows (flags spread) ready for the cohort pipeline."""
    return prepare_inputs(rows, COHORT_CATEGORICAL, COHORT_SCALED + COHORT_PASSTHROUGH)


def fit_cohort_model(train: DataFrame, c: float, tol: float, seed: int) -> PipelineModel:
    """Rebalance the training rows (class 1 replaced by round(n0 / 3)
    draws) and fit the cohort pipeline."""
    balanced = right_sized(oversample_minority(train, seed))
    n = balanced.count()
    return cohort_pipeline(c, n, tol).fit(balanced)


def score_reasons(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Why the cohort model gives each user their churn score: one row per user and model
    input, with what the input adds to the score's log-odds, compared with its mean over
    all ``rows``.

    ``value`` is the input as it is in ``rows``.  All levels of an encoded input count
    together.  ``rank`` puts the inputs that raise a user's score most first.
    """
    classifier, names = model.stages[-1], COHORT_SCALED + COHORT_PASSTHROUGH
    n_levels = classifier.numFeatures - len(names)
    inputs = F.array(*[F.col(c).cast("double") for c in COHORT_FEATURES])
    encoded = model.transform(prepare_cohort(rows.withColumn("inputs", inputs)))
    weighted = ElementwiseProduct(scalingVec=classifier.coefficients, inputCol="features", outputCol="weighted").transform(encoded)
    slots = weighted.select("msno", "inputs", vector_to_array("rawPrediction")[1].alias("log_odds"),
                            vector_to_array("weighted").alias("slots"))
    levels = F.aggregate(F.slice("slots", 1, n_levels), F.lit(0.0), lambda total, x: total + x)
    added = [levels if c in COHORT_CATEGORICAL else F.col("slots")[n_levels + names.index(c)] for c in COHORT_FEATURES]
    users = materialize(slots.select("msno", "inputs", "log_odds", F.array(*added).alias("added")))
    means = users.agg(*[F.avg(F.col("added")[i]) for i in range(len(added))]).first()
    reasons = F.array(*[
        F.struct((F.col("added")[i] - F.lit(means[i])).alias("contribution"), F.lit(-i).alias("order"),
                 F.lit(c).alias("feature"), F.col("inputs")[i].alias("value"))
        for i, c in enumerate(COHORT_FEATURES)])
    ranked = users.select("msno", "log_odds", F.posexplode(F.sort_array(reasons, asc=False)).alias("place", "reason"))
    return ranked.select("msno", "reason.feature", "reason.value", "log_odds", "reason.contribution",
                         (F.col("place") + 1).alias("rank"))


def cohort_encoder() -> Pipeline:
    return Pipeline(stages=encoder_stages(COHORT_CATEGORICAL, COHORT_SCALED, COHORT_PASSTHROUGH))


def prepare_folds(train: DataFrame, seed: int, k: int = 3, encoder=cohort_encoder,
                  resample: bool = True) -> list[tuple[int, DataFrame, DataFrame, int]]:
    """Per fold: the other folds resampled and encoded (encoders and
    scalers fitted on them only) and the held-out fold encoded as it is.

    None of this depends on the model's hyperparameters, so a search
    prepares the folds once and only fits the classifier per trial.  Each
    prepared table is checkpointed at a size-appropriate partition count.
    """
    folded = assign_folds(train, k, seed)

    def one(fold: int):
        rest = folded.filter(F.col("fold") != fold).drop("fold")
        rest = right_sized(oversample_minority(rest, seed) if resample else rest)
        enc = encoder().fit(rest)
        tr = right_sized(enc.transform(rest).select("features", "is_churn"))
        held = right_sized(enc.transform(folded.filter(F.col("fold") == fold))
                           .select("msno", "features", "is_churn"))
        return fold, tr, held, tr.count()
    with ThreadPoolExecutor(max_workers=k) as pool:
        return list(pool.map(one, range(1, k + 1)))


def fold_scores(prepared, make_classifier) -> list[tuple[int, float, int]]:
    """(fold, churn-class F1, held-out rows) of a classifier built by
    ``make_classifier(n_train)`` on each prepared fold."""
    def one(item):
        fold, tr, held, n = item
        model = make_classifier(n).fit(tr)
        m = f1_of(churn_probability(model.transform(held)))
        return fold, float(m["f1"]), int(m["tp"] + m["fp"] + m["fn"] + m["tn"])
    with ThreadPoolExecutor(max_workers=len(prepared)) as pool:
        return list(pool.map(one, prepared))


def cross_validated_f1(train: DataFrame, c: float, tol: float, seed: int, k: int = 3,
                       prepared=None) -> list[tuple[int, float, int]]:
    """k folds by user within each class; each fold's model is fitted on
    the other folds after resampling them, and scored on the held-out fold
    as it is.  Returns (fold, f1, held-out rows) per fold."""
    prepared = prepared or prepare_folds(train, seed, k)
    return fold_scores(prepared, lambda n: logistic(c, n, tol))


def cv_frame(spark, folds: list[tuple[int, float, int]]) -> DataFrame:
    """Fold rows plus the mean row (fold 0, total held-out rows)."""
    rows = [(f, f1, n) for f, f1, n in folds]
    rows.append((0, float(np.mean([f1 for _, f1, _ in folds])), sum(n for _, _, n in folds)))
    return spark.createDataFrame(rows, "fold int, f1 double, n_rows bigint")


def random_logistic_trials(n: int, seed: int) -> list[tuple[int, float, float]]:
    """(trial, C, tol): tol uniform in [1e-5, 1e-4], C log-uniform in [0.01, 1000]."""
    rnd = random.Random(seed)
    out = []
    for t in range(1, n + 1):
        tol = rnd.uniform(1e-5, 1e-4)
        c = 10 ** rnd.uniform(-2, 3)
        out.append((t, c, tol))
    return out


# ------------------------------------------------------------- merged model

def merged_numeric(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if f.name not in MERGED_CATEGORICAL + ["msno", "is_churn", "split"]
            and f.dataType.typeName() in ("integer", "long", "double", "float", "short")]


def fit_merged(train: DataFrame, categorical: list[str], numeric: list[str], c: float,
               tol: float = 7e-4, penalty: str = "l2", max_iter: int = 1500,
               n: int | None = None) -> PipelineModel:
    n = n if n is not None else train.count()
    stages = encoder_stages(categorical, numeric, [])
    return Pipeline(stages=stages + [logistic(c, n, tol, penalty, max_iter)]).fit(train)


def slot_names(model: PipelineModel, categorical: list[str], numeric: list[str]) -> list[tuple[str, str]]:
    """(slot name, source column) for every slot of the features vector."""
    names = []
    indexers = {s.getOutputCol(): s for s in model.stages if hasattr(s, "labels")}
    for c in categorical:
        labels = indexers[f"_{c}_idx"].labels
        names += [(f"{c}_{lv}", c) for lv in labels]
    names += [(c, c) for c in numeric]
    return names


def evaluate(scored: DataFrame) -> dict:
    """f1, precision, recall, log loss and AUC of churn probabilities."""
    base = scored.select("is_churn", F.col("p1").alias("probability"),
                         F.col("pred").alias("prediction"))
    m = class_metrics(base).first().asDict()
    ll = log_loss(base).first()["log_loss"]
    auc = roc_curve(base).select("auc").first()["auc"]
    n = m["tp"] + m["fp"] + m["fn"] + m["tn"]
    return {"n_rows": n, "f1": m["f1"], "precision": m["precision"], "recall": m["recall"],
            "log_loss": ll, "auc": auc}


# -------------------------------------------------------------- forest

def random_forest_trials(n: int, seed: int) -> list[dict]:
    """Seeded random draws of forest settings that MLlib can run: it grows trees
    of up to 30 levels, and splits a node only if both sides keep the least
    number of rows per leaf, so ``min_to_split`` is twice that number."""
    rnd = random.Random(seed)
    trees = [int(round(x)) for x in np.linspace(200, 1000, 50)]
    depths = [10, 15, 20, 25, 30]
    out = []
    for t in range(1, n + 1):
        per_leaf = rnd.choice([1, 2, 4])
        out.append({"trial": t, "num_trees": rnd.choice(trees), "max_depth": rnd.choice(depths),
                    "min_to_split": 2 * per_leaf, "min_per_leaf": per_leaf,
                    "features_per_split": rnd.choice(["sqrt", "all"]),
                    "bootstrap": rnd.choice([True, False])})
    return out


def forest(params: dict, seed: int) -> RandomForestClassifier:
    """MLlib forest for drawn settings."""
    # Larger node groups per pass mean fewer passes over the data when
    # hundreds of trees grow level by level; node ids are cached between
    # levels instead of being recomputed from the tree.
    return RandomForestClassifier(featuresCol="features", labelCol="is_churn",
                                  numTrees=params["num_trees"], maxDepth=params["max_depth"],
                                  minInstancesPerNode=params["min_per_leaf"],
                                  featureSubsetStrategy=params["features_per_split"],
                                  bootstrap=params["bootstrap"], seed=seed,
                                  maxMemoryInMB=1024, cacheNodeIds=True)


def without_copies(params: dict) -> dict:
    """Settings of the smallest forest that predicts what one with ``params`` does.  Trees
    that all learn from every row and every feature are copies of each other, so
    one of them votes as all do."""
    copies = params["features_per_split"] == "all" and not params["bootstrap"]
    return {**params, "num_trees": 1} if copies else params


#: A forest that is fitted alone has its rows in up to so many partitions, each of at
#: least so many rows.
FOREST_PARTITIONS, FOREST_PARTITION_ROWS = 8, 1_000


def spread_for_forest(rows: DataFrame) -> DataFrame:
    """``rows`` in more partitions, if there are few.  MLlib looks for the best splits of
    tree nodes in as many tasks as the rows have partitions.  Which rows go where depends
    on the users alone, so that a seed gives the same trees on every cluster."""
    parts = min(FOREST_PARTITIONS, rows.count() // FOREST_PARTITION_ROWS)
    if parts <= rows.rdd.getNumPartitions():
        return rows
    return materialize(rows.repartition(parts, "msno").sortWithinPartitions("msno"))


# -------------------------------------------------------------- GLM

def aliased_columns(df: DataFrame, cols: list[str]) -> list[str]:
    """Columns that are constant or a linear combination of earlier ones
    (intercept first), found by a pivot-free Cholesky pass over the Gram
    matrix.  The Gram matrix is one aggregate of (k+1)(k+2)/2 sums."""
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in cols]
    k = len(xs)
    aggs = [F.sum(xs[i] * xs[j]).alias(f"g{i}_{j}") for i in range(k) for j in range(i, k)]
    row = df.agg(*aggs).first()
    g = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            g[i, j] = g[j, i] = row[f"g{i}_{j}"] or 0.0
    kept: list[int] = []
    aliased = []
    scale = max(np.max(np.abs(np.diag(g))), 1.0)
    for j in range(k):
        idx = kept + [j]
        sub = g[np.ix_(idx, idx)]
        ok = True
        try:
            chol = np.linalg.cholesky(sub)
            ok = chol[-1, -1] ** 2 > 1e-9 * max(g[j, j], 1e-12) and g[j, j] > 1e-12 * scale
        except np.linalg.LinAlgError:
            ok = False
        if ok:
            kept.append(j)
        elif j > 0:
            aliased.append(cols[j - 1])
    return aliased


def glm_inference(train: DataFrame, cols: list[str]) -> tuple[DataFrame, dict]:
    """Unpenalised binomial GLM with intercept: one row per term (intercept
    first) with estimate, standard error, z and two-sided p; aliased columns
    get nulls.  Also returns deviance, null deviance and AIC."""
    spark = train.sparkSession
    aliased = set(aliased_columns(train, cols))
    used = [c for c in cols if c not in aliased]
    data = VectorAssembler(inputCols=used, outputCol="features").transform(
        train.withColumns({c: F.col(c).cast("double") for c in used})) if used else None
    glr = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="features",
                                      labelCol="is_churn", fitIntercept=True, regParam=0.0,
                                      maxIter=100, solver="irls")
    model = glr.fit(data)
    s = model.summary
    se, zv, pv = s.coefficientStandardErrors, s.tValues, s.pValues
    rows = [("(Intercept)", float(model.intercept), float(se[-1]), float(zv[-1]), float(pv[-1]))]
    pos = {c: i for i, c in enumerate(used)}
    for c in cols:
        if c in pos:
            i = pos[c]
            rows.append((c, float(model.coefficients[i]), float(se[i]), float(zv[i]), float(pv[i])))
        else:
            rows.append((c, None, None, None, None))
    report = {"deviance": s.deviance, "null_deviance": s.nullDeviance, "aic": s.aic,
              "aliased": sorted(aliased)}
    return spark.createDataFrame(
        rows, "term string, estimate double, std_error double, z_value double, p_value double"), report


# -------------------------------------------------------------- sequences

def flatten_sequences(rows: DataFrame, inputs: tuple[str, ...]) -> DataFrame:
    """``rows`` with one ``features_raw`` vector: the sequences named by ``inputs``,
    each an array of vectors, one after the other."""
    flat = array_to_vector(F.concat(*[F.flatten(name) for name in inputs]))
    return rows.select("msno", "split", "is_churn", flat.alias("features_raw"))


def sequence_classifier(n_inputs: int, seed: int, hidden: int = 32, max_iter: int = 200) -> Pipeline:
    """Scaling fitted on the training rows, then a feed-forward network with a softmax
    output trained on cross-entropy."""
    scaler = StandardScaler(inputCol="features_raw", outputCol="features", withMean=True)
    network = MultilayerPerceptronClassifier(featuresCol="features", labelCol="is_churn",
                                             layers=[n_inputs, hidden, 2], seed=seed,
                                             maxIter=max_iter, blockSize=128)
    return Pipeline(stages=[scaler, network])


def timed(label: str):
    """Context manager logging elapsed wall time of a training step."""
    class _T:
        def __enter__(self):
            self.t = time.time()
            return self

        def __exit__(self, *exc):
            self.elapsed = time.time() - self.t
            log.warning("%s took %.1f s", label, self.elapsed)
    return _T()