"""Classification metrics over a scored table (label, probability).

All metrics are global aggregates over every row, never averages of
per-batch values.  The ROC curve counts rows per distinct score and turns
them into cumulative rates with a running sum over score ranges, so no
single task sorts every score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions.ranking import running_totals_desc
from churnlab.session import materialize

EPS = 1e-15


def stand_in_score(df: DataFrame) -> Column:
    """A fixed formula score used to exercise the metrics on the cohort
    table: higher discount, auto-renewal and listening lower the churn
    probability."""
    return 1.0 / (1.0 + F.exp(F.col("feature_discount_mean") / 50.0
                              + 2.0 * F.col("feature_autorenew") - 1.0
                              + F.col("avg_num_unq") / 30.0))


def with_prediction(df: DataFrame, prob: str = "probability", threshold: float = 0.5) -> DataFrame:
    return df.withColumn("prediction", (F.col(prob) >= threshold).cast("int"))


def confusion_matrix(scored: DataFrame, label: str = "is_churn",
                     pred: str = "prediction") -> DataFrame:
    """Users per actual and predicted class (all four cells) and their share."""
    counts = scored.agg(*[
        F.count_if((F.col(label) == a) & (F.col(pred) == p)).alias(f"c{a}{p}")
        for a in (0, 1) for p in (0, 1)], F.count(F.lit(1)).alias("total"))
    cells = counts.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                 F.col(f"c{a}{p}").alias("n"), F.col("total").alias("total"))
        for a in (0, 1) for p in (0, 1)])).alias("c")).select("c.*")
    return cells.select("actual", "predicted", "n",
                        F.when(F.col("total") > 0, F.col("n") / F.col("total")).alias("share"))


def class_metrics(scored: DataFrame, label: str = "is_churn", pred: str = "prediction") -> DataFrame:
    """tp, fp, fn, tn, precision, recall, F1 of class 1 (0 on an empty
    denominator) and accuracy."""
    y, p = F.col(label), F.col(pred)
    c = scored.agg(F.count_if((y == 1) & (p == 1)).alias("tp"),
                   F.count_if((y == 0) & (p == 1)).alias("fp"),
                   F.count_if((y == 1) & (p == 0)).alias("fn"),
                   F.count_if((y == 0) & (p == 0)).alias("tn"))

    def ratio(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return c.select("tp", "fp", "fn", "tn",
                    ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall"),
                    ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
                    F.when(tp + fp + fn + tn > 0, (tp + tn) / (tp + fp + fn + tn)).alias("accuracy"))


def roc_curve(scored: DataFrame, label: str = "is_churn", prob: str = "probability") -> DataFrame:
    """One point per distinct score t (tpr, fpr of rows scored at least t),
    a first point (null, 0, 0), and the trapezoid AUC on every row; null
    rates and AUC when a class is empty.

    Points ordered by falling threshold have non-decreasing fpr and tpr, so
    each trapezoid is built from a point and its own counts (the previous
    point is the running total minus them) and the AUC is one sum.
    """
    counts = materialize(scored.filter(F.col(prob).isNotNull())
                         .groupBy(F.col(prob).alias("threshold"))
                         .agg(F.count_if(F.col(label) == 1).alias("pos"),
                              F.count_if(F.col(label) == 0).alias("neg")))
    cum = running_totals_desc(counts, "threshold", ["pos", "neg"])
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = totals["P"] or 0, totals["N"] or 0
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    area = F.col("neg") * (2 * tp - F.col("pos"))
    auc = None
    if P > 0 and N > 0:
        auc = cum.agg(F.sum(area)).first()[0] / (2.0 * P * N)
    spark = scored.sparkSession
    start = spark.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    pts = cum.select("threshold", (fp / F.lit(N) if N else F.lit(None)).cast("double").alias("fpr"),
                     (tp / F.lit(P) if P else F.lit(None)).cast("double").alias("tpr"))
    if not (P and N):
        start = start.select("threshold", F.lit(None).cast("double").alias("fpr"),
                             F.lit(None).cast("double").alias("tpr"))
    return start.unionByName(pts).withColumn("auc", F.lit(auc).cast("double"))


def log_loss(scored: DataFrame, label: str = "is_churn", prob: str = "probability") -> DataFrame:
    """Rows and mean cross-entropy with probabilities clipped to
    [1e-15, 1 - 1e-15]."""
    p = F.col(prob)
    p = F.when(p < EPS, F.lit(EPS)).when(p > 1 - EPS, F.lit(1 - EPS)).otherwise(p)
    y = F.col(label)
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      (-F.avg(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"))
