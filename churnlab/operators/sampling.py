"""Repeatable splits, resamples and audits.

Every random choice is a :func:`churnlab.functions.draws.uniform` draw of a
key and a seed, so results do not depend on partitioning, retries or row
order.  Exact sizes come from :func:`churnlab.functions.ranking.exact_rank`,
which never sorts the whole table in one task.  Only class counts (two
numbers) reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.draws import uniform
from churnlab.functions.ranking import exact_rank
from churnlab.operators.cohort import split_column
from churnlab.session import materialize

DEFAULT_SEED = 42
SPLITS = ("train", "val", "test")


def random_split_assignment(users: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Independent per-user draw: below 0.6 train, below 0.8 val, else test."""
    return users.select("msno").distinct().select(
        "msno", split_column(F.col("msno"), seed).alias("split"))


def aligned_users(labels: DataFrame, members: DataFrame) -> DataFrame:
    """Labelled users that have a member row (exact key match)."""
    return labels.select("msno", "is_churn").join(members.select("msno"), "msno", "left_semi")


def holdout_sizes(n: int, test_share: float = 0.2, val_share: float = 0.2) -> tuple[int, int, int]:
    """Test takes ceil(test_share n), val ceil(val_share (n - test)), train the rest."""
    test = math.ceil(test_share * n)
    val = math.ceil(val_share * (n - test))
    return n - test - val, val, test


def user_holdout_split(labels: DataFrame, members: DataFrame, seed: int = DEFAULT_SEED,
                       test_share: float = 0.2, val_share: float = 0.2) -> DataFrame:
    """Exact-size train / val / test split of the labelled members.

    Users are ordered by their seeded draw (ties by key); the first
    ``ceil(0.2 n)`` go to test, the next ``ceil(0.2 (n - test))`` to val.
    """
    users = aligned_users(labels, members)
    n = users.count()
    _, val, test = holdout_sizes(n, test_share, val_share)
    ranked = exact_rank(users, uniform(F.col("msno"), seed), "msno")
    split = (F.when(F.col("rank") <= test, "test")
             .when(F.col("rank") <= test + val, "val").otherwise("train"))
    # One small row per user, read by every table the split is carried to.
    return materialize(ranked.select("msno", split.alias("split"), "is_churn"))


def carry_split(table: DataFrame, assignment: DataFrame) -> DataFrame:
    """Restrict a table to the assigned users and tag each row with the
    user's split; all of a user's rows follow the user."""
    return table.join(assignment.select("msno", "split"), "msno")


def class_counts(labels: DataFrame) -> dict[int, int]:
    """Rows per ``is_churn`` value (a two-row aggregate)."""
    return {r["is_churn"]: r["n"] for r in
            labels.groupBy("is_churn").agg(F.count(F.lit(1)).alias("n")).collect()}


def undersampled_user_set(labels: DataFrame, ratio: float = 1.0,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep every user of the less frequent class and exactly
    ``min(n_majority, n_minority / ratio)`` majority users drawn without
    replacement by a seeded per-user draw."""
    counts = class_counts(labels)
    if len(counts) < 2:
        return labels.select("msno", "is_churn")
    minority = min(counts, key=lambda k: (counts[k], k))
    majority = next(k for k in counts if k != minority)
    keep = min(counts[majority], int(counts[minority] / ratio))
    major = labels.filter(F.col("is_churn") == majority).select("msno", "is_churn")
    drawn = (exact_rank(major, uniform(F.col("msno"), seed), "msno")
             .filter(F.col("rank") <= keep).drop("rank"))
    return labels.filter(F.col("is_churn") == minority).select("msno", "is_churn").unionByName(drawn)


def round_half_even(x: float) -> int:
    return int(round(x))


def oversample_minority(rows: DataFrame, seed: int = DEFAULT_SEED, ratio: float = 1 / 3,
                        label: str = "is_churn") -> DataFrame:
    """Keep every class-0 row and replace the class-1 rows with exactly
    ``round(n0 * ratio)`` draws with replacement (half to even).

    Class-1 rows are numbered by an exact distributed rank; draw ``i`` picks
    row ``floor(u(i) * n1)``.  The draws are an equi-join on that number, so
    nothing is collected and each row is picked about ``m / n1`` times.
    """
    counts = class_counts(rows.select(F.col(label).alias("is_churn")))
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    zeros = rows.filter(F.col(label) == 0)
    m = round_half_even(n0 * ratio)
    if n1 == 0 or m == 0:
        return zeros
    spark = rows.sparkSession
    ones = exact_rank(rows.filter(F.col(label) == 1), uniform(F.col("msno"), seed + 1), "msno",
                      rank_col="_row")
    draws = (spark.range(m)
             .select(F.floor(uniform(F.col("id"), seed) * n1).cast("long").alias("_pick"))
             .withColumn("_row", F.col("_pick") + 1).drop("_pick"))
    picked = draws.join(ones, "_row").drop("_row")
    return zeros.unionByName(picked)


def five_percent_log_sample(logs: DataFrame, fraction: float = 0.05,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep each log row independently with probability ``fraction``.

    The draw depends on the row's values and its position among identical
    copies: identical rows are counted (partial aggregation keeps that
    cheap), each copy ``j`` is kept when ``u(row, j) < fraction``, and kept
    copies are emitted again.
    """
    cols = logs.columns
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
    counted = logs.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    kept = F.size(F.filter(
        F.sequence(F.lit(1), F.col("_copies").cast("int")),
        lambda j: uniform(F.concat(key, F.lit("#"), j.cast("string")), seed) < fraction))
    return (counted.withColumn("_kept", kept).filter(F.col("_kept") > 0)
            .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_kept"))))
            .select(*cols))


def split_audit(assignment: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct users and churn share per table and split.

    ``assignment`` holds ``msno, split, is_churn``; every table is joined to
    it, counted per user and then per split (two small aggregates).  Splits
    without users appear with zero counts and a null share.
    """
    parts = []
    for name, table in tables.items():
        # Rows per user first (map-side combined), then the assignment join.
        per_user = (table.groupBy("msno").agg(F.count(F.lit(1)).alias("rows"))
                    .join(assignment.select("msno", "split", "is_churn"), "msno"))
        per_split = (per_user.groupBy("split")
                     .agg(F.sum("rows").cast("long").alias("rows"),
                          F.count(F.lit(1)).alias("users"),
                          F.avg("is_churn").alias("churn_share"))
                     .withColumn("table_name", F.lit(name)))
        parts.append(per_split)
    spark = assignment.sparkSession
    grid = spark.createDataFrame([(t, s) for t in tables for s in SPLITS], "table_name string, split string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (grid.join(out, ["table_name", "split"], "left")
            .select("table_name", "split",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                    F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"),
                    "churn_share"))


def aligned_user_tables(labels: DataFrame, members: DataFrame, logs: DataFrame,
                        payments: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Restrict labels, members, logs and payments to labelled members.

    Returns the report (rows before and after, users kept, per table) and
    the four restricted tables.
    """
    users = aligned_users(labels, members).select("msno").withColumn("_kept", F.lit(1))
    before = {"labels": labels, "members": members, "user_logs": logs, "payment_txns": payments}
    after = {k: v.join(users.select("msno"), "msno", "left_semi") for k, v in before.items()}
    reports = []
    for name, table in before.items():
        # Rows per user first (map-side combined), then tag the kept users.
        tagged = (table.groupBy("msno").agg(F.count(F.lit(1)).alias("_rows"))
                  .join(users, "msno", "left"))
        kept = F.col("_kept") == 1
        reports.append(tagged.agg(
            F.sum("_rows").cast("long").alias("rows_before"),
            F.coalesce(F.sum(F.when(kept, F.col("_rows"))), F.lit(0)).cast("long").alias("rows_after"),
            F.count_if(kept).alias("users_after"))
            .withColumn("table_name", F.lit(name)))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return report.select("table_name", "rows_before", "rows_after", "users_after"), after
