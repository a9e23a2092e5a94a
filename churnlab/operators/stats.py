"""Descriptive statistics: the tables behind the exploration charts.

Every statistic aggregates on the executors; the frames that are joined back
or windowed without a partition key are aggregates whose size is bounded by a
domain (classes, segments, calendar days, ages), never by the data volume.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from churnlab.functions.binomial import clopper_pearson_pct, normal_cdf
from churnlab.functions.dates import ymd_to_date
from churnlab.functions.quantiles import (
    QUARTILES, box_stats, counted, exact_quantiles, quantiles_from_counts,
)
from churnlab.operators.features import clean_gender, member_features, one_member_row, transaction_features
from churnlab.functions.ranking import running_totals
from churnlab.schemas import LOG_MEASURES
from churnlab.session import materialize


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: SQL type, rows, nulls, exact
    distinct non-null values and, for numbers, min, exact quartiles, mean
    and max.

    Columns are stacked into one long frame (name, number, text) so each
    statistic is a single grouped aggregate with one distinct count, instead
    of one ``count(DISTINCT)`` per column multiplying rows.
    """
    fields = df.schema.fields
    numeric = {f.name for f in fields if isinstance(f.dataType, NumericType)}
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.lit(f.name).alias("column_name"),
                 (F.col(f.name).cast("double") if f.name in numeric
                  else F.lit(None).cast("double")).alias("num"),
                 F.col(f.name).cast("string").alias("txt"))
        for i, f in enumerate(fields)])).alias("c")).select("c.*")
    basic = long.groupBy("ordinal", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("txt").isNull()).alias("nulls"),
        F.count_distinct("txt").alias("distinct_values"),
        F.min("num").alias("min"), F.avg("num").alias("mean"), F.max("num").alias("max"))
    q = exact_quantiles(long, ["ordinal"], "num", QUARTILES).drop("n")
    types = df.sparkSession.createDataFrame(
        [(i, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "ordinal int, data_type string")
    return (basic.join(types, "ordinal").join(q, "ordinal", "left")
            .orderBy("ordinal")
            .select("column_name", "data_type", "rows", "nulls",
                    F.col("distinct_values").cast("long").alias("distinct_values"),
                    "min", "q1", "median", "q3", "mean", "max"))


def value_frequencies(labels: DataFrame, members: DataFrame, payments: DataFrame) -> DataFrame:
    """Count and percentage of each value of the categorical columns.

    Values are shown as text: integers without decimals, prices with their
    decimal, null as null and the empty gender as its own value.
    """
    sources = [(labels, ["is_churn"]),
               (members, ["gender", "city", "registered_via"]),
               (payments, ["payment_method_id", "payment_plan_days", "plan_list_price",
                           "actual_amount_paid"])]
    frames = []
    for table, cols in sources:
        long = table.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in cols])).alias("c")).select("c.*")
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        total = F.sum("n").over(Window.partitionBy("column_name"))
        frames.append(counts.withColumn("pct", 100.0 * F.col("n") / total))
    return _union(frames)


def member_crosstab(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Member rows per gender, city, channel and churn class (null when unlabelled)."""
    j = members.join(labels.select("msno", "is_churn"), "msno", "left")
    return (j.groupBy(clean_gender(F.col("gender"), "unknown").alias("gender"),
                      "city", "registered_via", "is_churn")
            .agg(F.count(F.lit(1)).alias("n")))


def rate_with_interval(counts: DataFrame, x: str, n: str, pct: str) -> DataFrame:
    """Add a percentage and its exact 95% interval from counts ``x`` of ``n``."""
    ci = clopper_pearson_pct(F.col(x), F.col(n))
    return counts.withColumns({pct: 100.0 * F.col(x) / F.col(n), "_ci": ci}).withColumns({
        "lower_pct": F.col("_ci.lower"), "upper_pct": F.col("_ci.upper")}).drop("_ci")


def churn_rate_by_segment(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Churn percentage with exact intervals by gender, channel and city,
    ranked by rate within each segment type."""
    mem = one_member_row(members)
    users = labels.select("msno", "is_churn").join(mem, "msno")
    g = F.lower(F.trim(F.col("gender")))
    long = users.select("is_churn", F.explode(F.array(
        F.struct(F.lit("gender").alias("segment_type"),
                 F.when(g.isin("male", "female"), g).alias("segment")),
        F.struct(F.lit("registered_via").alias("segment_type"),
                 F.col("registered_via").cast("string").alias("segment")),
        F.struct(F.lit("city").alias("segment_type"),
                 F.col("city").cast("string").alias("segment")))).alias("s"))
    counts = (long.select("is_churn", "s.*").filter(F.col("segment").isNotNull())
              .groupBy("segment_type", "segment")
              .agg(F.count(F.lit(1)).alias("users"),
                   F.count_if(F.col("is_churn") == 1).alias("churned")))
    out = rate_with_interval(counts, "churned", "users", "churn_pct")
    rank = F.dense_rank().over(Window.partitionBy("segment_type").orderBy(F.desc("churn_pct")))
    return out.withColumn("rank", rank).select(
        "segment_type", "segment", "users", "churned", "churn_pct", "lower_pct", "upper_pct", "rank")


def churn_rate_by_activity(logs: DataFrame, labels: DataFrame) -> DataFrame:
    """Churn percentage with exact intervals by number of listening rows."""
    per_user = logs.groupBy("msno").agg(F.count(F.lit(1)).alias("log_rows"))
    counts = (per_user.join(labels.select("msno", "is_churn"), "msno")
              .groupBy("log_rows")
              .agg(F.count(F.lit(1)).alias("users"),
                   F.count_if(F.col("is_churn") == 1).alias("churned")))
    return rate_with_interval(counts, "churned", "users", "churn_pct").select(
        "log_rows", "users", "churned", "churn_pct", "lower_pct", "upper_pct")


BEHAVIOURS = {"auto_renew": "is_auto_renew", "cancel": "is_cancel",
              "method": "payment_method_id", "plan_days": "payment_plan_days"}
_PAY_ORDER = ["transaction_date", "membership_expire_date", "payment_method_id",
              "payment_plan_days", "plan_list_price", "actual_amount_paid", "is_auto_renew",
              "is_cancel"]


def usual_behaviour(payments: DataFrame) -> DataFrame:
    """Each user's most frequent value of each behaviour; a tie goes to the
    value seen first in payment order.  Two aggregations over a long frame:
    count and first position per (user, behaviour, value), then the pick."""
    order = F.struct(*_PAY_ORDER)
    long = payments.select("msno", order.alias("pos"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("behaviour"), F.col(col).alias("value"))
        for name, col in BEHAVIOURS.items()])).alias("b")).select("msno", "pos", "b.*")
    per_value = long.groupBy("msno", "behaviour", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("first"))
    return per_value.groupBy("msno", "behaviour").agg(
        F.min_by("value", F.struct((-F.col("n")).alias("neg_n"), F.col("first"))).alias("value"))


def churn_rate_by_usual_behaviour(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Churn percentage with exact intervals by each user's modal auto-renew
    flag, cancel flag, payment method and plan length."""
    counts = (usual_behaviour(payments).join(labels.select("msno", "is_churn"), "msno")
              .groupBy("behaviour", "value")
              .agg(F.count(F.lit(1)).alias("users"),
                   F.count_if(F.col("is_churn") == 1).alias("churned")))
    return rate_with_interval(counts, "churned", "users", "churn_pct").select(
        "behaviour", "value", "users", "churned", "churn_pct", "lower_pct", "upper_pct")


def male_share_by_city_method(members: DataFrame) -> DataFrame:
    """Share of men with exact intervals per city and channel among member
    rows with a stated gender (channel 13 excluded)."""
    g = F.lower(F.trim(F.col("gender")))
    rows = members.filter(g.isin("male", "female") & (F.col("registered_via") != 13))
    counts = rows.groupBy("city", "registered_via").agg(
        F.count_if(g == "male").alias("male"), F.count_if(g == "female").alias("female"))
    counts = counts.withColumn("_n", F.col("male") + F.col("female"))
    return rate_with_interval(counts, "male", "_n", "male_pct").select(
        "city", "registered_via", "male", "female", "male_pct", "lower_pct", "upper_pct")


def user_behaviour_by_class(labels: DataFrame, logs: DataFrame, payments: DataFrame) -> DataFrame:
    """Per labelled user: log rows, means and exact medians of unique songs
    and seconds, total paid and mean plan length, with the label."""
    # Aggregate first and join labelled keys after, so partial aggregates
    # (not raw log rows) are what the shuffle moves.
    labelled = labels.select("msno").distinct()
    # Counts, means and medians come from value counts, saved after one pass over the logs.
    measured = logs.select("msno", F.explode(F.create_map(
        F.lit("num_unq"), F.col("num_unq").cast("double"), F.lit("total_secs"), F.col("total_secs"))).alias("measure", "value"))
    counts = materialize(counted(measured, ["msno", "measure"], "value").join(labelled, "msno"))

    def of(measure: str, value: Column) -> Column:
        return F.when(F.col("measure") == measure, value)
    n, known = F.col("_cnt"), F.when(F.col("value").isNotNull(), F.col("_cnt"))
    means = counts.groupBy("msno").agg(F.sum(of("num_unq", n)).alias("log_rows"), *[
        (F.sum(of(m, F.col("value") * n)) / F.sum(of(m, known))).alias(f"mean_{m}") for m in ("num_unq", "total_secs")])
    medians = quantiles_from_counts(counts.filter("value is not null"), ["msno", "measure"], "value", {"median": 0.5}).groupBy("msno").agg(*[
        F.max(of(m, F.col("median"))).alias(f"median_{m}") for m in ("num_unq", "total_secs")])
    pay = (payments.groupBy("msno")
           .agg(F.sum("actual_amount_paid").alias("total_paid"),
                F.avg("payment_plan_days").alias("mean_plan_days")).join(labelled, "msno"))
    out = (labels.select("msno", "is_churn").join(means, "msno", "left")
           .join(medians, "msno", "left")
           .join(pay, "msno", "left"))
    return out.select("msno", "is_churn",
                      F.coalesce(F.col("log_rows"), F.lit(0)).cast("long").alias("log_rows"),
                      "mean_num_unq", "median_num_unq", "mean_total_secs", "median_total_secs",
                      "total_paid", "mean_plan_days")


def boxplot_stats(logs: DataFrame, labels: DataFrame) -> DataFrame:
    """Box-plot statistics of each labelled user's mean listening seconds,
    per churn class."""
    per_user = (logs.groupBy("msno").agg(F.avg("total_secs").alias("v"))
                .join(labels.select("msno", "is_churn"), "msno"))
    return box_stats(per_user, ["is_churn"], "v").select(
        "is_churn", "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        "outliers")


def value_histograms(members: DataFrame, logs: DataFrame) -> DataFrame:
    """Fixed-width histograms: plausible ages, registration years, log rows
    per user and log10 listening seconds."""
    def hist(df, name, value, width):
        b = F.lit(width) * F.floor(value / F.lit(width))
        return (df.select(b.cast("double").alias("bin_start")).groupBy("bin_start")
                .agg(F.count(F.lit(1)).alias("n")).withColumn("histogram", F.lit(name)))
    bd = members.filter((F.col("bd") > 0) & (F.col("bd") < 100))
    per_user = logs.groupBy("msno").agg(F.count(F.lit(1)).alias("rows"))
    secs = logs.filter((F.col("total_secs") > 0) & (F.col("total_secs") < 1e5))
    return _union([
        hist(bd, "bd", F.col("bd"), 1),
        hist(members, "registration_year", F.floor(F.col("registration_init_time") / 10000), 1),
        hist(per_user, "rows_per_user", F.col("rows"), 1),
        hist(secs, "log10_secs", F.log10(F.col("total_secs")), 0.1),
    ]).select("histogram", "bin_start", "n")


def labelled_ages(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Plausible ages of member rows whose user is labelled, with the label."""
    return (members.filter((F.col("bd") > 0) & (F.col("bd") < 100))
            .join(labels.select("msno", "is_churn"), "msno").select("is_churn", "bd"))


def gaussian_density(values: DataFrame, groups: list[str], value: str, bandwidth: float | None = None,
                     points: int = 512) -> DataFrame:
    """Gaussian kernel density of each group on a grid of ``points`` from three
    bandwidths below the smallest value to three above the largest.

    Without a ``bandwidth`` it follows the data: the sample standard deviation times
    n^(-1/5); groups with fewer than two different values then have no density.  The
    grid is evaluated against value counts, so the values should be whole numbers in a
    bounded range, such as years or days.
    """
    counts = values.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("c"))
    h = F.lit(bandwidth) if bandwidth else F.stddev_samp(value) * F.pow(F.count(value), F.lit(-0.2))
    span = (values.groupBy(*groups).agg(F.min(value).alias("least"), F.max(value).alias("most"), F.count(value).alias("n"), h.alias("h"))
            .filter("h > 0"))
    low, high = F.col("least") - 3 * F.col("h"), F.col("most") + 3 * F.col("h")
    grid = span.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).select(
        *groups, "n", "h", "point", (low + (high - low) * F.col("point") / (points - 1)).alias("x"))
    # Per group: points x distinct values, both bounded.
    kernel = F.col("c") * F.exp(-F.pow((F.col("x") - F.col(value)) / F.col("h"), 2) / 2)
    return (grid.join(counts, groups).groupBy(*groups, "point", "x", "n", "h").agg(F.sum(kernel).alias("s"))
            .select(*groups, "point", "x", (F.col("s") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density")))


def kernel_density_by_class(members: DataFrame, labels: DataFrame, bandwidth: float = 1.0) -> DataFrame:
    """Density of age per churn class."""
    return gaussian_density(labelled_ages(members, labels), ["is_churn"], "bd", bandwidth)


def tenure_density_by_class(labels: DataFrame, members: DataFrame, payments: DataFrame) -> DataFrame:
    """Density per churn class of labelled users' membership days (below 1000) and of the
    days from registration to the first payment."""
    paid = transaction_features(payments).select("msno", "membership_days", "transaction_date_first")
    users = (labels.select("msno", "is_churn").join(member_features(members).select("msno", "registration_date"), "msno")
             .join(paid, "msno"))
    days = F.when(F.col("membership_days") < 1000, F.col("membership_days").cast("int"))
    delay = F.datediff("transaction_date_first", "registration_date")
    measured = users.select("is_churn", F.explode(F.create_map(
        F.lit("membership_days"), days, F.lit("register_member_sub"), delay)).alias("measure", "value"))
    return gaussian_density(measured.filter("value is not null"), ["measure", "is_churn"], "value")


def age_ecdf_by_class(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Cumulative share of ages within each churn class."""
    counts = labelled_ages(members, labels).groupBy("is_churn", "bd").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("is_churn").orderBy("bd")
    cum = F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("n").over(Window.partitionBy("is_churn"))
    return counts.select("is_churn", "bd", "n", (cum / total).alias("cum_share"))


def age_rank_sum_test(members: DataFrame, labels: DataFrame) -> DataFrame:
    """One-sided rank-sum test that churned members are younger.

    Mid-ranks come from cumulative counts over distinct ages; the normal
    approximation carries the tie and continuity corrections.  With an empty
    class, or with one age alone, ``z`` and ``p_value`` are null.
    """
    counts = labelled_ages(members, labels).groupBy("bd").agg(
        F.count_if(F.col("is_churn") == 1).alias("a"),
        F.count_if(F.col("is_churn") == 0).alias("b"))
    # Fewer than 100 distinct ages: an unpartitioned window over them is bounded.
    w = Window.orderBy("bd").rowsBetween(Window.unboundedPreceding, -1)
    t = F.col("a") + F.col("b")
    ranked = counts.withColumn("_before", F.coalesce(F.sum(t).over(w), F.lit(0))) \
        .withColumn("_mid", F.col("_before") + (t + 1) / 2.0)
    agg = ranked.agg(
        F.sum("a").cast("double").alias("m"), F.sum("b").cast("double").alias("nn"),
        F.sum(F.col("a") * F.col("_mid")).alias("ra"),
        F.sum(F.pow(t.cast("double"), 3) - t).alias("ties"))
    N = F.col("m") + F.col("nn")
    w_stat = F.col("ra") - F.col("m") * (F.col("m") + 1) / 2
    sigma = F.sqrt(F.col("m") * F.col("nn") / 12
                   * ((N + 1) - F.try_divide(F.col("ties"), N * (N - 1))))
    z = F.try_divide(w_stat - F.col("m") * F.col("nn") / 2 + 0.5, sigma)
    out = agg.select(F.col("m").cast("long").alias("n_churned"),
                     F.col("nn").cast("long").alias("n_retained"),
                     w_stat.alias("w"), z.alias("z"))
    return out.withColumn("p_value", normal_cdf(F.col("z")))


def _pair_moments_fn(feats: list[str], shifts: list[float]):
    """Per-partition pairwise-complete moments of shifted features."""
    k = len(feats)
    iu, ju = np.triu_indices(k, 1)

    def run(batches):
        n = sa = saa = sab = None
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=float) - np.asarray(shifts)
            m = ~np.isnan(x)
            x0 = np.where(m, x, 0.0)
            mf = m.astype(float)
            bn, bsa, bsaa, bsab = mf.T @ mf, x0.T @ mf, (x0 * x0).T @ mf, x0.T @ x0
            if n is None:
                n, sa, saa, sab = bn, bsa, bsaa, bsab
            else:
                n, sa, saa, sab = n + bn, sa + bsa, saa + bsaa, sab + bsab
        if n is None:
            return
        yield pd.DataFrame({
            "i": iu.astype("int32"), "j": ju.astype("int32"), "n": n[iu, ju],
            "sa": sa[iu, ju], "sb": sa[ju, iu], "saa": saa[iu, ju], "sbb": saa[ju, iu],
            "sab": sab[iu, ju]})
    return run


def correlated_feature_pairs(df: DataFrame, threshold: float = 0.8,
                             exclude=("msno", "gender", "is_churn")) -> DataFrame:
    """Pairs of numeric features with Pearson r above ``threshold``, over
    the rows where both are present.

    Each partition turns its rows into pairwise moment matrices with NumPy
    (counts, sums, sums of squares and cross products of both-present rows,
    after shifting every feature by its mean for numerical stability) and
    emits one row per pair; a grouped sum merges the partitions.  The data
    is read once and only pairs x partitions rows are shuffled.  Pairs where
    a column is constant are undefined and left out.
    """
    feats = sorted(f.name for f in df.schema.fields
                   if isinstance(f.dataType, NumericType) and f.name not in exclude)
    data = materialize(df.select(*[F.col(c).cast("double").alias(c) for c in feats]))
    means = data.agg(*[F.avg(c).alias(c) for c in feats]).first()
    shifts = [float(means[c]) if means[c] is not None else 0.0 for c in feats]
    schema = "i int, j int, n double, sa double, sb double, saa double, sbb double, sab double"
    parts = data.mapInPandas(_pair_moments_fn(feats, shifts), schema)
    sums = parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in
                                         ("n", "sa", "sb", "saa", "sbb", "sab")])
    n, sa, sb = F.col("n"), F.col("sa"), F.col("sb")
    cov = n * F.col("sab") - sa * sb
    va = n * F.col("saa") - sa * sa
    vb = n * F.col("sbb") - sb * sb
    r = F.when((va > 0) & (vb > 0), cov / F.sqrt(va * vb))
    names = F.array(*[F.lit(c) for c in feats])
    return (sums.select(names[F.col("i")].alias("feature_a"), names[F.col("j")].alias("feature_b"),
                        r.alias("r"), n.cast("long").alias("n"))
            .filter(F.col("r") > threshold))


def daily_volume_seasonality(members: DataFrame, payments: DataFrame, logs: DataFrame) -> DataFrame:
    """Rows per day, weekday and month for registrations, payments, expiries
    and listening.  Month counts use only whole calendar years inside each
    series' span.  Each table is read once; everything after that works on saved day
    counts, whose size is bounded by the calendar."""
    series = [(members, {"registrations": "registration_init_time"}),
              (payments, {"payments": "transaction_date", "expiries": "membership_expire_date"}),
              (logs, {"logs": "date"})]
    days = materialize(_union([
        df.select(F.explode(F.array(*[F.struct(F.lit(name).alias("series"), F.col(c).alias("d")) for name, c in dates.items()])).alias("x"))
        .groupBy("x.series", ymd_to_date(F.col("x.d")).alias("d")).agg(F.count(F.lit(1)).alias("n"))
        for df, dates in series]).filter(F.col("d").isNotNull()))
    day = days.select("series", F.lit("day").alias("period_type"),
                      F.date_format("d", "yyyy-MM-dd").alias("period"), "n")
    weekday = (days.groupBy("series", F.date_format("d", "E").alias("period"))
               .agg(F.sum("n").alias("n")).withColumn("period_type", F.lit("weekday")))
    span = days.groupBy("series").agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    whole = (days.join(span, "series")
             .filter((F.make_date(F.year("d"), F.lit(1), F.lit(1)) >= F.col("lo"))
                     & (F.make_date(F.year("d"), F.lit(12), F.lit(31)) <= F.col("hi"))))
    month = (whole.groupBy("series", F.date_format("d", "MMM").alias("period"))
             .agg(F.sum("n").alias("n")).withColumn("period_type", F.lit("month")))
    return _union([day, weekday.select(*day.columns), month.select(*day.columns)]) \
        .withColumn("n", F.col("n").cast("long"))


def price_discrepancy_report(payments: DataFrame) -> DataFrame:
    """Rows, share and total by difference between list price and amount paid."""
    diff = (F.col("plan_list_price") - F.col("actual_amount_paid")).alias("diff")
    counts = payments.groupBy(diff).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("diff", "n", (100.0 * F.col("n") / total).alias("pct"),
                         (F.col("diff") * F.col("n")).alias("diff_total"))


def median_age_grid(members: DataFrame) -> DataFrame:
    """Exact median plausible age per city and channel."""
    rows = members.filter((F.col("bd") > 0) & (F.col("bd") < 100))
    counts = rows.groupBy("city", "registered_via", "bd").agg(F.count(F.lit(1)).alias("_cnt"))
    return quantiles_from_counts(counts, ["city", "registered_via"], "bd",
                                 {"median_bd": 0.5})


def activity_vs_payment_profile(logs: DataFrame, labels: DataFrame, payments: DataFrame,
                                members: DataFrame) -> DataFrame:
    """Box-plot statistics of users' log row counts by channel, payment
    method and auto-renew, each user counted once per payment and member row.

    Instead of materialising the row product, payments and members are
    counted per user and group and their product becomes a weight.
    """
    ct = logs.groupBy("msno").agg(F.count(F.lit(1)).alias("ct"))
    users = ct.join(labels.select("msno").distinct(), "msno")
    pay = payments.groupBy("msno", "payment_method_id", "is_auto_renew").agg(
        F.count(F.lit(1)).alias("kp"))
    mem = (members.filter(F.col("registered_via") != 13)
           .groupBy("msno", "registered_via").agg(F.count(F.lit(1)).alias("km")))
    j = users.join(pay, "msno").join(mem, "msno").withColumn("w", F.col("kp") * F.col("km"))
    groups = ["registered_via", "payment_method_id", "is_auto_renew"]
    return box_stats(j, groups, "ct", count_col="w").select(
        *groups, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def outlier_rules() -> dict:
    """Plausibility rules: name -> (table, predicate)."""
    return {
        "age_invalid": ("members", (F.col("bd") <= 0) | (F.col("bd") > 100)),
        "age_kept": ("members", (F.col("bd") > 10) & (F.col("bd") < 100)),
        "secs_kept": ("user_logs", F.abs(F.col("total_secs")) < 1e5),
        "secs_extreme": ("user_logs", F.abs(F.col("total_secs")) > 1e10),
    }


def outlier_counts(members: DataFrame, logs: DataFrame) -> DataFrame:
    """Rows matching each plausibility rule and their share of the table."""
    tables = {"members": members, "user_logs": logs}
    frames = []
    for table_name, table in tables.items():
        rules = {k: v for k, (t, v) in outlier_rules().items() if t == table_name}
        agg = table.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(cond).alias(k) for k, cond in rules.items()])
        frames.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(k).alias("rule"), F.col(k).alias("n"),
                     (F.col(k) / F.col("_rows")).alias("share")) for k in rules])).alias("r"))
            .select("r.*"))
    return _union(frames)


def plausible_rows(members: DataFrame, logs: DataFrame) -> DataFrame:
    """The member and listening rows that pass the plausibility rules, unchanged and in
    one table; columns that a row's table lacks are null."""
    tables = {"members": (members, "age_kept"), "user_logs": (logs, "secs_kept")}
    kept = [table.filter(outlier_rules()[rule][1]).select(F.lit(name).alias("source"), "*") for name, (table, rule) in tables.items()]
    return kept[0].unionByName(kept[1], allowMissingColumns=True)


def input_drift(training: DataFrame, incoming: DataFrame, names: list[str]) -> DataFrame:
    """How far the inputs of ``incoming`` rows are from those of ``training``: per input
    its place, name, rows, means, and ``ks``, the largest gap between the shares of both
    sides at or below any value (the Kolmogorov-Smirnov distance).

    Both tables hold the inputs as one array ``inputs`` in the order of ``names``.  All
    inputs are compared in one pass over value counts.  An empty side has no mean and no
    gap.
    """
    sides = {"training": training, "request": incoming}
    values = _union([table.select(F.posexplode("inputs").alias("place", "value"),
                                  *[F.lit(int(side == name)).alias(name) for name in sides]) for side, table in sides.items()])
    counts = values.groupBy("place", "value").agg(*[F.sum(name).alias(name) for name in sides])
    rows = {name: F.max(f"all_{name}") for name in sides}
    gap = F.abs(F.try_divide("cum_training", "all_training") - F.try_divide("cum_request", "all_request"))
    found = running_totals(counts, ["place"], "value", list(sides)).groupBy("place").agg(
        *[n.alias(f"{name}_rows") for name, n in rows.items()],
        *[F.try_divide(F.sum(F.col("value") * F.col(name)), n).alias(f"{name}_mean") for name, n in rows.items()], F.max(gap).alias("ks"))
    inputs = training.sparkSession.createDataFrame(list(enumerate(names)), "place int, feature string")
    return inputs.join(found, "place", "left").select(
        (F.col("place") + 1).alias("position"), "feature",
        *[F.coalesce(F.col(f"{name}_rows"), F.lit(0)).alias(f"{name}_rows") for name in sides], "training_mean", "request_mean", "ks")


def user_history(members: DataFrame, payments: DataFrame, logs: DataFrame, msno: str) -> DataFrame:
    """Every member, payment and log row of one user, as (source, date,
    JSON text of the other columns).  The key filter reaches the scans."""
    def rows(df, source, date_col):
        others = [c for c in df.columns if c not in ("msno", date_col)]
        return (df.filter(F.col("msno") == F.lit(msno))
                .select(F.lit(source).alias("source"), F.col(date_col).alias("event_date"),
                        F.to_json(F.struct(*others), {"ignoreNullFields": "false"}).alias("detail")))
    return _union([rows(members, "members", "registration_init_time"),
                   rows(payments, "payment_txns", "transaction_date"),
                   rows(logs, "user_logs", "date")])


QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_listening_quantiles(logs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of each listening measure in one pass.

    Greenwich-Khanna sketches merge across partitions; with ``accuracy``
    10,000 the rank error is at most n / 10,000, and every answer is a value
    that occurs in the column.
    """
    probs = list(QUANTILE_PROBS)
    agg = logs.agg(*[F.percentile_approx(F.col(m).cast("double"), probs, accuracy).alias(m)
                     for m in LOG_MEASURES])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(q).alias("q"), F.col(m)[i].alias("value"))
        for m in LOG_MEASURES for i, q in enumerate(probs)])).alias("x")).select("x.*")


def approx_daily_active_users(logs: DataFrame, rsd: float = 0.01,
                              exact_below: int = 200) -> DataFrame:
    """Distinct listening users per day from HyperLogLog++ sketches.

    Days whose estimate is under ``exact_below`` are recounted exactly over
    just their rows, so small days are exact and large days carry the
    sketch's ~1% standard error.
    """
    day = ymd_to_date(F.col("date")).alias("day")
    # One row per calendar day, read twice below.
    est = materialize(logs.groupBy(day).agg(F.approx_count_distinct("msno", rsd).alias("est"),
                                            F.count(F.lit(1)).alias("rows")))
    small = est.filter(F.col("est") < exact_below).select("day")
    # At most one row per calendar day.
    exact = (logs.withColumn("day", day).join(F.broadcast(small), "day", "left_semi")
             .groupBy("day").agg(F.count_distinct("msno").alias("exact")))
    return (est.join(exact, "day", "left")
            .select("day", F.coalesce(F.col("exact"), F.col("est")).cast("double")
                    .alias("active_users"), "rows"))


def plan_price_catalog(payments: DataFrame) -> DataFrame:
    """Distinct plan length and price combinations with payments, users and
    first and last payment date."""
    return payments.groupBy("payment_plan_days", "plan_list_price", "actual_amount_paid").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("msno").alias("users"),
        F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"))


def top_active_users(logs: DataFrame, members: DataFrame, k: int = 1000,
                     registered_before: int = 20160101) -> DataFrame:
    """The k established members with the most listening rows (ties by key).

    ``orderBy().limit(k)`` runs as a per-partition top-k merged at the end,
    so only k rows per partition move; the rank is numbered on those k.
    """
    established = (members.filter(F.col("registration_init_time") < registered_before)
                   .select("msno").distinct())
    # Count first, then keep established users: partial counts move, not log rows.
    counts = (logs.groupBy("msno").agg(F.count(F.lit(1)).alias("log_rows"))
              .join(established, "msno"))
    top = counts.orderBy(F.desc("log_rows"), F.asc("msno")).limit(k)
    # At most k rows.
    w = Window.orderBy(F.desc("log_rows"), F.asc("msno"))
    return top.select(F.row_number().over(w).alias("rank"), "msno", "log_rows")


def unknown_member_keys(members: DataFrame, payments: DataFrame, logs: DataFrame) -> DataFrame:
    """Keys in payments or logs without a member row, with their row counts."""
    pay = payments.groupBy("msno").agg(F.count(F.lit(1)).alias("payment_rows"))
    lg = logs.groupBy("msno").agg(F.count(F.lit(1)).alias("log_rows"))
    return (pay.join(lg, "msno", "full_outer").join(members.select("msno"), "msno", "left_anti")
            .select("msno", F.coalesce("payment_rows", F.lit(0)).alias("payment_rows"),
                    F.coalesce("log_rows", F.lit(0)).alias("log_rows")))
