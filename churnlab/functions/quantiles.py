"""Exact quantiles from value counts.

Values are first counted per group (partial aggregation shrinks repeats), then
numbered by running totals that never sort a whole group in one task
(:func:`churnlab.functions.ranking.running_totals`).  One huge group and many
small ones take the same path.  Quantiles use linear interpolation between order
statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.ranking import running_totals


def counted(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Rows per group and value: the input of :func:`quantiles_from_counts`."""
    return df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_cnt"))


def quantiles_from_counts(counts: DataFrame, groups: list[str], value: str,
                          probs: dict[str, float], count_col: str = "_cnt") -> DataFrame:
    """Per group: ``n`` and one column per named probability.

    ``counts`` has one row per group and distinct value with its weight in
    ``count_col``.  For probability p with n values, h = (n - 1) p and the
    quantile is x[floor h] + (h - floor h) (x[ceil h] - x[floor h]), with x
    the sorted values numbered from 0.
    """
    cum = running_totals(counts, groups, value, [count_col]).withColumns({
        "_end": F.col(f"cum_{count_col}"), "_n": F.col(f"all_{count_col}"),
        "_start": F.col(f"cum_{count_col}") - F.col(count_col)})
    aggs = [F.max("_n").cast("long").alias("n")]
    for name, p in probs.items():
        h = (F.col("_n") - 1) * F.lit(p)
        lo, hi = F.floor(h), F.ceil(h)
        at_lo = (F.col("_start") <= lo) & (lo < F.col("_end"))
        at_hi = (F.col("_start") <= hi) & (hi < F.col("_end"))
        aggs += [F.max(F.when(at_lo, F.col(value))).alias(f"_{name}_lo"),
                 F.max(F.when(at_hi, F.col(value))).alias(f"_{name}_hi"),
                 F.max(h - lo).alias(f"_{name}_f")]
    out = cum.groupBy(*groups).agg(*aggs)
    cols = [*groups, "n"]
    for name in probs:
        lo, hi, f = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        cols.append((lo + f * (hi - lo)).cast("double").alias(name))
    return out.select(*cols)


QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def box_stats(values: DataFrame, groups: list[str], value: str,
              count_col: str | None = None) -> DataFrame:
    """Box-plot statistics per group: n, quartiles, IQR, whiskers at the
    most extreme values within 1.5 IQR of the quartiles, and the number of
    values beyond them.  ``count_col`` gives each row a weight."""
    if count_col is None:
        counts = counted(values.filter(F.col(value).isNotNull()), groups, value)
        q = exact_quantiles(values, groups, value, QUARTILES)
    else:
        counts = (values.filter(F.col(value).isNotNull())
                  .groupBy(*groups, value).agg(F.sum(count_col).alias("_cnt")))
        q = quantiles_from_counts(counts, groups, value, QUARTILES)
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    # One row per group: bounded by the number of groups.
    j = counts.join(F.broadcast(q), groups)
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col(value)
    whisk = j.groupBy(*groups).agg(
        F.min(F.when(v >= lo_fence, v)).cast("double").alias("lower_whisker"),
        F.max(F.when(v <= hi_fence, v)).cast("double").alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < lo_fence) | (v > hi_fence), F.col("_cnt"))), F.lit(0))
        .cast("long").alias("outliers"))
    return q.join(whisk, groups)


def exact_quantiles(df: DataFrame, groups: list[str], value: str, probs: dict[str, float],
                    keys: DataFrame | None = None) -> DataFrame:
    """Exact quantiles of raw ``value`` rows per group; nulls are left out.

    ``keys`` (distinct group keys) restricts the result to those groups; it is joined to
    the counted values, after the map-side aggregation, rather than to the raw rows.
    """
    counts = counted(df.filter(F.col(value).isNotNull()), groups, value)
    if keys is not None:
        counts = counts.join(keys, keys.columns)
    return quantiles_from_counts(counts, groups, value, probs)
