"""Exact global ranks without a single-partition sort.

``Window.orderBy(...)`` with no partition moves every row into one task.
Instead the sort key (a uniform draw in [0, 1)) is cut into a fixed number
of buckets; the per-bucket counts (at most ``buckets`` rows, a proven bound)
give each bucket its offset, and rows are numbered inside their bucket by a
window partitioned by bucket.  Uniform draws spread rows evenly, so each
bucket holds about ``n / buckets`` rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.session import materialize

DEFAULT_BUCKETS = 4096


def _offsets_frame(spark, rows, key: str, count: str, out: str, ascending: bool):
    """Exclusive running totals of at most ``buckets`` per-bucket counts,
    computed on the driver and returned as a small frame to broadcast."""
    ordered = sorted(((r[key], r[count]) for r in rows), reverse=not ascending)
    total, data = 0, []
    for k, n in ordered:
        data.append((k, total))
        total += n
    return spark.createDataFrame(data, f"{key} int, {out} long")


def exact_rank(df: DataFrame, draw: Column, tie: str, rank_col: str = "rank",
               partition: list[str] | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row ordered by
    ``(draw, tie)``, within each ``partition`` group if given.

    ``draw`` must lie in [0, 1).  The bucket offsets are a small aggregate
    (groups x buckets rows at most) joined back by broadcast.
    """
    partition = partition or []
    b = F.least(F.floor(draw * buckets).cast("int"), F.lit(buckets - 1))
    keyed = df.withColumns({"_draw": draw, "_bucket": b})
    counts = keyed.groupBy(*partition, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    if partition:
        # Bounded by (number of partition groups) x buckets rows.
        w = (Window.partitionBy(*partition).orderBy("_bucket")
             .rowsBetween(Window.unboundedPreceding, -1))
        offsets = counts.select(*partition, "_bucket",
                                F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    else:
        offsets = _offsets_frame(df.sparkSession, counts.collect(), "_bucket", "_n", "_offset",
                                 ascending=True)
    inner = Window.partitionBy(*partition, "_bucket").orderBy("_draw", tie)
    ranked = (keyed.join(F.broadcast(offsets), [*partition, "_bucket"])
              .withColumn(rank_col, F.col("_offset") + F.row_number().over(inner)))
    return ranked.drop("_draw", "_bucket", "_offset")


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add each row's 1-based position in the given order, without gaps or repeats.

    The rows are sorted over all tasks and written once, with their task's number and
    their place in it; the tasks' row counts (one number each) give the offsets.
    """
    place = materialize(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33).cast("int")
    counts = place.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets = _offsets_frame(df.sparkSession, counts, "_part", "_n", "_offset", ascending=True)
    return (place.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_offset") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
            .drop("_part", "_place", "_offset"))


#: Classes of values for each doubling; a class spans about a quarter of a percent.
VALUE_CLASSES = 256


def running_totals(rows: DataFrame, groups: list[str], value: str, cols: list[str]) -> DataFrame:
    """Add, for each of ``cols``, ``cum_<col>`` (the sum over the group's rows up to this
    one, by rising ``value``) and ``all_<col>`` (the sum over the group).

    A group must hold each value once (count first).  Values are cut into classes on a
    logarithmic scale; sums per group and class give every class its offset, and rows are
    only put in order within their class.  So a group of any size spreads over many
    tasks, and small and large groups take the same path.
    """
    number = F.col(value).cast("double")
    value_class = F.floor(F.signum(number) * F.log2(1 + F.abs(number)) * VALUE_CLASSES)
    rows = rows.withColumn("_class", value_class)
    keys = [*groups, "_class"]
    group = Window.partitionBy(*groups)
    before = group.orderBy("_class").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys).agg(*[F.sum(c).alias(f"_sum_{c}") for c in cols])
    offsets = sums.select(*[F.col(k).alias(f"_of_{k}") for k in keys],
                          *[F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_before_{c}") for c in cols],
                          *[F.sum(f"_sum_{c}").over(group).alias(f"all_{c}") for c in cols])
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys))
    inner = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(offsets, same)
            .withColumns({f"cum_{c}": F.col(f"_before_{c}") + F.sum(c).over(inner) for c in cols})
            .drop("_class", *[f"_of_{k}" for k in keys], *[f"_before_{c}" for c in cols]))


def running_totals_desc(df: DataFrame, order_col: str, cols: list[str], buckets: int = 1024,
                        rel_error: float = 1e-3) -> DataFrame:
    """Add running sums ``cum_<col>`` of ``cols`` over rows ordered by
    ``order_col`` descending (inclusive of the row).

    ``order_col`` must be distinct per row (aggregate first).  Approximate
    quantiles of the order column cut it into ranges of similar size, so a
    crowded region of values still spreads over many tasks; offsets come
    from per-range totals, a frame bounded by ``buckets`` rows.
    """
    from pyspark.ml.feature import Bucketizer
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(v for v in df.approxQuantile(order_col, probs, rel_error) if v is not None))
    splits = [float("-inf")] + cuts + [float("inf")]
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")]
    b = Bucketizer(splits=splits, inputCol=order_col, outputCol="_bucket", handleInvalid="keep")
    keyed = b.transform(df)
    totals = keyed.groupBy("_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols]).collect()
    # At most ``buckets`` rows: offsets are summed on the driver.
    ordered = sorted(totals, key=lambda r: -r["_bucket"])
    running = {c: 0 for c in cols}
    data = []
    for r in ordered:
        data.append((float(r["_bucket"]), *[running[c] for c in cols]))
        for c in cols:
            running[c] += r[f"_t_{c}"] or 0
    offsets = df.sparkSession.createDataFrame(
        data, "_bucket double, " + ", ".join(f"_o_{c} long" for c in cols))
    inner = (Window.partitionBy("_bucket").orderBy(F.desc(order_col))
             .rowsBetween(Window.unboundedPreceding, 0))
    out = keyed.join(F.broadcast(offsets), "_bucket")
    out = out.withColumns({f"cum_{c}": F.col(f"_o_{c}") + F.sum(c).over(inner) for c in cols})
    return out.drop("_bucket", *[f"_o_{c}" for c in cols])
