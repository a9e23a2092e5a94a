"""Named per-group aggregate builders.

Each takes a column name and returns an aggregate ``Column``; they are meant
to be combined into one ``groupBy(...).agg(...)`` so a table is scanned and
shuffled once however many features are asked for.  Distinct counts use
``size(collect_set)`` because per-user value sets are tiny and several
``count(DISTINCT ...)`` in one aggregate would multiply rows through an
``Expand``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nunique(c: str) -> Column:
    """Exact number of distinct non-null values."""
    return F.size(F.collect_set(c)).cast("int")


def most_common(c: str) -> Column:
    """Most frequent value; the smallest value wins a tie."""
    return F.mode(c, deterministic=True)


def pcet_of_zero(c: str) -> Column:
    """Share of zeros among non-null values."""
    return F.try_divide(F.count_if(F.col(c) == 0), F.count(c))


def change_or_not(c: str) -> Column:
    """Number of distinct values minus one."""
    return (F.size(F.collect_set(c)) - 1).cast("int")


def find_positive_pct(c: str) -> Column:
    """Share of values above zero among non-null values."""
    return F.try_divide(F.count_if(F.col(c) > 0), F.count(c))


def binary_has(c: str) -> Column:
    """1 when the value varies within the group (min differs from max)."""
    return F.when(F.min(c) != F.max(c), 1).otherwise(0)


def std(c: str) -> Column:
    """Sample standard deviation (n - 1); null for fewer than two values."""
    return F.stddev_samp(c)


def std_or_zero(c: str) -> Column:
    """Sample standard deviation with single-row groups set to 0."""
    return F.coalesce(F.stddev_samp(c), F.lit(0.0))


def value_range(c: str) -> Column:
    """Largest minus smallest value."""
    return F.max(c) - F.min(c)


def method_mask(c: str = "payment_method_id", n: int = 45) -> Column:
    """Bit ``k - 1`` set when method ``k`` (1..n) occurs; other ids ignored.

    A bitwise OR is associative, so the flags aggregate map-side into one
    long per user instead of collecting sets.
    """
    return method_mask_expr(F.col(c), n)


def method_mask_expr(col: Column, n: int = 45) -> Column:
    """:func:`method_mask` over an arbitrary id expression."""
    return F.coalesce(
        F.bit_or(F.when(col.between(1, n), F.call_function("shiftleft", F.lit(1).cast("long"), col - 1))),
        F.lit(0).cast("long"))


def mask_to_flags(mask: Column, n: int = 45) -> Column:
    """A ``long`` bit mask to an ``array<int>`` of n 0/1 flags."""
    return F.array(*[F.shiftright(mask, k).bitwiseAND(F.lit(1)).cast("int") for k in range(n)])


def mask_to_columns(mask: Column, prefix: str = "payment_method_id_", n: int = 45) -> list[Column]:
    """A bit mask to n named 0/1 columns ``prefix1`` .. ``prefixn``."""
    return [F.shiftright(mask, k - 1).bitwiseAND(F.lit(1)).cast("int").alias(f"{prefix}{k}")
            for k in range(1, n + 1)]
