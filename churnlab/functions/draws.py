"""Repeatable pseudo-random draws.

A draw is a pure function of a key and a seed: the first 8 hex digits of
``md5(seed || ':' || key)`` read as an unsigned number and divided by 2^32.
Unlike ``rand`` or ``randomSplit`` it does not depend on partitioning, task
order or retries, so a lost executor recomputes exactly the same rows, and
any SQL engine with ``md5`` reproduces it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = 4294967296.0


def uniform(key: Column, seed: int) -> Column:
    """Uniform draw in [0, 1) from ``key`` and ``seed``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(_SCALE)


def uniform_sql(key_sql: str, seed: int) -> str:
    """The same draw as DuckDB SQL text, for the result SQL of sampled queries."""
    return (f"(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::UBIGINT"
            f" / {_SCALE})")
