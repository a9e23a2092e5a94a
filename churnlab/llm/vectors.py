"""Helpers for tables of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def all_within(vector: str, limit: float) -> Column:
    """Whether a column of vectors holds numbers alone, none null, not a number or as
    large as ``limit``.  False for a null or empty vector."""
    fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < limit))
    return F.coalesce((F.size(vector) > 0) & fine, F.lit(False))


def whole_parts(vector: str, factor: int, shift: int = 0) -> Column:
    """Every entry, as double, times ``factor``, rounded down, plus ``shift``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor) + shift)


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def total(parts: DataFrame, shape: tuple[int, ...], kind: str) -> np.ndarray:
    """The sum of arrays of one shape, given as rows ``slot`` and ``value``.  Spark adds
    them up; one number for each slot reaches the driver."""
    found = np.zeros(int(np.prod(shape)), kind)
    for slot, value in parts.groupBy("slot").agg(F.sum("value")).collect():
        found[slot] = value
    return found.reshape(shape)


def slots(array: np.ndarray) -> Iterator[pa.RecordBatch]:
    """An array as rows for :func:`total`."""
    yield pa.record_batch({"slot": np.arange(array.size, dtype="int32"), "value": array.ravel()})
