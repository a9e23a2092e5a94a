"""Clustering of vectors around centroids, with distances to fixed pivots as a filter.

The distance of every vector to a few pivots is computed once and stored with it.  By
the triangle inequality the difference between a vector's and a centroid's distance to
a pivot can't exceed the distance between the two.  In each round most centroids are
ruled out that way, and only the others are compared with the vector, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from churnlab.llm import vectors as V
from churnlab.llm.common import materialize
from churnlab.session import scratch_dir

#: Length of the vectors, and steps for each unit of an entry.
LENGTH, STEPS = 64, 256
#: Entries as large as this are left out: squared distances would not fit 64 bits.
LARGEST = 2.0 ** 19
CLUSTERS, ROUNDS, PIVOTS = 40, 5, 8
#: Rows that are compared at a time.
ROWS_AT_ONCE = 4096


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of whole numbers, pair by pair."""
    apart = points - others
    return np.einsum("ij,ij->i", apart, apart)


def distances_to(points: np.ndarray, fixed: np.ndarray) -> np.ndarray:
    """The distance of every point to each of a few fixed ones."""
    return np.sqrt(np.stack([squared_distances(points, one) for one in fixed], axis=1).astype("f8"))


def choose_pivots(candidates: np.ndarray, most: int = PIVOTS) -> np.ndarray:
    """Up to ``most`` different rows, each as far as possible from those before it."""
    chosen, away = [0], np.zeros(len(candidates))
    while len(chosen) < min(most, len(candidates)):
        away += distances_to(candidates, candidates[chosen[-1:]])[:, 0]
        away[chosen] = -1
        chosen.append(int(away.argmax()))
    return candidates[chosen]


def nearest(points: np.ndarray, pivot_distances: np.ndarray, centroids: np.ndarray,
            centroid_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of every point's nearest centroid (of equals the first) and its exact
    squared distance."""
    least = np.zeros((len(points), len(centroids)))
    for mine, theirs in zip(pivot_distances.T, centroid_pivots.T):
        np.maximum(least, np.abs(mine[:, None] - theirs), out=least)
    reached = np.sqrt(squared_distances(points, centroids[least.argmin(axis=1)]).astype("f8"))
    # A hair more than the rounding error of the distances.
    rows, numbers = np.nonzero(least <= (reached * (1 + 1e-9) + 1e-6)[:, None])
    found = np.full(least.shape, np.iinfo("i8").max)
    found[rows, numbers] = squared_distances(points[rows], centroids[numbers])
    best = found.argmin(axis=1)
    return best, found[np.arange(len(points)), best]


class _Assignment:
    """Assigns batches of stored points to the centroids of one round."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids, self.centroid_pivots = centroids, distances_to(centroids, pivots)

    def parts(self, batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            points = V.matrix(part.column("point"))
            yield part, points, *nearest(points, V.matrix(part.column("pivot_distances")), self.centroids, self.centroid_pivots)

    def sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each centroid the sum of its points, and their number."""
        found = np.zeros((len(self.centroids), self.centroids.shape[1] + 1), "i8")
        for batch in batches:
            for _, points, numbers, _ in self.parts(batch):
                np.add.at(found, numbers, np.hstack([points, np.ones((len(points), 1), "i8")]))
        yield from V.slots(found)

    def rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, numbers, distances in self.parts(batch):
                yield pa.record_batch({"vec_id": part.column("vec_id"), "cluster": numbers.astype("i4"), "distance": distances})


def cluster_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", length: int = LENGTH,
                    clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and ``distance`` (squared, in steps) of every vector, and
    the final centroids as rows of whole numbers.

    The first centroids are the vectors whose identifiers, after the seed and a colon,
    have the smallest SHA-256; fewer vectors than ``clusters`` make fewer clusters.  A
    centroid without vectors stays where it is.  Left out are vectors that are null, have
    another length, or hold an entry that is null, not finite or beyond ``LARGEST``.
    Repeated rows count one by one, a null identifier is read as an empty one, and an
    empty table gives no rows.  Other columns aren't read.
    """
    spark = table.sparkSession
    points = table.filter((F.size(vector_column) == length) & V.all_within(vector_column, LARGEST)).select(
        F.col(id_column).alias("vec_id"), V.whole_parts(vector_column, STEPS).alias("point"))
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(mark, "point").select("point").limit(clusters).collect()
    kind = points.schema["vec_id"].dataType.simpleString()
    if not first:
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long"), np.zeros((0, length), "i8")
    centroids = np.array([row.point for row in first], "i8")
    pivots = choose_pivots(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = distances_to(V.matrix(batch.column("point")), pivots)
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "point": batch.column("point"),
                                   "pivot_distances": pa.array(list(away), pa.list_(pa.float64()))})

    folder = scratch_dir(spark, "pivot-table")
    points.mapInArrow(measure, f"vec_id {kind}, point array<long>, pivot_distances array<double>").write.parquet(folder)
    stored = spark.read.parquet(folder)
    for _ in range(rounds):
        parts = stored.mapInArrow(_Assignment(centroids, pivots).sums, "slot int, value long")
        sums = V.total(parts, (len(centroids), length + 1), "i8")
        counts = sums[:, -1:]
        centroids = np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids)
    assigned = stored.mapInArrow(_Assignment(centroids, pivots).rows, f"vec_id {kind}, cluster int, distance long")
    return materialize(assigned), centroids


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``assigned`` with the summed distances of each row's cluster and of all, and a
    digest of its cluster's centroid.  One row for each cluster is sent to all tasks."""
    sums = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [sha256(",".join(map(str, one.tolist())).encode()).hexdigest() for one in centroids]
    rows = [(number, found, sum(sums.values()), digests[number]) for number, found in sums.items()]
    of_clusters = assigned.sparkSession.createDataFrame(
        rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(of_clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
