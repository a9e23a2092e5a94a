"""Source mixing, whitening and clustering on small tables, against plain versions.

All rows are made up for the tests.
"""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.llm import centroid_clustering, queries, source_mixing, whitening

DOCUMENTS = "doc_id long, text string, source string, size string, target string, _copy int"
VECTORS = "vec_id long, embedding array<float>, steps string, cluster string"


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(["word"] * draw.randint(1, 60)) + ("\n" if i % 3 else " ##1"), f"s{draw.choice('0000012345')}", "x", "y", 1)
            for i in range(900)]
    rows += [(900, None, "s1", None, None, None), (901, "", None, None, None, None), (902, " \t", "blank", None, None, None),
             (903, "one two", None, None, None, None), (None, "three", "s2", None, None, None), (5, "five", "s3", None, None, None),
             (904, "long " * 40_000, "s5", None, None, None), rows[7], rows[7]]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5)


def plain_targets(sizes, cycle=(5, 2, 1), most=3):
    """Shares by weight; what is over a limit is shared again until none is."""
    order = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: cycle[i % len(cycle)] for i, name in enumerate(order)}
    full = {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        open_ones = [name for name in order if name not in full]
        found = {name: left * weights[name] / sum(weights[n] for n in open_ones) for name in open_ones}
        over = [name for name in open_ones if found[name] > most * sizes[name]]
        if not over:
            return full | found
        full |= {name: most * sizes[name] for name in over}


def test_sources_reach_their_targets(docs):
    rows = source_mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    texts = [(r.doc_id, len((r.text or "").split())) for r in docs.collect()]
    assert sorted(((r.doc_id, r.size) for r in rows), key=repr) == sorted(texts, key=repr)
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    targets = plain_targets(sizes)
    for source, target in targets.items():
        mine = [r for r in rows if r.source == source]
        assert all(r.source_size == sizes[source] and r.target == pytest.approx(target) for r in mine)
        taken = sum(r.size * r.copies for r in mine)
        # Whole documents: the last one decides how near the target can be reached.
        assert abs(taken - target) <= max(r.size for r in mine) / 2
        # A pass over the whole source comes before any document's next copy.
        assert max(r.copies for r in mine) - min(r.copies for r in mine if r.size) <= 1 if taken else True
        assert all(r.copies <= 3 for r in mine)


def test_better_documents_come_first_and_reruns_agree(docs):
    once = source_mixing.mix_sources(docs, weight=F.when(F.col("doc_id") % 2 == 0, 8.0).otherwise(1.0), share_cycle=(1, 7))
    rows = once.filter("source = 's0' and size < 100").collect()
    share = {even: np.mean([r.copies for r in rows if (r.doc_id % 2 == 0) == even]) for even in (True, False)}
    assert share[True] > share[False] + 0.2
    again = source_mixing.mix_sources(docs.repartition(2), weight=F.when(F.col("doc_id") % 2 == 0, 8.0).otherwise(1.0), share_cycle=(1, 7))
    assert sorted(once.collect(), key=repr) == sorted(again.collect(), key=repr)


def test_the_draw_follows_the_order_of_keys(docs):
    """The documents taken once more are those with the smallest keys."""
    text = F.coalesce("text", F.lit(""))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(11), "doc_id", text), 11) + 0.5) / 2.0 ** 53
    keys = {(r.doc_id, r.n): r.key for r in docs.select(
        "doc_id", source_mixing.word_count(text).alias("n"), (-F.log(draw) / source_mixing.plain_prose(text)).alias("key")).collect()}
    rows = [r for r in source_mixing.mix_sources(docs).collect() if r.source == "s0" and r.size > 1]
    more = [keys[r.doc_id, r.size] for r in rows if r.copies == max(x.copies for x in rows)]
    less = [keys[r.doc_id, r.size] for r in rows if r.copies < max(x.copies for x in rows)]
    assert more and less and max(more) <= min(less)


def test_repeated_documents(docs):
    some = docs.filter("doc_id between 10 and 400")
    mix = source_mixing.mix_sources(some)
    out = source_mixing.repeat_documents(some, mix)
    assert out.columns == some.columns and out.count() == mix.agg(F.sum("copies")).first()[0]


def test_mixing_an_empty_table(docs):
    assert source_mixing.mix_sources(docs.limit(0)).collect() == []


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors around a few centres, with repeated rows and rows that can't be used."""
    draw = np.random.default_rng(4)
    centres = draw.normal(0, 1, (7, 64))
    points = (centres[draw.integers(0, 7, 700)] + draw.normal(0, 0.2, (700, 64)) * np.linspace(0.1, 2, 64)).astype("f4")
    rows = [(i, row.tolist(), "x", "y") for i, row in enumerate(points)]
    bad = [None, [], [1.0] * 63, [None] + [1.0] * 63, [float("nan")] + [1.0] * 63, [float("inf")] + [1.0] * 63]
    rows += [(1000 + i, row, None, None) for i, row in enumerate(bad)] + [rows[3], (None, rows[5][1], None, None)]
    return spark.createDataFrame(rows, VECTORS).repartition(4)


def usable(vectors):
    return [(r.vec_id, np.array(r.embedding, "f8")) for r in vectors.collect()
            if r.embedding and len(r.embedding) == 64 and None not in r.embedding and np.isfinite(r.embedding).all()]


def test_whitening_agrees_with_a_plain_eigenproblem(vectors):
    table = usable(vectors)
    x = np.floor(64 * np.stack([row for _, row in table])).astype("i8") + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    covariance = (x - sums / n).T @ (x - sums / n) / n
    values, axes = np.linalg.eigh(covariance)
    steps = whitening.usable_vectors(vectors)
    fitted = whitening.fit_whitening(steps)
    assert fitted.n == n and fitted.sums == sums.tolist()
    assert np.allclose(fitted.values, values[::-1][:32], rtol=1e-9)
    assert np.allclose(fitted.explained, values[::-1][:32] / values.sum(), rtol=1e-9)
    assert np.abs(np.abs(np.sum(fitted.vectors * axes[:, ::-1][:, :32], axis=0)) - 1).max() < 1e-9
    assert whitening.identity_error(steps, fitted) < 1e-9
    rows = whitening.whiten(steps, fitted).collect()
    exact = sorted((vec_id or -1, sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums))) for (vec_id, _), row in zip(table, x))
    assert sorted((r.vec_id or -1, int(r.deviation)) for r in rows) == exact
    projected = (x - sums / n) @ fitted.vectors / np.sqrt(fitted.values)
    by_id = {r.vec_id: r.whitened for r in rows}
    assert all(np.allclose(by_id[vec_id], row) for (vec_id, _), row in zip(table, projected))


@pytest.mark.parametrize("values", [
    [5.0] * 20 + [1.0] * 20, np.geomspace(1e4, 1e-4, 50), [3.0, 3.0 - 1e-9, 1.0] + [0.0] * 9, [1.0], np.r_[np.full(40, 2.0), 7.0],
    1 + np.arange(60) * 1e-7])
def test_contours_find_every_large_eigenvalue(values):
    values = np.sort(np.array(values))[::-1]
    axes = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    symmetric = (axes * values) @ axes.T
    symmetric = (symmetric + symmetric.T) / 2
    found, vectors = whitening.largest_eigenpairs(symmetric, 32)
    expected = values[values > 1e-12 * values.sum()][:32]
    assert np.allclose(found, expected, rtol=1e-6, atol=1e-13 * values.sum())
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
    assert np.abs(symmetric @ vectors - vectors * found).max() < 1e-12 * values[0]
    assert whitening.eigenvalues_above(symmetric, (values[0] + values[-1]) / 2 + 1e-8) == (values > (values[0] + values[-1]) / 2 + 1e-8).sum()


def test_whitening_without_variance_or_rows(spark, vectors):
    same = spark.createDataFrame([(1, [0.5] * 3), (2, [0.5] * 3)], "vec_id long, embedding array<double>")
    fitted = whitening.fit_whitening(whitening.usable_vectors(same))
    assert fitted.n == 2 and not len(fitted.values)
    assert [list(r.whitened) for r in whitening.whiten(whitening.usable_vectors(same), fitted).collect()] == [[], []]
    assert whitening.fit_whitening(whitening.usable_vectors(vectors.limit(0))) is None


def plain_clusters(table, clusters=40, rounds=5):
    """Every vector against every centroid, with Python's whole numbers."""
    points = [(vec_id, np.floor(256 * row).astype("i8")) for vec_id, row in table]
    first = sorted(points, key=lambda p: (sha256(f"2:{'' if p[0] is None else p[0]}".encode()).hexdigest(), p[1].tolist()))
    centroids = [row for _, row in first[:clusters]]

    def assign():
        return [min((int(((row - c) ** 2).sum()), number) for number, c in enumerate(centroids)) for _, row in points]
    for _ in range(rounds):
        numbers = [number for _, number in assign()]
        for number in set(numbers):
            mine = [row for (_, row), k in zip(points, numbers) if k == number]
            centroids[number] = np.array([int(total) // len(mine) for total in np.sum(mine, axis=0)])
    return [(vec_id, number, distance) for (vec_id, _), (distance, number) in zip(points, assign())], centroids


def test_clusters_agree_with_comparing_everything(vectors):
    expected, expected_centroids = plain_clusters(usable(vectors))
    assigned, centroids = centroid_clustering.cluster_vectors(vectors)
    assert centroids.tolist() == [c.tolist() for c in expected_centroids]
    assert sorted(map(tuple, assigned.collect()), key=repr) == sorted(expected, key=repr)
    rows = centroid_clustering.with_inertia(assigned, centroids).collect()
    assert {r.inertia for r in rows} == {sum(distance for *_, distance in expected)}
    for r in rows:
        assert r.cluster_inertia == sum(distance for _, number, distance in expected if number == r.cluster)
        assert r.centroid_sha256 == sha256(",".join(str(int(x)) for x in expected_centroids[r.cluster]).encode()).hexdigest()


def test_few_equal_or_no_vectors(spark, vectors):
    few = vectors.filter("vec_id in (3, 4)")
    rows = centroid_clustering.cluster_vectors(few)[0].collect()
    assert len(rows) == 3 and {r.distance for r in rows} == {0}
    assert centroid_clustering.with_inertia(*centroid_clustering.cluster_vectors(vectors.limit(0))).collect() == []


def test_queries_return_a_row_for_each_component(spark, tmp_path, vectors):
    vectors.drop("steps", "cluster").write.parquet(f"{tmp_path}/embeddings.parquet")
    out = queries.whitened_embeddings(spark, str(tmp_path))
    assert out.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    rows = out.filter("vec_id = 8").collect()
    assert sorted(r.component for r in rows) == list(range(1, 33)) and rows[0].n == 702
    assert queries.embedding_clusters(spark, str(tmp_path)).count() == 702
