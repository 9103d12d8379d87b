"""Nearest neighbours and hard negatives against plain scans over all vectors."""

import numpy as np
from pyspark.sql import functions as F

from roofline.llm.negatives import hard_negatives, minable
from roofline.llm.neighbours import nearest, searchable

SCHEMA = "vec_id long, embedding array<float>, label int, score string, shard string"
NAN, INFINITE = float("nan"), float("inf")


def invented(n, size, seed=1):
    """Vectors with many exact copies, a clump of near copies, various lengths and rows that can't take part."""
    pick = np.random.default_rng(seed)
    vectors = np.round(pick.normal(size=(n, size)), 3)
    vectors[n // 2 : 3 * n // 4] = vectors[0] + np.round(pick.normal(size=(n // 4, size)) / 100, 3)
    vectors[3 * n // 4 :] = vectors[1]
    vectors[::17] *= 3
    rows = [(k, [float(x) for x in v], int(pick.integers(3)), "x", "y") for k, v in enumerate(vectors.astype(np.float32))]
    odd = [None, [], [None] * size, [NAN] * size, [INFINITE] + [0.0] * (size - 1), [0.0] * size]
    return rows + [(10_000 + 20 * k, v, 1, "x", "y") for k, v in enumerate(odd)] + rows[:5] + [(None, [1.0] * size, 1, "x", "y")]


def usable(rows, zeros):
    kept = {r[0]: r for r in rows if r[0] is not None and r[1] and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1])}
    return [r for r in kept.values() if zeros or any(r[1])]


def test_nearest_neighbours_are_found(spark):
    rows = invented(3000, 16)
    table = searchable(spark.createDataFrame(rows, SCHEMA))
    good = usable(rows, zeros=False)
    ids, vectors = np.array([r[0] for r in good]), np.array([r[1] for r in good], float)
    for shard_rows in (500, 16_384):
        found = {}
        for r in sorted(nearest(table, 20, F.col("vec_id") % 20 == 0, shard_rows).collect()):
            found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        hits = 0
        for query, near in found.items():
            scores = vectors @ vectors[ids == query][0]
            best = [k for k in np.lexsort((ids, -scores)) if ids[k] != query][:20]
            hits += len({k for k, _ in near} & set(ids[best]))
            assert len({k for k, _ in near}) == 20 and near == sorted(near, key=lambda x: (-x[1], x[0]))
            assert all(abs(scores[ids == k][0] - score) < 1e-9 for k, score in near)
        assert found.keys() == {k for k in ids if k % 20 == 0} and hits >= 0.95 * 20 * len(found)


def test_few_and_short_vectors(spark):
    rows = [(0, [1.0, 0.0], 0, "", ""), (1, [2.0], 0, "", ""), (2, [1.0, 5.0], 0, "", ""), (3, [1.0, 5.0], 0, "", "")]
    table = searchable(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(r) for r in sorted(nearest(table, 20, F.col("vec_id") == 0).collect())] == [(0, 1, 1, 2.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0)]
    assert nearest(table.limit(0), 20, F.lit(True)).count() == 0
    assert hard_negatives(minable(spark.createDataFrame(rows, SCHEMA)).limit(0), F.lit(True)).count() == 0


def test_hard_negatives_are_exact(spark):
    rows = [(k, v and [None if x is None else x if not np.isfinite(x) else float(np.floor(50 * x)) for x in v], *r) for k, v, *r in invented(2000, 12)]
    table = minable(spark.createDataFrame([*rows, (20_000, [1.0] * 12, None, "", "")], SCHEMA))
    good = usable(rows, zeros=True)
    ids, vectors, labels = np.array([r[0] for r in good]), np.array([r[1] for r in good], int), np.array([r[2] for r in good])
    expected = set()
    for a in np.flatnonzero(ids % 40 == 0):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        others = [k for k in order if labels[k] != labels[a]]
        for p in [k for k in order if labels[k] == labels[a] and k != a][:5]:
            near = [k for k in others if 30 * scores[p] <= 100 * scores[k] <= 90 * scores[p]][:10]
            expected |= {(ids[a], ids[p], rank, ids[k], scores[p], scores[k]) for rank, k in enumerate(near, 1)}
    for shard_rows in (300, 16_384):
        found = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 40 == 0, shard_rows=shard_rows).collect()]
        assert len(found) == len(expected) and set(found) == expected
