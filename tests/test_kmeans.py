"""The distributed fit equals a plain-Python run of the same rule."""

from __future__ import annotations

import random

import pytest

from bruteforce import lloyd, nearest
from zonal.operators.kmeans import beside_models, FitRule, fit, fit_vectors

FEATURES = ["x", "y", "z"]


def _frame(spark, points):
    return spark.createDataFrame([tuple(float(v) for v in p) for p in points], "x double, y double, z double")


def _blobs(seed, n=300):
    rnd = random.Random(seed)
    centres = [(2.0, 3.0, 14.0), (11.0, 4.0, 9.0), (19.0, 4.5, 15.0), (25.0, 6.5, 11.0)]
    pts = []
    for _ in range(n):
        c = rnd.choice(centres)
        pts.append(tuple(round(v + rnd.gauss(0, 2.5), 1) for v in c))
    pts += pts[:20]  # repeated rows count each time
    return pts


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fit_matches_plain_lloyd(spark, seed):
    pts = _blobs(seed)
    init = pts[:4]
    model = fit(_frame(spark, pts), FEATURES, init)
    cents, passes, converged = lloyd(pts, init)
    assert model.passes == passes
    assert model.converged == converged
    for a, b in zip(model.centroids, cents):
        assert a == pytest.approx(b, abs=1e-12)


def test_empty_cluster_keeps_its_centroid(spark):
    pts = [(0.0, 0.0, 0.0), (1.0, 0.0, 0.0), (0.0, 1.0, 0.0), (10.0, 10.0, 10.0)]
    init = [(0.0, 0.0, 0.0), (1000.0, 1000.0, 1000.0), (10.0, 10.0, 10.0)]
    model = fit(_frame(spark, pts), FEATURES, init)
    assert model.centroids[1] == (1000.0, 1000.0, 1000.0)
    assert model.trace[-1].sizes[1] == 0
    assert model.centroids == tuple(lloyd(pts, init)[0])


def test_ties_go_to_the_lowest_cluster_id(spark):
    # (5, 0, 0) is equally far from both centroids.
    pts = [(5.0, 0.0, 0.0)]
    model = fit(_frame(spark, pts), FEATURES, [(0.0, 0.0, 0.0), (10.0, 0.0, 0.0)], FitRule(max_passes=1))
    assert model.centroids[0] == (5.0, 0.0, 0.0)
    assert model.centroids[1] == (10.0, 0.0, 0.0)
    assert nearest((5.0, 0.0, 0.0), [(0.0, 0.0, 0.0), (10.0, 0.0, 0.0)]) == 0


def test_pass_cap_stops_an_unsettled_fit(spark):
    pts = _blobs(7)
    model = fit(_frame(spark, pts), FEATURES, pts[:4], FitRule(max_passes=2))
    assert model.passes == 2
    cents, passes, converged = lloyd(pts, pts[:4], max_passes=2)
    assert model.converged == converged
    assert model.centroids == tuple(cents)


def test_answer_does_not_depend_on_partitioning(spark):
    pts = _blobs(4)
    df = _frame(spark, pts)
    answers = {fit(df, FEATURES, pts[:4], num_partitions=p).centroids for p in (1, 2, 3, 5, 8)}
    assert len(answers) == 1


def test_label_matches_driver_nearest(spark):
    pts = _blobs(5, 100)
    model = fit(_frame(spark, pts), FEATURES, pts[:4])
    labels = [r[0] for r in _frame(spark, pts).select(model.label()).collect()]
    assert labels == [model.nearest(p) for p in pts]


def test_non_finite_points_get_no_label(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, 1.0), (float("nan"), 1.0, 1.0), (float("inf"), 1.0, 1.0), (None, 1.0, 1.0)],
        "x double, y double, z double",
    )
    model = fit(df.limit(1), FEATURES, [(1.0, 1.0, 1.0)])
    assert [r[0] for r in df.select(model.label()).collect()] == [0, None, None, None]


def test_vector_fit_equals_column_fit(spark):
    pts = _blobs(6, 150)
    arr = spark.createDataFrame([([float(v) for v in p],) for p in pts], "p array<double>")
    vec = fit_vectors(arr, "p", pts[:4])
    col = fit(_frame(spark, pts), FEATURES, pts[:4])
    assert vec.centroids == col.centroids
    assert vec.passes == col.passes


def test_summary_sizes_sum_to_points(spark):
    pts = _blobs(8, 120)
    df = _frame(spark, pts)
    model = fit(df, FEATURES, pts[:4])
    rows = model.summary(df).collect()
    assert [r["cluster_id"] for r in rows] == [0, 1, 2, 3]
    assert sum(r["n"] for r in rows) == len(pts)


def test_points_beside_models_carry_plain_numbers(spark):
    points = spark.createDataFrame([(1.0, 1.0), (6.0, 0.0)], "x double, y double")
    models = {7: [(0.0, 1.0), (2.0, 1.0), (6.0, 3.0)], 9: [(5.0, 0.0)]}
    rows = beside_models(points, ["x", "y"], models)
    assert {kind for _, kind in rows.dtypes} == {"double", "int"}
    far = float("inf")
    # The first point is as near to centroid 0 as to centroid 1.
    assert sorted(tuple(r) for r in rows.drop("x", "y").collect()) == [
        (7, 1.0, 1.0, 29.0, 1.0, 0), (7, 37.0, 17.0, 9.0, 9.0, 2), (9, 1.0, far, far, 1.0, 0), (9, 17.0, far, far, 17.0, 0)
    ]
