"""Fitting every group at once equals fitting each group on its own."""

from __future__ import annotations

import random

import pytest

from bruteforce import first_distinct, lloyd
from zonal.operators.grouped import fit_by_group
from zonal.operators.kmeans import FitRule
from zonal.operators.seeding import first_distinct_seeds_by_group

FEATURES = ["x", "y", "z"]


def _rows(seed=0):
    rnd = random.Random(seed)
    rows = []
    sizes = {"hot": 400, "a": 60, "b": 25, "tiny": 3}  # one group holds most rows
    for g, n in sizes.items():
        for i in range(n):
            rows.append((g, i, round(rnd.uniform(0, 30), 1), round(rnd.uniform(0, 8), 1), round(rnd.uniform(0, 24), 1)))
    rows += rows[:10]  # repeats
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "g string, t int, x double, y double, z double")


def _expected(rows, k, rule=FitRule()):
    out = {}
    for g in sorted({r[0] for r in rows}):
        mine = [dict(zip(["g", "t", "x", "y", "z"], r)) for r in rows if r[0] == g]
        seeds = first_distinct(mine, lambda r: r["t"], FEATURES, k)
        pts = [tuple(r[f] for f in FEATURES) for r in mine]
        out[g] = lloyd(pts, seeds, rule.max_passes)
    return out


def _fit(spark, rows, k, **kwargs):
    df = _frame(spark, rows)
    seeds = first_distinct_seeds_by_group(df, "g", FEATURES, ["t"], k)
    return fit_by_group(df.select("g", *FEATURES), "g", FEATURES, seeds, k, **kwargs)


def _state(gf):
    return {r["g"]: ([tuple(c) for c in r["centroids"]], r["passes"], r["converged"]) for r in gf.state.collect()}


@pytest.fixture(params=["10MB", "-1"])
def state_limit(spark, request):
    """Sizes up to which Spark sends a table to all tasks."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_grouped_fit_equals_solo_fits(spark, state_limit):
    rows = _rows()
    got = _state(_fit(spark, rows, 4))
    want = _expected(rows, 4)
    assert set(got) == set(want)
    for g, (cents, passes, converged) in want.items():
        assert got[g][0] == [tuple(c) for c in cents], g
        assert got[g][1] == passes, g
        assert got[g][2] == converged, g


def test_group_with_fewer_distinct_points_than_k(spark):
    rows = [("solo", 0, 1.0, 1.0, 1.0), ("solo", 1, 1.0, 1.0, 1.0), ("solo", 2, 2.0, 2.0, 2.0)]
    got = _state(_fit(spark, rows, 4))
    assert got["solo"][0] == [(1.0, 1.0, 1.0), (2.0, 2.0, 2.0)]
    assert got["solo"][2] is True


def test_stopped_fit_resumes_to_the_same_answer(spark, scratch_dir):
    rows = _rows(3)
    state_dir = f"{scratch_dir}/state"
    first = _fit(spark, rows, 4, state_dir=state_dir, stop_after=2)
    assert first.state.filter("passes = 2").count() > 0
    resumed = _state(_fit(spark, rows, 4, state_dir=state_dir))
    fresh = _state(_fit(spark, rows, 4))
    assert resumed == fresh


def test_zones_count_every_point_once(spark):
    rows = _rows(5)
    df = _frame(spark, rows)
    gf = _fit(spark, rows, 4)
    zones = gf.zones(df).collect()
    per_group = {}
    for r in zones:
        per_group[r["g"]] = per_group.get(r["g"], 0) + r["n"]
    for g in per_group:
        assert per_group[g] == sum(1 for r in rows if r[0] == g)


def test_no_points_gives_no_zones(spark):
    df = spark.createDataFrame([], "g string, t int, x double, y double, z double")
    seeds = first_distinct_seeds_by_group(df, "g", FEATURES, ["t"], 4)
    gf = fit_by_group(df.select("g", *FEATURES), "g", FEATURES, seeds, 4)
    assert gf.state.count() == 0
    assert gf.zones(df).count() == 0
