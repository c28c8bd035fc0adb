"""Starting centroids are reproducible and follow their rules."""

from __future__ import annotations

import random

from bruteforce import first_distinct
from zonal.operators.seeding import (
    first_distinct_seeds,
    first_distinct_seeds_by_group,
    hashed_distinct_seeds,
    hashed_distinct_seeds_by_group,
)

FEATURES = ["x", "y", "z"]


def _rows(n=200, seed=0):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        g = rnd.choice(["p", "q", "r"])
        # Few distinct values so repeats hide distinct tuples early in the order.
        out.append((g, rnd.randint(0, 50), float(rnd.randint(0, 2)), float(rnd.randint(0, 1)), float(rnd.randint(0, 1))))
    return out


def _frame(spark, rows):
    return spark.createDataFrame(rows, "g string, t int, x double, y double, z double")


def test_first_distinct_seeds(spark):
    rows = _rows()
    dicts = [dict(zip(["g", "t", "x", "y", "z"], r)) for r in rows]
    for k in (1, 4, 12):
        got = first_distinct_seeds(_frame(spark, rows), FEATURES, ["t"], k)
        assert got == first_distinct(dicts, lambda r: r["t"], FEATURES, k)


def test_first_distinct_seeds_by_group(spark):
    rows = _rows(seed=1)
    got = first_distinct_seeds_by_group(_frame(spark, rows), "g", FEATURES, ["t"], 4).collect()
    for g in ("p", "q", "r"):
        mine = [dict(zip(["g", "t", "x", "y", "z"], r)) for r in rows if r[0] == g]
        want = first_distinct(mine, lambda r: r["t"], FEATURES, 4)
        have = [tuple(r[f] for f in FEATURES) for r in sorted((r for r in got if r["g"] == g), key=lambda r: r["cluster_id"])]
        assert have == want


def test_hashed_seeds_are_distinct_and_stable(spark):
    rows = _rows(seed=2)
    df = _frame(spark, rows)
    a = [tuple(r) for r in hashed_distinct_seeds(df, FEATURES, 4, 42).collect()]
    b = [tuple(r) for r in hashed_distinct_seeds(df.repartition(7), FEATURES, 4, 42).collect()]
    assert a == b
    assert len({r[1:] for r in a}) == 4
    assert [r[0] for r in a] == [0, 1, 2, 3]
    per_group = hashed_distinct_seeds_by_group(df, "g", FEATURES, 4, 42).collect()
    for g in ("p", "q", "r"):
        mine = [tuple(r[f] for f in FEATURES) for r in per_group if r["g"] == g]
        assert len(mine) == len(set(mine)) == 4
