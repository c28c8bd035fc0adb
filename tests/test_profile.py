"""Cluster profiles: frequency, density, top locations, heavy hitters, sketches."""

from __future__ import annotations

from collections import Counter

import pytest

from zonal.operators import profile
from zonal.operators.kmeans import KMeansModel
from zonal.plans import tickets as TK

CODES = ["street_code1", "street_code2", "street_code3"]


def _tickets(spark, rows):
    schema = "summons_number bigint, vehicle_color string, street_code1 int, street_code2 int, street_code3 int"
    return spark.createDataFrame(rows, schema)


def _rows():
    rows = []
    n = 0
    # Cluster 0 near the origin: one busy location and two quiet ones.
    for loc, times in [((1, 1, 1), 6), ((2, 2, 2), 2), ((3, 3, 3), 1)]:
        for _ in range(times):
            n += 1
            rows.append((n, "BK", *loc))
    # Cluster 1 far away: two equally busy locations.
    for loc in [(90000, 90000, 90000), (90001, 90000, 90000)]:
        for _ in range(3):
            n += 1
            rows.append((n, "BLK", *loc))
    rows.append((n + 1, "BLACK", 1, 1, 1))  # not an accepted spelling
    rows.append((n + 2, "BK", None, 1, 1))  # incomplete
    return rows


MODEL = KMeansModel(tuple(CODES), ((0.0, 0.0, 0.0), (90000.0, 90000.0, 90000.0), (-5e5, -5e5, -5e5)))


def test_density_by_hand(spark):
    got = {r["cluster_id"]: r for r in TK.cluster_density(_tickets(spark, _rows()), MODEL).collect()}
    assert set(got) == {0, 1}  # the empty cluster has no row
    assert (got[0]["tickets"], got[0]["locations"], got[0]["peak"]) == (9, 3, 6)
    assert got[0]["score"] == pytest.approx(0.5)
    assert (got[1]["tickets"], got[1]["locations"], got[1]["peak"], got[1]["score"]) == (6, 2, 3, 1.0)


def test_top_locations_rank_and_share(spark):
    rows = TK.top_ticket_locations(_tickets(spark, _rows()), MODEL, top=2).orderBy("cluster_id", "rank").collect()
    assert [(r["cluster_id"], r["rank"], r["street_code1"], r["n"]) for r in rows] == [
        (0, 1, 1, 6), (0, 2, 2, 2), (1, 1, 90000, 3), (1, 2, 90001, 3),
    ]
    assert rows[0]["share"] == pytest.approx(6 / 9)


def test_heavy_hitters_match_brute_force(spark):
    rows = _rows()
    got = {(r["cluster_id"], r["street_code1"]) for r in TK.heavy_hitter_locations(_tickets(spark, rows), MODEL, share=0.3).collect()}
    pts = [r for r in rows if r[1] in TK.BLACK_SPELLINGS and None not in r[2:]]
    counts = Counter((MODEL.nearest(r[2:]), r[2:]) for r in pts)
    totals = Counter(MODEL.nearest(r[2:]) for r in pts)
    want = {(c, loc[0]) for (c, loc), n in counts.items() if n >= 0.3 * totals[c]}
    assert got == want


def test_sketch_estimate_is_close(spark):
    rows = [(i, "BK", i % 500, (i * 7) % 300, 5) for i in range(5000)]
    model = KMeansModel(tuple(CODES), ((0.0, 0.0, 0.0),))
    est = TK.approx_distinct_locations(_tickets(spark, rows), model).first()
    exact = len({(r[2], r[3], r[4]) for r in rows})
    assert est["tickets"] == 5000
    assert abs(est["locations_est"] - exact) <= 0.05 * exact


def test_sizes_include_empty_clusters(spark):
    df = spark.createDataFrame([(0,), (0,), (2,), (None,)], "cluster_id int")
    assert sorted(tuple(r) for r in profile.sizes(df, 4).collect()) == [(0, 2), (1, 0), (2, 1), (3, 0)]
