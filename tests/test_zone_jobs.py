"""Values of the zone and ticket jobs against plain-Python fits of the same rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from bruteforce import first_distinct, lloyd, nearest, round_away
from test_players import ALL, FEATURES, finite, log, made_up_shots, zones_of
from zonal.operators.kmeans import KMeansModel
from zonal.plans import shots, tickets

NAME = "player 1"
CODES = ("street_code1", "street_code2", "street_code3")


def test_one_players_fit_trace_and_labels(log):
    mine = [r for r in made_up_shots() if r["player_name"] == NAME]
    (centroids, passes, converged), points = zones_of(finite(mine))
    trace = shots.zone_fit_trace(log, NAME).collect()
    last = sorted((r for r in trace if r.pass_no == passes), key=lambda r: r.cluster_id)
    assert max(r.pass_no for r in trace) == passes
    assert [tuple(r[f] for f in FEATURES) for r in last] == centroids and all(r.settled for r in last) == converged
    labels = Counter(r.cluster_id for r in shots.shot_zones_labeled(log, NAME).collect())
    assert labels == Counter(nearest(p, centroids) for p in points) + Counter({None: len(mine) - len(points)})


def test_hit_rates_of_every_players_zones(log):
    players = defaultdict(list)
    for r in finite(made_up_shots()):
        players[r["player_name"]].append(r)
    expected = {}
    for name, rows in players.items():
        (centroids, *_), points = zones_of(rows)
        for j in range(len(centroids)):
            outcomes = [r["fgm"] for r, p in zip(rows, points) if nearest(p, centroids) == j]
            known = [x for x in outcomes if x is not None]
            rate = round_away(sum(known) / len(known), 6) if known else None
            expected[name, j] = (len(outcomes), len(known), sum(known), rate)
    assert {(r[0], r[1]): tuple(r)[2:] for r in shots.zone_hit_rate(log).collect()} == expected


def test_point_vectors_and_shift_of_one_update(log):
    points = [tuple(r[f] for f in FEATURES) for r in finite(made_up_shots())]
    assert sorted(tuple(r.point) for r in shots.shot_point_vectors(log).collect()) == sorted(points)
    start = ((2.0, 3.0, 14.0), (25.0, 6.0, 11.0), (900.0, 900.0, 900.0))
    moved, *_ = lloyd(points, start, max_passes=1)
    found = sorted(shots.centroid_shift(log, KMeansModel(FEATURES, start)).collect(), key=lambda r: r.cluster_id)
    for row, new, old in zip(found, moved, start, strict=True):
        squares = [(a - b) ** 2 for a, b in zip(new, old)]
        assert [row[f"sq_{f}"] for f in FEATURES] == pytest.approx(squares, abs=1e-6)
        assert row.settled == all(s <= 0.0009 for s in squares)


def test_the_probes_ticket_cluster(spark):
    rows = [(i, "BK", 30000 + 9000 * (i % 3), 10030 + i % 4, 34050 - 700 * (i % 5), None) for i in range(80)]
    rows += [(100 + i, "GY", 1, 1, 1, None) for i in range(5)] + [(200, "BK", None, 1, 1, None)]
    table = spark.createDataFrame(rows, "summons_number long, vehicle_color string, street_code1 int, street_code2 int, street_code3 int, received_at timestamp")
    mine = [dict(zip(CODES, r[2:5]), n=r[0]) for r in rows[:80]]
    points = [tuple(r[c] for c in CODES) for r in mine]
    centroids, passes, converged = lloyd(points, first_distinct(mine, lambda r: r["n"], CODES, 4))
    probe = (34510, 10030, 34050)
    cluster = nearest(probe, centroids)
    members = [p for p in points if nearest(p, centroids) == cluster]
    places = Counter(members)
    peak = max(places.values())
    score = round_away(len(members) / (peak * len(places)), 6)
    row = tickets.ticket_probability(table, probe).first()
    assert tuple(row) == (cluster, len(members), len(places), peak, score, passes, converged)
    same = tickets.probe_cluster_tickets(table, probe).collect()
    assert Counter(tuple(r[c] for c in CODES) for r in same) == places
    probes = spark.createDataFrame([(1, *probe), (2, 1, None, 3)], "probe_id long, street_code1 int, street_code2 int, street_code3 int")
    assert {r.probe_id: r.cluster_id for r in tickets.predict_probe_clusters(table, probes).collect()} == {1: cluster, 2: None}
