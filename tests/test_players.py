"""Studies of players, defenders, zone counts and ticket chances on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from bruteforce import first_distinct, lloyd, nearest
from zonal.operators.kmeans import fit, fit_side_by_side
from zonal.operators.seeding import TooFewPointsError
from zonal.plans import players, shots, tickets
from zonal.sources.tables import SHOT_LOG_SCHEMA

FEATURES = ("shot_dist", "close_def_dist", "shot_clock")
SPLIT = dt.date(2024, 1, 19)


def made_up_shots(n=400, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        player = rnd.choice([1, 1, 1, 2, 2, 3, 4])
        row = {
            "game_id": 10 + i // 20, "shot_number": i % 20, "player_id": player, "player_name": f"player {player}",
            "game_date": SPLIT + dt.timedelta(days=rnd.choice([-30, -1, 0, 5]) if player != 4 else -9),
            "ingested_at": dt.datetime(2024, 3, 1 + i % 20), "fgm": rnd.choice([0, 1, 1, None]),
            "closest_defender_player_id": rnd.choice([1, 2, 9, None]),
            "shot_dist": round(rnd.uniform(0, 30), 1), "close_def_dist": round(rnd.uniform(0, 9), 1), "shot_clock": round(rnd.uniform(0, 24), 1),
        }
        if i % 23 == 0:
            row["shot_clock"] = rnd.choice([None, math.nan, math.inf])
        rows.append(row)
    return rows + rows[:7]


@pytest.fixture(scope="module")
def log(spark):
    names = SHOT_LOG_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in made_up_shots()], SHOT_LOG_SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def roster(spark):
    return spark.createDataFrame([(1, "Ada", "AAA"), (2, "Bo", "AAA"), (9, "Cy", "BBB")], "player_id long, player_name string, team string")


def finite(rows):
    return [r for r in rows if all(r[f] is not None and math.isfinite(r[f]) for f in FEATURES)]


def zones_of(rows, k=4, order=("game_id", "shot_number", "ingested_at")):
    points = [tuple(r[f] for f in FEATURES) for r in rows]
    seeds = first_distinct(rows, lambda r: tuple(r[c] for c in order), FEATURES, k)
    return lloyd(points, seeds), points


ALL = ("game_id", "shot_number", "player_id", "ingested_at")


def test_models_fitted_together_equal_those_fitted_alone(spark, log):
    points = shots.shot_points(log).persist()
    starts = [[(5, 5, 5), (20, 5, 5)], [(1, 1, 1), (9, 9, 9), (20, 2, 20), (500, 500, 500)], [(0, 0, 0)]]
    together = fit_side_by_side(points, FEATURES, starts)
    assert together == [fit(points, FEATURES, start) for start in starts]


def test_zone_counts(log):
    found = {r.k: r for r in players.zone_count_comparison(log, [2, 4, 7]).collect()}
    rows = finite(made_up_shots())
    for k in (2, 4, 7):
        (centroids, passes, converged), points = zones_of(rows, k, ALL)
        assert (found[k].passes, found[k].converged) == (passes, converged)
        assert found[k].empty_zones == k - len({nearest(p, centroids) for p in points})
        near = [sorted(math.dist(p, c) for c in centroids)[:2] for p in points]
        assert math.isclose(found[k].sse, sum(a * a for a, _ in near), rel_tol=1e-9)
        assert math.isclose(found[k].silhouette, sum((b - a) / b if b else 0 for a, b in near) / len(near), rel_tol=1e-9)
    with pytest.raises(TooFewPointsError):
        players.zone_count_comparison(log.limit(3), [2, 8])


def test_zone_drift_matches_each_players_own_halves(log):
    found = defaultdict(list)
    for r in sorted(players.player_zone_drift(log, SPLIT).collect(), key=lambda r: r.cluster_id):
        found[r.player_name].append(r)
    assert set(found) == {"player 1", "player 2", "player 3"}
    for name, zones in found.items():
        halves = [[r for r in finite(made_up_shots()) if r["player_name"] == name and (r["game_date"] < SPLIT) == early] for early in (True, False)]
        (before, *_), points = zones_of(halves[0])
        (after, *_), later = zones_of(halves[1])
        sizes, new_sizes = Counter(nearest(p, before) for p in points), Counter(nearest(p, after) for p in later)
        for j, (row, centroid) in enumerate(zip(zones, before, strict=True)):
            new = nearest(centroid, after)
            assert tuple(row)[1:6] == (j, *centroid, sizes[j])
            assert tuple(row)[6:11] == (new, *after[new], new_sizes[new])
            assert math.isclose(row.drift, math.dist(centroid, after[new]))


def test_style_groups_count_each_player_once(log, roster):
    rows = finite(made_up_shots())
    (centroids, *_), _ = zones_of(rows, order=ALL)
    counts = defaultdict(Counter)
    for r in rows:
        counts[r["player_id"]][nearest([r[f] for f in FEATURES], centroids)] += 1
    shares = {p: tuple(100 * c[j] / c.total() for j in range(4)) for p, c in sorted(counts.items())}
    styles, *_ = lloyd(list(shares.values()), list(shares.values()))
    names = {1: "Ada", 2: "Bo"}
    found = {r.player_id: tuple(r)[1:] for r in players.player_style_groups(log, roster).collect()}
    assert found == {p: (names.get(p), counts[p].total(), *s, nearest(s, styles)) for p, s in shares.items()}


def test_defenders_are_held_against_the_zones_rates(log, roster):
    newest = {}
    for r in made_up_shots():
        newest[r["game_id"], r["player_id"], r["shot_number"]] = r
    rows = finite(newest.values())
    (centroids, *_), _ = zones_of(rows, order=ALL)
    zone = lambda r: nearest([r[f] for f in FEATURES], centroids)
    rows = [r for r in rows if r["fgm"] is not None]
    made, taken = Counter(zone(r) for r in rows if r["fgm"] == 1), Counter(map(zone, rows))
    found = {r.closest_defender_player_id: r for r in players.defender_impact(log, roster).collect()}
    assert set(found) == {1, 2, 9, None} and found[9].player_name == "Cy" and found[None].player_name is None
    for defender, row in found.items():
        mine = [r for r in rows if r["closest_defender_player_id"] == defender]
        expected = sum(made[zone(r)] / taken[zone(r)] for r in mine)
        assert (row.attempts, row.hits) == (len(mine), sum(r["fgm"] for r in mine))
        assert math.isclose(row.expected_hits, expected) and math.isclose(row.ratio, row.hits / expected)


def test_ticket_chance_learns_only_from_earlier_tickets(spark):
    rnd = random.Random(2)
    rows = []
    for place in range(400):
        rate = rnd.betavariate(0.3, 6)
        for day in range(366):
            if rnd.random() < rate:
                issued = dt.date(2023, 7, 1) + dt.timedelta(days=day)
                received = dt.datetime.combine(issued, dt.time(9)) + dt.timedelta(days=rnd.choice([0, 1, 1, 90]))
                rows += [(place, 1, 2, rnd.choice(["BK", "BLK", "GY"]), issued, received)] * rnd.choice([1, 1, 2])
    schema = "street_code1 int, street_code2 int, street_code3 int, vehicle_color string, issue_date date, received_at timestamp"
    table = spark.createDataFrame(rows, schema)
    found = {r.street_code1: r for r in tickets.location_ticket_chance(table).collect()}
    cutoff = dt.date(2024, 4, 1)
    known, later = defaultdict(set), defaultdict(set)
    for place, _, _, colour, issued, received in rows:
        if colour != "GY":
            if issued >= cutoff:
                later[place].add(issued)
            elif received.date() < cutoff:
                known[place].add(issued)
    assert {p: r.ticket_days for p, r in found.items()} == {p: len(later[p]) for p in known}
    constant = sum(len(days) / 275 for days in known.values()) / len(known)
    error = lambda guess: sum((guess(p) - len(later[p]) / 91) ** 2 for p in known)
    assert error(lambda p: found[p].p_day) < 0.5 * error(lambda p: constant)
    assert all(0 <= r.p_day <= 1 for r in found.values())
    # What happens after the cutoff changes no estimate.
    early = tickets.location_ticket_chance(table.filter("issue_date < '2024-04-01'")).collect()
    assert {r.street_code1: r.p_day for r in early} == pytest.approx({p: r.p_day for p, r in found.items()})


def test_precincts_are_scored_alone(spark):
    rnd = random.Random(4)
    place = lambda: (rnd.choice([34510, 100, 20000]), rnd.choice([10030, 5, 90]), rnd.choice([34050, 7]))
    rows = [(i, "BK", *place(), rnd.choice([0, 1, 1, 2, None]), dt.datetime(2024, 1, 1)) for i in range(300)]
    rows += [(900 + i, "BK", 1, 1, 1 + i % 2, 7, dt.datetime(2024, 1, 1)) for i in range(5)]
    schema = "summons_number long, vehicle_color string, street_code1 int, street_code2 int, street_code3 int, violation_precinct int, received_at timestamp"
    table = spark.createDataFrame(rows, schema)
    found = {r.violation_precinct: tuple(r)[1:] for r in tickets.ticket_probability_by_precinct(table).collect()}
    assert set(found) == {0, 1, 2, 7}
    for precinct in (0, 1, 2):
        alone = tickets.ticket_probability(table.filter(f"violation_precinct = {precinct}")).first()
        assert found[precinct] == tuple(alone)
    assert found[7][:5] == (1, 2, 1, 2, 1.0)
