"""End-to-end jobs on the sample tables, checked against plain-Python answers."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from bruteforce import first_distinct, lloyd
from sample_tables import data_dir
from zonal.constants import BLACK_SPELLINGS, DEFAULT_PLAYER
from zonal.plans import runs
from zonal.sources.models import load_model

SHOT = ["shot_dist", "close_def_dist", "shot_clock"]
CODES = ["street_code1", "street_code2", "street_code3"]


def _records(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW shot_log AS SELECT * FROM read_parquet('{os.path.join(folder, 'shot_log.parquet')}')")
    con.execute(f"CREATE VIEW parking_ticket AS SELECT * FROM read_parquet('{os.path.join(folder, 'parking_ticket.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _player_expected(folder, player):
    rows = _records(folder, f"""SELECT game_id, shot_number, ingested_at, shot_dist, close_def_dist, shot_clock FROM shot_log
        WHERE player_name = '{player}' AND isfinite(shot_dist) AND isfinite(close_def_dist) AND isfinite(shot_clock)""")
    seeds = first_distinct(rows, lambda r: (r["game_id"], r["shot_number"], r["ingested_at"]), SHOT, 4)
    return lloyd([tuple(r[f] for f in SHOT) for r in rows], seeds), len(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_shot_zones_match_plain_fit(spark, folder):
    path = data_dir(folder)
    (cents, passes, converged), npts = _player_expected(path, DEFAULT_PLAYER)
    rows = runs.shot_zones(spark, path).orderBy("cluster_id").collect()
    assert [tuple(r[f] for f in SHOT) for r in rows] == [tuple(c) for c in cents]
    assert {r["passes"] for r in rows} == {passes}
    assert {r["converged"] for r in rows} == {converged}
    assert sum(r["n"] for r in rows) == npts


def test_ticket_fit_matches_plain_fit(spark):
    path = data_dir("sf0.001")
    spellings = ", ".join(f"'{c}'" for c in BLACK_SPELLINGS)
    rows = _records(path, f"""SELECT summons_number, received_at, street_code1, street_code2, street_code3 FROM parking_ticket
        WHERE vehicle_color IN ({spellings}) AND street_code1 IS NOT NULL AND street_code2 IS NOT NULL AND street_code3 IS NOT NULL""")
    seeds = first_distinct(rows, lambda r: (r["summons_number"], r["received_at"]), CODES, 4)
    cents, passes, _ = lloyd([tuple(float(r[c]) for c in CODES) for r in rows], seeds)
    got = runs.kmeans_fit_tickets(spark, path).orderBy("cluster_id").collect()
    assert [tuple(r[c] for c in CODES) for r in got] == [tuple(c) for c in cents]
    assert got[0]["passes"] == passes


def test_per_player_zones_equal_solo_fit(spark):
    path = data_dir("odd")
    all_zones = runs.zones_per_player(spark, path).filter(f"player_name = '{DEFAULT_PLAYER}'").orderBy("cluster_id").collect()
    solo = runs.shot_zones(spark, path).orderBy("cluster_id").collect()
    assert [tuple(r[f] for f in SHOT) + (r["n"],) for r in all_zones] == [tuple(r[f] for f in SHOT) + (r["n"],) for r in solo]


def test_resume_equals_uninterrupted(spark):
    path = data_dir("odd")
    key = ["player_name", "cluster_id"]
    resumed = runs.resume_zone_fit(spark, path).orderBy(*key).collect()
    fresh = runs.zones_per_player(spark, path).orderBy(*key).collect()
    assert [tuple(r) for r in resumed] == [tuple(r) for r in fresh]


def test_saved_model_round_trips(spark):
    path = data_dir("odd")
    saved = runs.save_zone_model(spark, path)
    model = load_model(saved, DEFAULT_PLAYER)
    solo = runs.shot_zones(spark, path).orderBy("cluster_id").collect()
    assert model.centroids == tuple(tuple(r[f] for f in SHOT) for r in solo)
    assert list(model.features) == SHOT


def test_make_probability_beats_base_rate(spark):
    path = data_dir("sf0.01")
    scored = runs.shot_make_probability(spark, path).collect()
    assert scored
    assert all(0.0 <= r["p_made"] <= 1.0 for r in scored)
    train = _records(path, """SELECT avg(fgm) AS p FROM shot_log WHERE game_date < DATE '2024-03-01' AND fgm IS NOT NULL
        AND isfinite(shot_dist) AND isfinite(close_def_dist) AND isfinite(shot_clock)""")[0]["p"]
    model_mse = sum((r["p_made"] - r["fgm"]) ** 2 for r in scored) / len(scored)
    base_mse = sum((train - r["fgm"]) ** 2 for r in scored) / len(scored)
    assert model_mse < base_mse


def test_reloaded_make_model_scores_an_unseen_shooter(spark, scratch_dir):
    from zonal.operators.make_probability import load_make_model, save_make_model, score_shots, train

    shots = spark.read.parquet(os.path.join(data_dir("sf0.001"), "shot_log.parquet"))
    trained = train(shots)
    save_make_model(trained, scratch_dir)
    new = shots.withColumn("player_name", F.lit("nobody yet")).limit(20)
    scores = lambda model: sorted(tuple(r) for r in score_shots(new, model).collect())
    assert scores(load_make_model(spark, scratch_dir)) == scores(trained) != []


def test_fit_timing_agrees_for_every_partition_count(spark):
    rows = runs.zone_fit_timing(spark, data_dir("sf0.001")).collect()
    assert [r["partitions"] for r in rows] == [2, 3, 4, 5]
    assert all(r["agrees"] and r["seconds"] > 0 for r in rows)


def test_best_zone_tie_breaks(spark):
    from zonal.plans.shots import best_zones

    rows = [
        # player, zone, rate, attempts: equal rates, more attempts wins
        ("a", 0, 0.5, 2), ("a", 1, 0.5, 4), ("a", 2, None, 0),
        # equal rate and attempts: lower zone wins
        ("b", 3, 0.25, 4), ("b", 1, 0.25, 4),
        # no attempts anywhere: lowest zone
        ("c", 2, None, 0), ("c", 0, None, 0),
    ]
    df = spark.createDataFrame(
        [(p, z, 1.0, 1.0, 1.0, a, a, 0, r) for p, z, r, a in rows],
        "player_name string, cluster_id int, shot_dist double, close_def_dist double, shot_clock double, "
        "n bigint, attempts bigint, hits bigint, hit_rate double",
    )
    got = {r["player_name"]: r["cluster_id"] for r in best_zones(df).collect()}
    assert got == {"a": 1, "b": 1, "c": 0}


def test_featured_best_zones_equal_per_player_rows(spark):
    from zonal.constants import FEATURED_PLAYERS

    path = data_dir("odd")
    featured = runs.featured_best_zones(spark, path)
    everyone = runs.best_zone_per_player(spark, path).filter(F.col("player_name").isin(list(FEATURED_PLAYERS)))
    assert sorted(tuple(r) for r in featured.collect()) == sorted(tuple(r) for r in everyone.collect())
