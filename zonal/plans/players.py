"""Studies that compare players, defenders, halves of the season and numbers of zones."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.constants import SHOT_FEATURES, SHOT_SEED_ORDER, SHOT_SEED_ORDER_ALL
from zonal.functions.vectors import squared_distance
from zonal.operators.grouped import fit_by_group
from zonal.operators.kmeans import beside_models, fit, fit_side_by_side
from zonal.operators.newest import newest_rows
from zonal.operators.seeding import TooFewPointsError, first_distinct_seeds, first_distinct_seeds_by_group
from zonal.plans.shots import fit_points, player_points, shot_points

FEATURES = list(SHOT_FEATURES)


def clean_shot_log(shots: DataFrame, players: DataFrame) -> DataFrame:
    """One row per shot, under the player's official name, in the layout of ``shots``.

    A shot is a (game_id, player_id, shot_number); the row that arrived last stands for
    it, whole.  Players without an entry keep the name as fed.
    """
    official = players.groupBy("player_id").agg(F.min("player_name").alias("_official"))
    newest = newest_rows(shots, ["game_id", "player_id", "shot_number"], "ingested_at")
    named = newest.join(official, "player_id", "left")
    return named.withColumn("player_name", F.coalesce("_official", "player_name")).select(*shots.columns)


def zone_count_comparison(shots: DataFrame, counts: Sequence[int] = range(2, 9)) -> DataFrame:
    """How well each number of zones suits all players' shots, one row per count.

    ``sse`` adds up squared distances to the nearest centroid.  ``silhouette`` is the mean
    of (b - a) / b for distances a and b to the two nearest centroids: near 1 if shots lie
    clearly in one zone, near 0 if they lie between two.  All fits share every pass.
    """
    counts = sorted(set(counts))
    points = shot_points(shots)
    seeds = first_distinct_seeds(points, FEATURES, SHOT_SEED_ORDER_ALL, counts[-1])
    if len(seeds) < counts[-1]:
        raise TooFewPointsError(f"need {counts[-1]} distinct points, found {len(seeds)}")
    points = points.select(*(F.col(f).cast("double").alias(f) for f in FEATURES))
    models = fit_side_by_side(points, FEATURES, [seeds[:k] for k in counts])
    others = (F.when(F.col("cluster_id") != j, F.col(f"d{j}")) for j in range(counts[-1]))
    a, b = F.sqrt("distance"), F.sqrt("second")
    measured = (
        beside_models(points, FEATURES, {m.k: m.centroids for m in models})
        .select("model", "cluster_id", "distance", F.least(*others).alias("second"))
        .groupBy("model", "cluster_id")
        .agg(
            F.count("*").alias("n"),
            F.sum("distance").alias("sse"),
            F.sum(F.when(b > 0, (b - a) / b).otherwise(0.0)).alias("silhouette"),
        )
        .groupBy(F.col("model").alias("k"))
        .agg(
            F.count("*").alias("filled"),
            F.sum("sse").alias("sse"),
            (F.sum("silhouette") / F.sum("n")).alias("silhouette"),
        )
        .collect()
    )
    found = {row.k: row for row in measured}
    rows = [
        (m.k, m.passes, m.converged, m.k - found[m.k].filled, found[m.k].sse, found[m.k].silhouette) for m in models
    ]
    schema = "k int, passes int, converged boolean, empty_zones int, sse double, silhouette double"
    return shots.sparkSession.createDataFrame(rows, schema)


def player_zone_drift(shots: DataFrame, split: dt.date = dt.date(2024, 1, 19)) -> DataFrame:
    """Each player's zones before ``split`` and the nearest one of the same player after it.

    Both halves of all players are fitted in one loop, each on its own shots.  Players
    without shots in one half are left out.
    """
    half = F.struct("player_name", (F.col("game_date") < F.lit(split)).alias("early")).alias("half")
    points = player_points(shots).select(half, *SHOT_SEED_ORDER, *FEATURES)
    seeds = first_distinct_seeds_by_group(points, "half", FEATURES, SHOT_SEED_ORDER, 4)
    zones = fit_by_group(points.select("half", *FEATURES), "half", FEATURES, seeds, 4).zones(points)
    of_half = lambda early: F.collect_list(
        F.when(F.col("half.early") == F.lit(early), F.struct("cluster_id", *FEATURES, "n"))
    )
    players = zones.groupBy(F.col("half.player_name").alias("player_name")).agg(
        of_half(True).alias("before"), of_half(False).alias("after")
    )
    pairs = players.select("player_name", "after", F.explode("before").alias("zone"))
    centre = lambda zone: [zone[f] for f in FEATURES]
    nearest = F.array_min(
        F.transform(
            "after",
            lambda new: F.struct(
                squared_distance(centre(F.col("zone")), centre(new)).alias("distance"), new["cluster_id"], new.alias("zone")
            ),
        )
    )
    return (
        pairs.filter(F.size("after") > 0)
        .withColumn("new", nearest)
        .select(
            "player_name",
            "zone.*",
            F.col("new.zone.cluster_id").alias("new_cluster_id"),
            *(F.col(f"new.zone.{c}").alias(f"new_{c}") for c in [*FEATURES, "n"]),
            F.sqrt("new.distance").alias("drift"),
        )
    )


def player_style_groups(shots: DataFrame, players: DataFrame, styles: int = 4) -> DataFrame:
    """Players grouped by the share of their shots in each of the league's four zones.

    The zones are those of all shots together.  Every player then counts once, however
    many shots there are, and the shares are clustered by the same rule as the shots.
    """
    points = shot_points(shots).filter(F.col("player_id").isNotNull())
    zones = fit_points(shot_points(shots), SHOT_SEED_ORDER_ALL)
    shares = [f"zone{j}_pct" for j in range(zones.k)]
    share = lambda j: 100 * F.count_if(F.col("zone") == j) / F.count(F.lit(1))
    profiles = (
        points.select("player_id", zones.label().alias("zone"))
        .groupBy("player_id")
        .agg(F.count(F.lit(1)).alias("points"), *(share(j).alias(name) for j, name in enumerate(shares)))
        .persist()
    )
    seeds = first_distinct_seeds(profiles, shares, ["player_id"], styles)
    style = fit(profiles, shares, seeds).label().alias("style_id")
    names = players.groupBy("player_id").agg(F.min("player_name").alias("player_name"))
    return profiles.join(names, "player_id", "left").select("player_id", "player_name", "points", *shares, style)


def defender_impact(shots: DataFrame, players: DataFrame) -> DataFrame:
    """Hits against each defender, beside what the league makes from the same zones.

    Each shot counts once, in its latest version.  ``expected_hits`` adds up the league's
    hit rates of the zones that the shots were taken from.
    """
    cleaned = clean_shot_log(shots, players).select(
        *SHOT_SEED_ORDER_ALL, *FEATURES, "fgm", "closest_defender_player_id"
    )
    cleaned = cleaned.persist()
    zones = fit_points(shot_points(cleaned), SHOT_SEED_ORDER_ALL)
    counts = (
        shot_points(cleaned)
        .filter(F.col("fgm").isNotNull())
        .groupBy("closest_defender_player_id", zones.label().alias("zone"))
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("fgm") == 1).alias("hits"))
    )
    rates = counts.groupBy("zone").agg((F.sum("hits") / F.sum("attempts")).alias("rate"))  # one row per zone
    names = players.groupBy(F.col("player_id").alias("closest_defender_player_id")).agg(F.min("player_name").alias("player_name"))
    return (
        counts.join(F.broadcast(rates), "zone")
        .groupBy("closest_defender_player_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("hits").alias("hits"),
            F.sum(F.col("attempts") * F.col("rate")).alias("expected_hits"),
        )
        .join(names, "closest_defender_player_id", "left")
        .select(
            "closest_defender_player_id",
            "player_name",
            "attempts",
            "hits",
            "expected_hits",
            F.try_divide("hits", "expected_hits").alias("ratio"),
        )
    )


CLEAN_SHOT_LOG_SQL = """
SELECT s.* REPLACE (coalesce(p.player_name, s.player_name) AS player_name)
FROM (
    SELECT * FROM shot_log
    QUALIFY row_number() OVER (
        PARTITION BY game_id, player_id, shot_number
        ORDER BY ingested_at DESC, matchup, location, w, final_margin, period, game_clock, shot_clock,
            dribbles, touch_time, shot_dist, pts_type, shot_result, closest_defender,
            closest_defender_player_id, close_def_dist, fgm, pts, player_name, game_date
    ) = 1
) s
LEFT JOIN player p ON p.player_id = s.player_id
"""
