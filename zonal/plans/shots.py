"""Shot-zone analyses: comfort zones per player, hit rates and best zones.

A player's points are its shot_log rows (exact name match) whose three
features are non-null and finite; repeats count each time.  A fit starts from
the first four distinct feature triples in shot order (game, shot number,
arrival time, then the features) and follows the rule of
:mod:`zonal.operators.kmeans`.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonal.constants import (
    DEFAULT_PLAYER,
    FEATURED_PLAYERS,
    SHOT_FEATURES,
    SHOT_SEED_ORDER,
    SHOT_SEED_ORDER_ALL,
)
from zonal.functions.rounding import round_half_away
from zonal.operators import prepare
from zonal.operators.grouped import GroupFit, fit_by_group, final_output, write_final
from zonal.operators.kmeans import FitRule, KMeansModel, fit
from zonal.operators.profile import twice_rounded_means
from zonal.operators.seeding import TooFewPointsError, first_distinct_seeds, first_distinct_seeds_by_group
from zonal.session import starts_with
from zonal.sources.csv_ingest import read_feed, require_numeric_values
from zonal.sources.tables import SHOT_LOG_SCHEMA

log = logging.getLogger(__name__)

FEATURES = list(SHOT_FEATURES)


def read_shot_log(spark: SparkSession, path: str) -> DataFrame:
    """The shot log from Parquet, or from CSV with a header and declared types.

    Fails naming the column when a feature is missing or not numeric.
    """
    df = read_feed(spark, path, SHOT_LOG_SCHEMA, required=FEATURES)
    prepare.require_numeric(df, FEATURES)
    if not starts_with(spark, path, b"PAR1"):
        require_numeric_values(spark, path, FEATURES)
    return df


def shot_points(shots: DataFrame, player: str | None = None) -> DataFrame:
    """Fit points: rows of ``player`` (exact match, all players if None) with finite features."""
    rows = shots if player is None else prepare.filter_equals(shots, "player_name", player)
    return prepare.finite_points(rows, FEATURES)


def fit_points(points: DataFrame, order: Sequence[str], k: int = 4, rule: FitRule = FitRule(), num_partitions: int | None = None) -> KMeansModel:
    """Seed from the first k distinct triples by ``order`` and fit."""
    seeds = first_distinct_seeds(points, FEATURES, order, k)
    if len(seeds) < k:
        raise TooFewPointsError(f"need {k} distinct points, found {len(seeds)}")
    return fit(points, FEATURES, seeds, rule, num_partitions)


def fit_player(shots: DataFrame, player: str = DEFAULT_PLAYER, k: int = 4, rule: FitRule = FitRule(), num_partitions: int | None = None) -> KMeansModel:
    return fit_points(shot_points(shots, player), SHOT_SEED_ORDER, k, rule, num_partitions)


def shot_zones(shots: DataFrame, player: str = DEFAULT_PLAYER, k: int = 4, rule: FitRule = FitRule()) -> DataFrame:
    """Four comfort zones of one player: centroid, size, passes, converged."""
    points = shot_points(shots, player)
    return fit_points(points, SHOT_SEED_ORDER, k, rule).summary(points)


def shot_zones_to_folder(spark: SparkSession, shot_log_path: str, output_dir: str, player: str = DEFAULT_PLAYER) -> DataFrame:
    """Read the log (CSV or Parquet), fit one player's zones, write them to ``output_dir``."""
    shots = read_shot_log(spark, shot_log_path)
    shot_zones(shots, player).coalesce(1).write.mode("errorifexists").parquet(output_dir)
    return spark.read.parquet(output_dir)


def shot_zones_labeled(shots: DataFrame, player: str = DEFAULT_PLAYER) -> DataFrame:
    """Every row of the player with the nearest final zone (null if a feature is not finite)."""
    model = fit_player(shots, player)
    rows = prepare.filter_equals(shots, "player_name", player)
    return rows.select("game_id", "shot_number", "player_id", "ingested_at", *FEATURES, model.label().alias("cluster_id"))


def shot_zones_parallelism(shots: DataFrame, player: str = DEFAULT_PLAYER, partitions: Sequence[int] = (2, 3, 4, 5)) -> tuple[DataFrame, dict[int, float]]:
    """The player's fit with the points spread over each partition count.

    Returns the union of the results and the wall time of each fit.
    """
    points = shot_points(shots, player)
    seeds = first_distinct_seeds(points, FEATURES, SHOT_SEED_ORDER, 4)
    if len(seeds) < 4:
        raise TooFewPointsError(f"need 4 distinct points, found {len(seeds)}")
    parts, timings = [], {}
    for p in partitions:
        start = time.perf_counter()
        model = fit(points, FEATURES, seeds, FitRule(), num_partitions=p)
        timings[p] = time.perf_counter() - start
        log.info("fit over %d partitions: %.3f s, %d passes", p, timings[p], model.passes)
        parts.append(model.summary(points).select(F.lit(p).cast("int").alias("partitions"), "*"))
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out, timings


def zone_fit_timing(shots: DataFrame, player: str = DEFAULT_PLAYER, partitions: Sequence[int] = (2, 3, 4, 5)) -> DataFrame:
    """Wall time of the player's fit over each partition count, and whether it agrees with ``shot_zones``.

    The clock runs from choosing the start to the stop; reading the log and
    spreading the points over partitions come before it.
    """
    points = shot_points(shots, player).select(*SHOT_SEED_ORDER, *FEATURES)
    expected = shot_zones(shots, player).collect()
    rows = []
    for p in partitions:
        spread = points.repartition(p).persist()
        spread.count()
        start = time.perf_counter()
        model = fit_points(spread, SHOT_SEED_ORDER)
        seconds = time.perf_counter() - start
        rows.append((p, model.passes, model.converged, model.summary(spread).collect() == expected, seconds))
        spread.unpersist()
    return shots.sparkSession.createDataFrame(
        rows, "partitions int, passes int, converged boolean, agrees boolean, seconds double"
    )


def zone_fit_trace(shots: DataFrame, player: str = DEFAULT_PLAYER) -> DataFrame:
    """Every pass of the player's fit: (pass_no, cluster_id, centroid, n, settled)."""
    return fit_player(shots, player).trace_frame(shots.sparkSession)


# ---------------------------------------------------------------- per player


def player_points(shots: DataFrame) -> DataFrame:
    """Points of every player with a name, carrying the seed-order columns."""
    return shot_points(shots).filter(F.col("player_name").isNotNull())


def fit_zones_per_player(
    shots: DataFrame,
    k: int = 4,
    rule: FitRule = FitRule(),
    state_dir: str | None = None,
    stop_after: int | None = None,
    players: Sequence[str] | None = None,
) -> tuple[GroupFit, DataFrame]:
    """Fit every player's zones in one loop; returns the fit and its points."""
    points = player_points(shots)
    if players is not None:
        points = points.filter(F.col("player_name").isin(list(players)))
    seeds = first_distinct_seeds_by_group(points, "player_name", FEATURES, SHOT_SEED_ORDER, k)
    gf = fit_by_group(points.select("player_name", *FEATURES), "player_name", FEATURES, seeds, k, rule, state_dir, stop_after=stop_after)
    return gf, points


def zones_per_player(shots: DataFrame, k: int = 4, **kwargs) -> DataFrame:
    """(player_name, cluster_id, centroid, n, passes, converged) for every player."""
    gf, points = fit_zones_per_player(shots, k, **kwargs)
    return gf.zones(points)


def resume_zone_fit(shots: DataFrame, state_dir: str, k: int = 4, stop_after: int | None = None) -> DataFrame:
    """zones_per_player whose state lives in ``state_dir`` and survives restarts."""
    spark = shots.sparkSession
    done = final_output(spark, state_dir)
    if done is not None:
        return spark.read.parquet(done)
    gf, points = fit_zones_per_player(shots, k, state_dir=state_dir, stop_after=stop_after)
    if gf.state.filter(~F.col("done")).limit(1).count():
        return gf.zones(points)
    return write_final(gf, gf.zones(points), state_dir)


def _rates(labeled: DataFrame, keys: Sequence[str]) -> DataFrame:
    made = F.col("fgm") == F.lit(1)
    return labeled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("fgm").alias("attempts"),
        F.count_if(made).alias("hits"),
    )


def hit_rate_column() -> F.Column:
    return round_half_away(F.try_divide(F.col("hits").cast("double"), F.col("attempts").cast("double")), 6)


def zone_hit_rate_table(gf: GroupFit, points: DataFrame) -> DataFrame:
    """(player_name, cluster_id, centroid..., n, attempts, hits, hit_rate) incl. empty zones."""
    labeled = gf.label(points.select("player_name", *FEATURES, "fgm"), "cluster_id")
    counts = _rates(labeled.filter(F.col("cluster_id").isNotNull()), ["player_name", "cluster_id"])
    return gf.centroid_rows().join(counts, ["player_name", "cluster_id"], "left").select(
        "player_name",
        "cluster_id",
        *FEATURES,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n", "attempts", "hits")],
    ).withColumn("hit_rate", hit_rate_column())


def zone_hit_rate(shots: DataFrame) -> DataFrame:
    gf, points = fit_zones_per_player(shots)
    return zone_hit_rate_table(gf, points).select("player_name", "cluster_id", "n", "attempts", "hits", "hit_rate")


def best_zones(rates: DataFrame) -> DataFrame:
    """Per player the zone with the best hit rate (then attempts, then lowest id)."""
    w = Window.partitionBy("player_name").orderBy(
        F.col("hit_rate").desc_nulls_last(), F.col("attempts").desc(), F.col("cluster_id").asc()
    )
    return (
        rates.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select("player_name", "cluster_id", *FEATURES, "n", "attempts", "hits", "hit_rate")
    )


def best_zone_per_player(shots: DataFrame) -> DataFrame:
    gf, points = fit_zones_per_player(shots)
    return best_zones(zone_hit_rate_table(gf, points))


def featured_best_zones(shots: DataFrame, players: Sequence[str] = FEATURED_PLAYERS) -> DataFrame:
    """Best zone of each featured shooter, each fitted on its own points."""
    gf, points = fit_zones_per_player(shots, players=players)
    return best_zones(zone_hit_rate_table(gf, points))


def player_zone_profile(shots: DataFrame) -> DataFrame:
    """Per player and zone: centroid, n, share, twice-rounded means and hit rate."""
    gf, points = fit_zones_per_player(shots)
    labeled = gf.label(points.select("player_name", *FEATURES, "fgm"), "cluster_id").filter(F.col("cluster_id").isNotNull())
    means = twice_rounded_means(labeled, ["player_name", "cluster_id"], FEATURES, prefix="mean_")
    rates = zone_hit_rate_table(gf, points)
    totals = points.groupBy("player_name").agg(F.count(F.lit(1)).alias("_points"))
    return (
        rates.join(means.drop("n"), ["player_name", "cluster_id"], "left")
        .join(totals, "player_name", "left")
        .select(
            "player_name",
            "cluster_id",
            *FEATURES,
            "n",
            (F.col("n") / F.col("_points")).alias("share"),
            *[F.col(f"mean_{f}") for f in FEATURES],
            "hit_rate",
        )
    )


def label_shots_by_player_zones(shots: DataFrame) -> DataFrame:
    """Every row with the nearest zone of its own player's fit."""
    gf, _ = fit_zones_per_player(shots)
    rows = shots.select("game_id", "shot_number", "player_id", "player_name", "fgm", *FEATURES)
    return gf.label(rows, "cluster_id").select("game_id", "shot_number", "player_id", "player_name", "fgm", "cluster_id")


def zone_fit_convergence(shots: DataFrame, k: int = 4) -> DataFrame:
    """Per player: points, distinct points, zones, passes, converged, empty zones."""
    gf, points = fit_zones_per_player(shots, k)
    zones = gf.zones(points)
    per_player = zones.groupBy("player_name").agg(
        F.count(F.lit(1)).cast("int").alias("zones"),
        F.count_if(F.col("n") == 0).cast("int").alias("empty_zones"),
        F.sum("n").cast("bigint").alias("points"),
        F.first("passes").alias("passes"),
        F.first("converged").alias("converged"),
    )
    distinct = points.select("player_name", *FEATURES).distinct().groupBy("player_name").agg(
        F.count(F.lit(1)).alias("distinct_points")
    )
    return per_player.join(distinct, "player_name").select(
        "player_name", "points", "distinct_points", "zones", "passes", "converged", "empty_zones"
    )


# ---------------------------------------------------------------- all players


def kmeans_fit_shots(shots: DataFrame, k: int = 4) -> DataFrame:
    """Four zones over every player's points together."""
    points = shot_points(shots)
    return fit_points(points, SHOT_SEED_ORDER_ALL, k).summary(points)


def warm_start_shot_zones(shots: DataFrame, start: KMeansModel, rule: FitRule = FitRule()) -> DataFrame:
    """Refit all players' zones from a saved model's centroids."""
    points = shot_points(shots)
    model = fit(points, FEATURES, start.centroids, rule)
    return model.summary(points)


def sampled_shot_zones(shots: DataFrame, fraction: float = 0.1, seed: int = 42, k: int = 4) -> DataFrame:
    """Zones fitted on a Bernoulli sample of the points, sized on all points.

    Returns the kmeans_fit_shots columns plus ``sample_points`` (points in the
    sample) and ``fraction``.
    """
    points = shot_points(shots)
    sample = points.sample(withReplacement=False, fraction=fraction, seed=seed)
    model = fit_points(sample, SHOT_SEED_ORDER_ALL, k)
    sample_size = sample.count()
    return model.summary(points).withColumn("sample_points", F.lit(sample_size).cast("bigint")).withColumn(
        "fraction", F.lit(float(fraction))
    )


# ------------------------------------------------------ fixed saved shot model


def complete_shot_points(shots: DataFrame, player: str | None = None) -> DataFrame:
    """Features of rows without a null or NaN feature (infinities kept)."""
    rows = shots if player is None else prepare.filter_equals(shots, "player_name", player)
    return prepare.project_features(prepare.drop_incomplete(rows, FEATURES), FEATURES)


def shot_point_vectors(shots: DataFrame) -> DataFrame:
    return shot_points(shots).select("player_name", prepare.assemble_points(shots, FEATURES, "point"))


def seed_centroids(shots: DataFrame, player: str = DEFAULT_PLAYER, k: int = 4, seed: int = 42) -> DataFrame:
    """k distinct points of the player drawn by seeded hash; an error if fewer exist."""
    from zonal.operators.seeding import hashed_distinct_seeds

    seeds = hashed_distinct_seeds(shot_points(shots, player), FEATURES, k, seed)
    rows = seeds.collect()  # at most k rows
    if len(rows) < k:
        raise TooFewPointsError(f"need {k} distinct points, found {len(rows)}")
    return shots.sparkSession.createDataFrame(rows, seeds.schema)


def seed_centroids_per_player(shots: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    from zonal.operators.seeding import hashed_distinct_seeds_by_group

    return hashed_distinct_seeds_by_group(player_points(shots), "player_name", FEATURES, k, seed)


def shot_centroid_distances(shots: DataFrame, model: KMeansModel) -> DataFrame:
    """One row per (finite point, centroid) with the Euclidean distance.

    The k distances are computed side by side and unpacked with ``inline``;
    no join is needed for a fixed model.
    """
    pts = shot_points(shots)
    pairs = F.array(
        *[F.struct(F.lit(j).cast("int").alias("cluster_id"), d.alias("distance")) for j, d in enumerate(model.distances())]
    )
    return pts.select("game_id", "shot_number", "player_id", F.inline(pairs))


def assign_shots(shots: DataFrame, model: KMeansModel) -> DataFrame:
    return shots.select("game_id", "shot_number", "player_id", "player_name", "ingested_at", model.label().alias("cluster_id"))


def cluster_members(shots: DataFrame, model: KMeansModel, cluster: int = 0) -> DataFrame:
    return shots.filter(model.label() == F.lit(int(cluster))).select("game_id", "shot_number", "player_id", *FEATURES)


def assigned_points(shots: DataFrame, model: KMeansModel) -> DataFrame:
    return shot_points(shots).withColumn("cluster_id", model.label())


def centroid_update(shots: DataFrame, model: KMeansModel) -> DataFrame:
    from zonal.operators.kmeans import update_step

    return update_step(shot_points(shots), FEATURES, model.centroid_frame(shots.sparkSession))


def centroid_shift(shots: DataFrame, model: KMeansModel, rule: FitRule = FitRule()) -> DataFrame:
    """Squared coordinate shifts of one update and whether each centroid settled."""
    upd = centroid_update(shots, model)
    prev = model.centroid_frame(shots.sparkSession).select(
        "cluster_id", *[F.col(f).alias(f"_prev_{f}") for f in FEATURES]
    )
    sq = {}
    for f in FEATURES:
        diff = F.col(f) - F.col(f"_prev_{f}")
        sq[f] = round_half_away(diff * diff, rule.shift_places)
    settled = F.lit(True)
    for f in FEATURES:
        settled = settled & (F.col(f"sq_{f}") <= F.lit(rule.tolerance))
    out = upd.join(prev, "cluster_id").select("cluster_id", *[sq[f].alias(f"sq_{f}") for f in FEATURES])
    out = out.withColumn("settled", settled)
    # k rows: a window over the whole (tiny) table counts the settled ones.
    return out.withColumn("settled_count", F.count_if(F.col("settled")).over(Window.partitionBy()).cast("bigint"))


def zone_inertia(shots: DataFrame, model: KMeansModel) -> DataFrame:
    from zonal.operators.profile import inertia

    return inertia(assigned_points(shots, model), model.centroids, FEATURES)


def cluster_sizes(shots: DataFrame, model: KMeansModel) -> DataFrame:
    from zonal.operators.profile import sizes

    return sizes(assigned_points(shots, model), model.k)


def cluster_feature_sums(shots: DataFrame, model: KMeansModel) -> DataFrame:
    from zonal.operators.profile import feature_sums

    return feature_sums(assigned_points(shots, model), model.k, FEATURES)


def cluster_means_2dp(shots: DataFrame, model: KMeansModel) -> DataFrame:
    from zonal.operators.profile import means_2dp

    return means_2dp(assigned_points(shots, model), model.k, FEATURES)


# ------------------------------------------------------- SQL statements of results
#
# Plain SQL (DuckDB dialect) over the tables registered under their names,
# stating what the fixed-model and cleaning jobs return.  The tests run each
# statement and compare it with the Spark job.


def _labeled_shots_sql(model: str = "shots_default") -> str:
    """CTEs ``model``, ``labeled`` (every shot with its nearest centroid) and ``points``."""
    return f"""model AS (
    SELECT DISTINCT cluster_id, centroid FROM zone_centroid WHERE model_name = '{model}'
),
labeled AS (
    SELECT s.*,
           CASE WHEN isfinite(s.shot_dist) AND isfinite(s.close_def_dist) AND isfinite(s.shot_clock) THEN (
               SELECT m.cluster_id FROM model m
               ORDER BY ((s.shot_dist - m.centroid[1]) * (s.shot_dist - m.centroid[1])
                         + (s.close_def_dist - m.centroid[2]) * (s.close_def_dist - m.centroid[2]))
                         + (s.shot_clock - m.centroid[3]) * (s.shot_clock - m.centroid[3]),
                        m.cluster_id
               LIMIT 1)
           END AS cluster_id
    FROM shot_log s
),
points AS (
    SELECT * FROM labeled WHERE cluster_id IS NOT NULL
)"""


PLAYER_SHOTS_SQL = f"SELECT * FROM shot_log WHERE player_name = '{DEFAULT_PLAYER}'"

SHOT_FEATURE_PROJECTION_SQL = "SELECT shot_dist, close_def_dist, shot_clock FROM shot_log"

# "Neither null nor NaN" is spelled finite-or-infinite: a NaN test in a WHERE
# clause pushed into the Parquet scan does not hold in every engine.
COMPLETE_SHOT_POINTS_SQL = """SELECT shot_dist, close_def_dist, shot_clock FROM shot_log
WHERE (isfinite(shot_dist) OR isinf(shot_dist))
  AND (isfinite(close_def_dist) OR isinf(close_def_dist))
  AND (isfinite(shot_clock) OR isinf(shot_clock))"""

ASSIGN_SHOTS_SQL = f"""WITH {_labeled_shots_sql()}
SELECT game_id, shot_number, player_id, player_name, ingested_at, cluster_id FROM labeled"""

CLUSTER_MEMBERS_SQL = f"""WITH {_labeled_shots_sql()}
SELECT game_id, shot_number, player_id, shot_dist, close_def_dist, shot_clock FROM points WHERE cluster_id = 0"""

SHOT_CENTROID_DISTANCES_SQL = """WITH model AS (
    SELECT DISTINCT cluster_id, centroid FROM zone_centroid WHERE model_name = 'shots_default'
)
SELECT s.game_id, s.shot_number, s.player_id, m.cluster_id,
       sqrt(((s.shot_dist - m.centroid[1]) * (s.shot_dist - m.centroid[1])
             + (s.close_def_dist - m.centroid[2]) * (s.close_def_dist - m.centroid[2]))
             + (s.shot_clock - m.centroid[3]) * (s.shot_clock - m.centroid[3])) AS distance
FROM shot_log s JOIN model m ON isfinite(s.shot_dist) AND isfinite(s.close_def_dist) AND isfinite(s.shot_clock)"""

CLUSTER_SIZES_SQL = f"""WITH {_labeled_shots_sql()}
SELECT m.cluster_id, count(p.cluster_id) AS n
FROM model m LEFT JOIN points p ON p.cluster_id = m.cluster_id
GROUP BY m.cluster_id"""

CLUSTER_FEATURE_SUMS_SQL = f"""WITH {_labeled_shots_sql()}
SELECT m.cluster_id,
       round(sum(p.shot_dist::DECIMAL(38, 12)), 2)::DOUBLE AS shot_dist,
       round(sum(p.close_def_dist::DECIMAL(38, 12)), 2)::DOUBLE AS close_def_dist,
       round(sum(p.shot_clock::DECIMAL(38, 12)), 2)::DOUBLE AS shot_clock
FROM model m LEFT JOIN points p ON p.cluster_id = m.cluster_id
GROUP BY m.cluster_id"""

CLUSTER_MEANS_2DP_SQL = f"""WITH {_labeled_shots_sql()}
SELECT m.cluster_id, count(p.cluster_id) AS n,
       round(round(sum(p.shot_dist::DECIMAL(38, 12)), 2) / count(p.cluster_id), 2)::DOUBLE AS shot_dist,
       round(round(sum(p.close_def_dist::DECIMAL(38, 12)), 2) / count(p.cluster_id), 2)::DOUBLE AS close_def_dist,
       round(round(sum(p.shot_clock::DECIMAL(38, 12)), 2) / count(p.cluster_id), 2)::DOUBLE AS shot_clock
FROM model m LEFT JOIN points p ON p.cluster_id = m.cluster_id
GROUP BY m.cluster_id"""

CENTROID_UPDATE_SQL = f"""WITH {_labeled_shots_sql()}
SELECT m.cluster_id,
       coalesce(round(sum(p.shot_dist::DECIMAL(38, 12)) / count(p.cluster_id), 4)::DOUBLE, any_value(m.centroid[1])) AS shot_dist,
       coalesce(round(sum(p.close_def_dist::DECIMAL(38, 12)) / count(p.cluster_id), 4)::DOUBLE, any_value(m.centroid[2])) AS close_def_dist,
       coalesce(round(sum(p.shot_clock::DECIMAL(38, 12)) / count(p.cluster_id), 4)::DOUBLE, any_value(m.centroid[3])) AS shot_clock,
       count(p.cluster_id) AS n
FROM model m LEFT JOIN points p ON p.cluster_id = m.cluster_id
GROUP BY m.cluster_id"""

ZONE_INERTIA_SQL = f"""WITH {_labeled_shots_sql()}
SELECT m.cluster_id, count(p.cluster_id) AS n,
       coalesce(sum(((p.shot_dist - m.centroid[1]) * (p.shot_dist - m.centroid[1])
                     + (p.close_def_dist - m.centroid[2]) * (p.close_def_dist - m.centroid[2]))
                     + (p.shot_clock - m.centroid[3]) * (p.shot_clock - m.centroid[3])), 0.0) AS sse,
       sum(((p.shot_dist - m.centroid[1]) * (p.shot_dist - m.centroid[1])
            + (p.close_def_dist - m.centroid[2]) * (p.close_def_dist - m.centroid[2]))
            + (p.shot_clock - m.centroid[3]) * (p.shot_clock - m.centroid[3])) / count(p.cluster_id) AS mean_sq
FROM model m LEFT JOIN points p ON p.cluster_id = m.cluster_id
GROUP BY m.cluster_id"""

SHOT_FEATURE_AUDIT_SQL = """WITH complete AS (
    SELECT count(*) FILTER (WHERE isfinite(shot_dist) AND isfinite(close_def_dist) AND isfinite(shot_clock)) AS complete
    FROM shot_log
),
audited AS (
    SELECT 'shot_dist' AS feature, shot_dist AS x FROM shot_log
    UNION ALL SELECT 'close_def_dist', close_def_dist FROM shot_log
    UNION ALL SELECT 'shot_clock', shot_clock FROM shot_log
    UNION ALL SELECT 'touch_time', touch_time FROM shot_log
)
SELECT feature, count(*) AS rows,
       count(*) FILTER (WHERE x IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(x)) AS nans,
       count(*) FILTER (WHERE isinf(x)) AS infinities,
       count(*) FILTER (WHERE isfinite(x) AND x < 0) AS negatives,
       any_value(complete) AS complete
FROM audited, complete
GROUP BY feature"""

PLAYER_NAME_VARIANTS_SQL = """WITH spellings AS (
    SELECT player_name, lower(regexp_replace(player_name, '^\\s+|\\s+$', '', 'g')) AS name_key, count(*) AS shots
    FROM shot_log WHERE player_name IS NOT NULL
    GROUP BY player_name
)
SELECT player_name, name_key, shots, count(*) OVER (PARTITION BY name_key) AS spellings
FROM spellings
QUALIFY count(*) OVER (PARTITION BY name_key) >= 2"""
