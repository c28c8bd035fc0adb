"""Ticket analyses: location clusters of black-car tickets and their density.

A point is a ticket whose raw colour is one of the accepted black spellings
and whose three street codes are present; codes are identifiers used as
unscaled numbers, so they are widened to doubles before any arithmetic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.constants import BLACK_SPELLINGS, PROBE_LOCATION, TICKET_FEATURES, TICKET_SEED_ORDER
from zonal.operators import prepare, profile
from zonal.operators.grouped import fit_by_group, nearest_own_centroid
from zonal.operators.kmeans import FitRule, KMeansModel, fit
from zonal.operators.seeding import TooFewPointsError, first_distinct_seeds, first_distinct_seeds_by_group
from zonal.sources.csv_ingest import read_feed
from zonal.sources.tables import PARKING_TICKET_SCHEMA

CODES = list(TICKET_FEATURES)


def read_tickets(spark, path: str) -> DataFrame:
    """Tickets from Parquet, or from CSV whose header uses the feed's spelling."""
    return read_feed(spark, path, PARKING_TICKET_SCHEMA, required=CODES + ["vehicle_color"])


def black_car_tickets(tickets: DataFrame, colours: Sequence[str] = BLACK_SPELLINGS) -> DataFrame:
    """Tickets whose raw colour is exactly one of ``colours``."""
    return prepare.filter_in_list(tickets, "vehicle_color", colours)


def ticket_points(tickets: DataFrame, colours: Sequence[str] = BLACK_SPELLINGS) -> DataFrame:
    """Black-car tickets with all three street codes present."""
    return prepare.drop_incomplete(black_car_tickets(tickets, colours), CODES)


def fit_tickets(tickets: DataFrame, k: int = 4, rule: FitRule = FitRule()) -> tuple[KMeansModel, DataFrame]:
    """Fit the location clusters; returns the model and its points."""
    points = ticket_points(tickets)
    seeds = first_distinct_seeds(points, CODES, TICKET_SEED_ORDER, k)
    if len(seeds) < k:
        raise TooFewPointsError(f"need {k} distinct locations, found {len(seeds)}")
    return fit(points, CODES, seeds, rule), points


def kmeans_fit_tickets(tickets: DataFrame, k: int = 4) -> DataFrame:
    model, points = fit_tickets(tickets, k)
    return model.summary(points)


def cluster_profile(model: KMeansModel, points: DataFrame) -> DataFrame:
    """Per cluster: centroid, tickets, distinct locations, peak and density score."""
    freq = profile.location_frequency(points.withColumn("cluster_id", model.label()), CODES)
    dens = profile.density(freq)
    return model.centroid_frame(points.sparkSession).join(dens, "cluster_id", "left").select(
        "cluster_id",
        *CODES,
        F.coalesce(F.col("tickets"), F.lit(0)).cast("bigint").alias("tickets"),
        F.coalesce(F.col("locations"), F.lit(0)).cast("bigint").alias("locations"),
        "peak",
        "score",
    )


def ticket_cluster_profile(tickets: DataFrame) -> DataFrame:
    model, points = fit_tickets(tickets)
    return cluster_profile(model, points)


def ticket_probability(tickets: DataFrame, probe: Sequence[int] = PROBE_LOCATION) -> DataFrame:
    """Density score of the cluster the probe location falls in (one row)."""
    model, points = fit_tickets(tickets)
    cid = model.nearest(probe)
    return (
        cluster_profile(model, points)
        .filter(F.col("cluster_id") == F.lit(cid))
        .select(
            "cluster_id",
            "tickets",
            "locations",
            "peak",
            "score",
            F.lit(model.passes).cast("int").alias("passes"),
            F.lit(model.converged).alias("converged"),
        )
    )


def probe_cluster_tickets(tickets: DataFrame, probe: Sequence[int] = PROBE_LOCATION) -> DataFrame:
    """The black-car points that share the probe's fitted cluster."""
    model, points = fit_tickets(tickets)
    cid = model.nearest(probe)
    return points.filter(model.label() == F.lit(cid)).select("summons_number", "vehicle_color", *CODES)


def label_probes(model: KMeansModel, probes: DataFrame) -> DataFrame:
    """probe rows plus the nearest cluster (null when a code is null)."""
    return probes.withColumn("cluster_id", model.label())


def predict_probe_clusters(tickets: DataFrame, probes: DataFrame) -> DataFrame:
    model, _ = fit_tickets(tickets)
    return label_probes(model, probes).select("probe_id", "cluster_id")


def ticket_probability_batch(tickets: DataFrame, probes: DataFrame) -> DataFrame:
    """Every probe with its cluster's tickets, locations, peak and score."""
    model, points = fit_tickets(tickets)
    prof = cluster_profile(model, points).select("cluster_id", "tickets", "locations", "peak", "score")
    # The profile has one row per cluster (k rows), a fixed bound.
    return label_probes(model, probes).select("probe_id", "cluster_id").join(F.broadcast(prof), "cluster_id", "left").select(
        "probe_id", "cluster_id", "tickets", "locations", "peak", "score"
    )


def ticket_clusters_labeled(tickets: DataFrame) -> DataFrame:
    model, _ = fit_tickets(tickets)
    rows = black_car_tickets(tickets)
    return rows.select("summons_number", *CODES, "received_at", model.label().alias("cluster_id"))


def ticket_zones_by_county(tickets: DataFrame, k: int = 4, rule: FitRule = FitRule(), state_dir: str | None = None) -> DataFrame:
    """Location clusters fitted separately for each raw violation county."""
    points = ticket_points(tickets).filter(F.col("violation_county").isNotNull())
    seeds = first_distinct_seeds_by_group(points, "violation_county", CODES, TICKET_SEED_ORDER, k)
    gf = fit_by_group(points.select("violation_county", *CODES), "violation_county", CODES, seeds, k, rule, state_dir)
    return gf.zones(points)


def ticket_probability_by_precinct(tickets: DataFrame, probe: Sequence[int] = PROBE_LOCATION, k: int = 4) -> DataFrame:
    """The probe's ticket score within each precinct, from clusters of that precinct's tickets alone."""
    points = ticket_points(tickets).filter(F.col("violation_precinct").isNotNull())
    points = points.select("violation_precinct", *CODES, *TICKET_SEED_ORDER)
    seeds = first_distinct_seeds_by_group(points, "violation_precinct", CODES, TICKET_SEED_ORDER, k)
    found = fit_by_group(points.select("violation_precinct", *CODES), "violation_precinct", CODES, seeds, k)
    place = nearest_own_centroid([F.lit(float(code)) for code in probe], k)
    asked = found.state.select("violation_precinct", place.alias("cluster_id"), "passes", "converged")
    near = found.label(points, "_cluster").groupBy("violation_precinct", F.col("_cluster").alias("cluster_id"), *CODES)
    counts = near.agg(F.count(F.lit(1)).alias("n")).groupBy("violation_precinct", "cluster_id").agg(
        F.sum("n").alias("tickets"), F.count(F.lit(1)).alias("locations"), F.max("n").alias("peak")
    )
    return asked.join(counts, ["violation_precinct", "cluster_id"], "left").select(
        "violation_precinct",
        "cluster_id",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("tickets", "locations")),
        "peak",
        profile.density_score(F.col("tickets"), F.col("peak"), F.col("locations")).alias("score"),
        "passes",
        "converged",
    )


def location_ticket_chance(
    tickets: DataFrame,
    start: dt.date = dt.date(2023, 7, 1),
    cutoff: dt.date = dt.date(2024, 4, 1),
    end: dt.date = dt.date(2024, 7, 1),
) -> DataFrame:
    """Chance that a day brings a black-car ticket to each location, and the days that later did.

    The chance is learned from tickets issued and received before ``cutoff``.  A location's
    own share of days with a ticket says little if there were few, so it is drawn towards
    what is usual.  How far follows from the time before the cutoff itself: the last part of
    it, as long as the period from ``cutoff`` to ``end``, is predicted from the part before.
    """
    later, learned = (end - cutoff).days, (cutoff - start).days
    split = cutoff - dt.timedelta(days=later)
    first = (split - start).days
    midnight = lambda day: F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * 86400))
    before = lambda day: (F.col("issue_date") < F.lit(day)) & (F.col("received") < midnight(day))
    days = (
        ticket_points(tickets)
        .filter((F.col("issue_date") >= F.lit(start)) & (F.col("issue_date") < F.lit(end)))
        .groupBy(*CODES, "issue_date")
        .agg(F.min("received_at").alias("received"))
    )
    locations = days.groupBy(*CODES).agg(
        F.count_if(before(cutoff)).alias("known"),
        F.count_if(before(split)).alias("early"),
        F.count_if(before(cutoff) & (F.col("issue_date") >= F.lit(split))).alias("late"),
        F.count_if(F.col("issue_date") >= F.lit(cutoff)).alias("ticket_days"),
    )
    locations = locations.filter("known > 0").persist()
    line = locations.filter("early > 0").select((F.col("early") / first).alias("x"), (F.col("late") / later).alias("y"))
    slope, base = line.agg(F.regr_slope("y", "x"), F.regr_intercept("y", "x")).first()
    if slope is None:  # too few locations to compare: take each one's own share
        slope, base = 1.0, 0.0
    # A longer time to learn from makes a location's own share more reliable.
    slope = min(max(slope, 0.0), 1.0)
    weight = slope * learned + (1 - slope) * first
    chance = F.col("known") / learned * (slope * learned / weight) + base * first / weight
    return locations.select(*CODES, "ticket_days", F.greatest(F.lit(0.0), F.least(F.lit(1.0), chance)).alias("p_day"))


# ------------------------------------------------- fixed saved location model


def assign_tickets(tickets: DataFrame, model: KMeansModel) -> DataFrame:
    return tickets.select("summons_number", "vehicle_color", "received_at", model.label().alias("cluster_id"))


def labeled_points(tickets: DataFrame, model: KMeansModel) -> DataFrame:
    return ticket_points(tickets).withColumn("cluster_id", model.label())


def location_frequency(tickets: DataFrame, model: KMeansModel) -> DataFrame:
    return profile.location_frequency(labeled_points(tickets, model), CODES)


def distinct_locations(tickets: DataFrame, model: KMeansModel) -> DataFrame:
    return location_frequency(tickets, model).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("locations"))


def peak_location_frequency(tickets: DataFrame, model: KMeansModel) -> DataFrame:
    return location_frequency(tickets, model).groupBy("cluster_id").agg(F.max("n").alias("peak"))


def cluster_density(tickets: DataFrame, model: KMeansModel) -> DataFrame:
    return profile.density(location_frequency(tickets, model)).select("cluster_id", "tickets", "locations", "peak", "score")


def top_ticket_locations(tickets: DataFrame, model: KMeansModel, top: int = 10) -> DataFrame:
    return profile.top_locations(location_frequency(tickets, model), CODES, top)


def approx_distinct_locations(tickets: DataFrame, model: KMeansModel, rsd: float = 0.01) -> DataFrame:
    """Per cluster the exact ticket count and a HyperLogLog++ estimate of its locations.

    The sketch is merged map-side, so no per-location table is built and
    repeats never inflate the estimate.
    """
    pts = labeled_points(tickets, model)
    return pts.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.approx_count_distinct(F.struct(*CODES), rsd).cast("double").alias("locations_est"),
    )


def approx_ticket_probability(tickets: DataFrame, probe: Sequence[int] = PROBE_LOCATION, rsd: float = 0.01) -> DataFrame:
    """Probe score with the distinct-location count estimated by a sketch."""
    model, points = fit_tickets(tickets)
    cid = model.nearest(probe)
    members = points.filter(model.label() == F.lit(cid))
    est = members.agg(
        F.count(F.lit(1)).alias("tickets"),
        F.approx_count_distinct(F.struct(*CODES), rsd).cast("double").alias("locations_est"),
    )
    peak = members.groupBy(*CODES).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n").alias("peak"))
    # Both sides are single-row aggregates; join them on a constant key.
    one = F.lit(1).alias("_one")
    return est.select("*", one).join(peak.select("*", one), "_one").select(
        F.lit(cid).cast("int").alias("cluster_id"),
        "tickets",
        "peak",
        (F.col("tickets") / (F.col("peak") * F.col("locations_est"))).alias("score_est"),
    )


def heavy_hitter_locations(tickets: DataFrame, model: KMeansModel, share: float = 0.01) -> DataFrame:
    """Locations carrying at least ``share`` of their cluster's tickets.

    Counts come from one partially aggregated groupBy over (cluster, location);
    its size is bounded by the number of distinct locations, so the counts are
    exact and the threshold is applied without an error band.
    """
    freq = location_frequency(tickets, model)
    totals = freq.groupBy("cluster_id").agg(F.sum("n").alias("_total"))
    return (
        freq.join(totals, "cluster_id")
        .filter(F.col("n") >= F.lit(share) * F.col("_total"))
        .select("cluster_id", *CODES, F.col("n").cast("double").alias("n_est"))
    )


# ------------------------------------------------------- SQL statements of results
#
# Plain SQL (DuckDB dialect) over the tables registered under their names,
# stating what the cleaning, fixed-model and audit jobs return.  The tests run
# each statement and compare it with the Spark job.

BLACK_SPELLINGS_SQL = "(" + ", ".join(f"'{c}'" for c in BLACK_SPELLINGS) + ")"


def _labeled_tickets_sql(model: str = "tickets_default", black_only: bool = True) -> str:
    """CTEs ``model``, ``labeled`` (tickets with their nearest centroid) and ``points``."""
    where = f"WHERE t.vehicle_color IN {BLACK_SPELLINGS_SQL}" if black_only else ""
    return f"""model AS (
    SELECT DISTINCT cluster_id, centroid FROM zone_centroid WHERE model_name = '{model}'
),
labeled AS (
    SELECT t.*,
           CASE WHEN t.street_code1 IS NOT NULL AND t.street_code2 IS NOT NULL AND t.street_code3 IS NOT NULL THEN (
               SELECT m.cluster_id FROM model m
               ORDER BY ((t.street_code1::DOUBLE - m.centroid[1]) * (t.street_code1::DOUBLE - m.centroid[1])
                         + (t.street_code2::DOUBLE - m.centroid[2]) * (t.street_code2::DOUBLE - m.centroid[2]))
                         + (t.street_code3::DOUBLE - m.centroid[3]) * (t.street_code3::DOUBLE - m.centroid[3]),
                        m.cluster_id
               LIMIT 1)
           END AS cluster_id
    FROM parking_ticket t {where}
),
points AS (
    SELECT * FROM labeled WHERE cluster_id IS NOT NULL
),
frequency AS (
    SELECT cluster_id, street_code1, street_code2, street_code3, count(*) AS n
    FROM points GROUP BY ALL
)"""


BLACK_CAR_TICKETS_SQL = f"SELECT * FROM parking_ticket WHERE vehicle_color IN {BLACK_SPELLINGS_SQL}"

COMPLETE_TICKET_POINTS_SQL = f"""SELECT street_code1, street_code2, street_code3 FROM parking_ticket
WHERE vehicle_color IN {BLACK_SPELLINGS_SQL}
  AND street_code1 IS NOT NULL AND street_code2 IS NOT NULL AND street_code3 IS NOT NULL"""

ASSIGN_TICKETS_SQL = f"""WITH {_labeled_tickets_sql(black_only=False)}
SELECT summons_number, vehicle_color, received_at, cluster_id FROM labeled"""

LOCATION_FREQUENCY_SQL = f"""WITH {_labeled_tickets_sql()}
SELECT cluster_id, street_code1, street_code2, street_code3, n FROM frequency"""

DISTINCT_LOCATIONS_SQL = f"""WITH {_labeled_tickets_sql()}
SELECT cluster_id, count(*) AS locations FROM frequency GROUP BY cluster_id"""

PEAK_LOCATION_FREQUENCY_SQL = f"""WITH {_labeled_tickets_sql()}
SELECT cluster_id, max(n) AS peak FROM frequency GROUP BY cluster_id"""

CLUSTER_DENSITY_SQL = f"""WITH {_labeled_tickets_sql()}
SELECT cluster_id, sum(n)::BIGINT AS tickets, count(*) AS locations, max(n) AS peak,
       round(sum(n)::DOUBLE / (max(n)::DOUBLE * count(*)::DOUBLE), 6) AS score
FROM frequency GROUP BY cluster_id"""

TOP_TICKET_LOCATIONS_SQL = f"""WITH {_labeled_tickets_sql()},
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY cluster_id ORDER BY n DESC, street_code1, street_code2, street_code3) AS rank,
           sum(n) OVER (PARTITION BY cluster_id) AS total
    FROM frequency
)
SELECT cluster_id, rank::INTEGER AS rank, street_code1, street_code2, street_code3, n, n / total AS share
FROM ranked WHERE rank <= 10"""

VEHICLE_COLOR_SPELLINGS_SQL = f"""SELECT vehicle_color, count(*) AS tickets,
       count(*) FILTER (WHERE street_code1 IS NOT NULL AND street_code2 IS NOT NULL AND street_code3 IS NOT NULL) AS complete,
       coalesce(vehicle_color IN {BLACK_SPELLINGS_SQL}, false) AS accepted
FROM parking_ticket GROUP BY vehicle_color"""

TICKET_CODE_AUDIT_SQL = f"""WITH flagged AS (
    SELECT *, coalesce(vehicle_color IN {BLACK_SPELLINGS_SQL}, false) AS black,
           street_code1 IS NOT NULL AND street_code2 IS NOT NULL AND street_code3 IS NOT NULL AS complete
    FROM parking_ticket
),
codes AS (
    SELECT 'street_code1' AS feature, street_code1 AS code, black, complete FROM flagged
    UNION ALL SELECT 'street_code2', street_code2, black, complete FROM flagged
    UNION ALL SELECT 'street_code3', street_code3, black, complete FROM flagged
)
SELECT feature, count(*) AS rows,
       count(*) FILTER (WHERE code IS NULL) AS nulls,
       count(*) FILTER (WHERE code = 0) AS zeros,
       count(*) FILTER (WHERE black) AS black_rows,
       count(*) FILTER (WHERE black AND code IS NULL) AS black_nulls,
       count(*) FILTER (WHERE black AND complete) AS black_complete
FROM codes GROUP BY feature"""
