"""Ready-to-run jobs: each reads the tables of one folder and returns a DataFrame.

Every function takes ``(spark, folder)`` where ``folder`` holds the tables as
``<name>.parquet`` (shot_log, parking_ticket, ticket_probe, zone_centroid,
embeddings).  Jobs that write (models, zone tables, fit state) write into a
fresh folder under the session's checkpoint root and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonal.constants import BLACK_SPELLINGS, SHOT_FEATURES, SHOT_MODEL, SHOT_MODEL_K6, TICKET_FEATURES, TICKET_MODEL
from zonal.operators import audit
from zonal.operators.kmeans import KMeansModel
from zonal.plans import embeddings as E
from zonal.plans import players as P
from zonal.plans import shots as S
from zonal.plans import tickets as TK
from zonal.session import scratch_path
from zonal.sources.models import load_model, read_saved_models, save_model
from zonal.sources.tables import read_table, table_path


def _shots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shot_log")


def _tickets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "parking_ticket")


def _model(spark: SparkSession, folder: str, name: str) -> KMeansModel:
    return load_model(read_table(spark, folder, "zone_centroid"), name)


# ------------------------------------------------------------------ shots


def shot_zones(spark: SparkSession, folder: str) -> DataFrame:
    return S.shot_zones_to_folder(spark, table_path(folder, "shot_log"), scratch_path(spark, "shot-zones"))


def shot_zones_labeled(spark: SparkSession, folder: str) -> DataFrame:
    return S.shot_zones_labeled(_shots(spark, folder))


def shot_zones_parallelism(spark: SparkSession, folder: str) -> DataFrame:
    return S.shot_zones_parallelism(_shots(spark, folder))[0]


def zone_fit_timing(spark: SparkSession, folder: str) -> DataFrame:
    return S.zone_fit_timing(_shots(spark, folder))


def featured_best_zones(spark: SparkSession, folder: str) -> DataFrame:
    return S.featured_best_zones(_shots(spark, folder))


def save_zone_model(spark: SparkSession, folder: str) -> DataFrame:
    from zonal.constants import DEFAULT_PLAYER

    model = S.fit_player(_shots(spark, folder), DEFAULT_PLAYER)
    out = scratch_path(spark, "zone-model")
    save_model(spark, model, DEFAULT_PLAYER, out)
    return read_saved_models(spark, out)


def zone_fit_trace(spark: SparkSession, folder: str) -> DataFrame:
    return S.zone_fit_trace(_shots(spark, folder))


def resume_zone_fit(spark: SparkSession, folder: str) -> DataFrame:
    return S.resume_zone_fit(_shots(spark, folder), scratch_path(spark, "resume-zone-fit"))


def player_shots(spark: SparkSession, folder: str) -> DataFrame:
    from zonal.constants import DEFAULT_PLAYER
    from zonal.operators.prepare import filter_equals

    return filter_equals(_shots(spark, folder), "player_name", DEFAULT_PLAYER)


def shot_feature_projection(spark: SparkSession, folder: str) -> DataFrame:
    from zonal.operators.prepare import project_features

    return project_features(_shots(spark, folder), SHOT_FEATURES)


def complete_shot_points(spark: SparkSession, folder: str) -> DataFrame:
    return S.complete_shot_points(_shots(spark, folder))


def shot_point_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return S.shot_point_vectors(_shots(spark, folder))


def seed_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return S.seed_centroids(_shots(spark, folder))


def seed_centroids_per_player(spark: SparkSession, folder: str) -> DataFrame:
    return S.seed_centroids_per_player(_shots(spark, folder))


def player_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return audit.name_variants(_shots(spark, folder))


def shot_feature_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.feature_audit(_shots(spark, folder), [*SHOT_FEATURES, "touch_time"], SHOT_FEATURES)


def shot_centroid_distances(spark: SparkSession, folder: str) -> DataFrame:
    return S.shot_centroid_distances(_shots(spark, folder), _model(spark, folder, SHOT_MODEL))


def assign_shots(spark: SparkSession, folder: str) -> DataFrame:
    return S.assign_shots(_shots(spark, folder), _model(spark, folder, SHOT_MODEL))


def cluster_members(spark: SparkSession, folder: str) -> DataFrame:
    return S.cluster_members(_shots(spark, folder), _model(spark, folder, SHOT_MODEL), 0)


def centroid_update(spark: SparkSession, folder: str) -> DataFrame:
    return S.centroid_update(_shots(spark, folder), _model(spark, folder, SHOT_MODEL))


def centroid_shift(spark: SparkSession, folder: str) -> DataFrame:
    return S.centroid_shift(_shots(spark, folder), _model(spark, folder, SHOT_MODEL))


def zone_inertia(spark: SparkSession, folder: str) -> DataFrame:
    return S.zone_inertia(_shots(spark, folder), _model(spark, folder, SHOT_MODEL))


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return S.cluster_sizes(_shots(spark, folder), _model(spark, folder, SHOT_MODEL))


def cluster_feature_sums(spark: SparkSession, folder: str) -> DataFrame:
    return S.cluster_feature_sums(_shots(spark, folder), _model(spark, folder, SHOT_MODEL))


def cluster_means_2dp(spark: SparkSession, folder: str) -> DataFrame:
    return S.cluster_means_2dp(_shots(spark, folder), _model(spark, folder, SHOT_MODEL))


def kmeans_fit_shots(spark: SparkSession, folder: str) -> DataFrame:
    return S.kmeans_fit_shots(_shots(spark, folder))


def zones_per_player(spark: SparkSession, folder: str) -> DataFrame:
    return S.zones_per_player(_shots(spark, folder))


def zone_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    return S.zone_hit_rate(_shots(spark, folder))


def best_zone_per_player(spark: SparkSession, folder: str) -> DataFrame:
    return S.best_zone_per_player(_shots(spark, folder))


def player_zone_profile(spark: SparkSession, folder: str) -> DataFrame:
    return S.player_zone_profile(_shots(spark, folder))


def label_shots_by_player_zones(spark: SparkSession, folder: str) -> DataFrame:
    return S.label_shots_by_player_zones(_shots(spark, folder))


def zone_fit_convergence(spark: SparkSession, folder: str) -> DataFrame:
    return S.zone_fit_convergence(_shots(spark, folder))


def warm_start_shot_zones(spark: SparkSession, folder: str) -> DataFrame:
    return S.warm_start_shot_zones(_shots(spark, folder), _model(spark, folder, SHOT_MODEL_K6))


def sampled_shot_zones(spark: SparkSession, folder: str) -> DataFrame:
    return S.sampled_shot_zones(_shots(spark, folder))


def shot_make_probability(spark: SparkSession, folder: str) -> DataFrame:
    from zonal.operators.make_probability import shot_make_probability as run

    return run(_shots(spark, folder), scratch_path(spark, "make-model"))


# ---------------------------------------------------------------- players


def clean_shot_log(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned log, stored in shot_log's layout so that any job can read it instead."""
    output = scratch_path(spark, "clean-shot-log")
    P.clean_shot_log(_shots(spark, folder), read_table(spark, folder, "player")).write.parquet(output)
    return spark.read.parquet(output)


def zone_count_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return P.zone_count_comparison(_shots(spark, folder))


def player_zone_drift(spark: SparkSession, folder: str) -> DataFrame:
    return P.player_zone_drift(_shots(spark, folder))


def player_style_groups(spark: SparkSession, folder: str) -> DataFrame:
    return P.player_style_groups(_shots(spark, folder), read_table(spark, folder, "player"))


def defender_impact(spark: SparkSession, folder: str) -> DataFrame:
    return P.defender_impact(_shots(spark, folder), read_table(spark, folder, "player"))


# ---------------------------------------------------------------- tickets


def ticket_probability(spark: SparkSession, folder: str) -> DataFrame:
    tickets = TK.read_tickets(spark, table_path(folder, "parking_ticket"))
    return TK.ticket_probability(tickets)


def black_car_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return TK.black_car_tickets(_tickets(spark, folder))


def complete_ticket_points(spark: SparkSession, folder: str) -> DataFrame:
    return TK.ticket_points(_tickets(spark, folder)).select(*TICKET_FEATURES)


def vehicle_color_spellings(spark: SparkSession, folder: str) -> DataFrame:
    return audit.value_spellings(_tickets(spark, folder), "vehicle_color", BLACK_SPELLINGS, TICKET_FEATURES)


def ticket_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.sql import functions as F

    return audit.code_audit(_tickets(spark, folder), TICKET_FEATURES, F.col("vehicle_color").isin(list(BLACK_SPELLINGS)))


def assign_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return TK.assign_tickets(_tickets(spark, folder), _model(spark, folder, TICKET_MODEL))


def predict_probe_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return TK.predict_probe_clusters(_tickets(spark, folder), read_table(spark, folder, "ticket_probe"))


def probe_cluster_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return TK.probe_cluster_tickets(_tickets(spark, folder))


def location_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return TK.location_frequency(_tickets(spark, folder), _model(spark, folder, TICKET_MODEL))


def distinct_locations(spark: SparkSession, folder: str) -> DataFrame:
    return TK.distinct_locations(_tickets(spark, folder), _model(spark, folder, TICKET_MODEL))


def peak_location_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return TK.peak_location_frequency(_tickets(spark, folder), _model(spark, folder, TICKET_MODEL))


def cluster_density(spark: SparkSession, folder: str) -> DataFrame:
    return TK.cluster_density(_tickets(spark, folder), _model(spark, folder, TICKET_MODEL))


def top_ticket_locations(spark: SparkSession, folder: str) -> DataFrame:
    return TK.top_ticket_locations(_tickets(spark, folder), _model(spark, folder, TICKET_MODEL))


def ticket_cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    return TK.ticket_cluster_profile(_tickets(spark, folder))


def ticket_probability_batch(spark: SparkSession, folder: str) -> DataFrame:
    return TK.ticket_probability_batch(_tickets(spark, folder), read_table(spark, folder, "ticket_probe"))


def kmeans_fit_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return TK.kmeans_fit_tickets(_tickets(spark, folder))


def ticket_clusters_labeled(spark: SparkSession, folder: str) -> DataFrame:
    return TK.ticket_clusters_labeled(_tickets(spark, folder))


def ticket_zones_by_county(spark: SparkSession, folder: str) -> DataFrame:
    return TK.ticket_zones_by_county(_tickets(spark, folder))


def ticket_probability_by_precinct(spark: SparkSession, folder: str) -> DataFrame:
    return TK.ticket_probability_by_precinct(_tickets(spark, folder))


def location_ticket_chance(spark: SparkSession, folder: str) -> DataFrame:
    return TK.location_ticket_chance(_tickets(spark, folder))


def approx_distinct_locations(spark: SparkSession, folder: str) -> DataFrame:
    return TK.approx_distinct_locations(_tickets(spark, folder), _model(spark, folder, TICKET_MODEL))


def approx_ticket_probability(spark: SparkSession, folder: str) -> DataFrame:
    return TK.approx_ticket_probability(_tickets(spark, folder))


def heavy_hitter_locations(spark: SparkSession, folder: str) -> DataFrame:
    return TK.heavy_hitter_locations(_tickets(spark, folder), _model(spark, folder, TICKET_MODEL))


# ------------------------------------------------------------- embeddings


def assign_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return E.assign_embeddings(read_table(spark, folder, "embeddings"))


def kmeans_fit_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return E.kmeans_fit_embeddings(read_table(spark, folder, "embeddings"))
