"""Jobs with a plain-SQL statement of their result agree with it.

Each statement runs in DuckDB over the same Parquet tables; the Spark job's
rows must equal its rows as a multiset (doubles to 1e-9 relative).  The odd
folder holds nulls, NaN, infinities, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from sample_tables import data_dir
from zonal.plans import players, runs, shots, tickets

CASES = {
    "player_shots": (runs.player_shots, shots.PLAYER_SHOTS_SQL),
    "shot_feature_projection": (runs.shot_feature_projection, shots.SHOT_FEATURE_PROJECTION_SQL),
    "complete_shot_points": (runs.complete_shot_points, shots.COMPLETE_SHOT_POINTS_SQL),
    "assign_shots": (runs.assign_shots, shots.ASSIGN_SHOTS_SQL),
    "cluster_members": (runs.cluster_members, shots.CLUSTER_MEMBERS_SQL),
    "shot_centroid_distances": (runs.shot_centroid_distances, shots.SHOT_CENTROID_DISTANCES_SQL),
    "cluster_sizes": (runs.cluster_sizes, shots.CLUSTER_SIZES_SQL),
    "cluster_feature_sums": (runs.cluster_feature_sums, shots.CLUSTER_FEATURE_SUMS_SQL),
    "cluster_means_2dp": (runs.cluster_means_2dp, shots.CLUSTER_MEANS_2DP_SQL),
    "centroid_update": (runs.centroid_update, shots.CENTROID_UPDATE_SQL),
    "zone_inertia": (runs.zone_inertia, shots.ZONE_INERTIA_SQL),
    "shot_feature_audit": (runs.shot_feature_audit, shots.SHOT_FEATURE_AUDIT_SQL),
    "player_name_variants": (runs.player_name_variants, shots.PLAYER_NAME_VARIANTS_SQL),
    "black_car_tickets": (runs.black_car_tickets, tickets.BLACK_CAR_TICKETS_SQL),
    "complete_ticket_points": (runs.complete_ticket_points, tickets.COMPLETE_TICKET_POINTS_SQL),
    "assign_tickets": (runs.assign_tickets, tickets.ASSIGN_TICKETS_SQL),
    "location_frequency": (runs.location_frequency, tickets.LOCATION_FREQUENCY_SQL),
    "distinct_locations": (runs.distinct_locations, tickets.DISTINCT_LOCATIONS_SQL),
    "peak_location_frequency": (runs.peak_location_frequency, tickets.PEAK_LOCATION_FREQUENCY_SQL),
    "cluster_density": (runs.cluster_density, tickets.CLUSTER_DENSITY_SQL),
    "top_ticket_locations": (runs.top_ticket_locations, tickets.TOP_TICKET_LOCATIONS_SQL),
    "vehicle_color_spellings": (runs.vehicle_color_spellings, tickets.VEHICLE_COLOR_SPELLINGS_SQL),
    "clean_shot_log": (runs.clean_shot_log, players.CLEAN_SHOT_LOG_SQL),
    "ticket_code_audit": (runs.ticket_code_audit, tickets.TICKET_CODE_AUDIT_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    path = data_dir(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, path), path, sql)
