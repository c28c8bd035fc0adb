"""Table access and the declared schemas of the two feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


SHOT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("matchup", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("w", T.StringType()),
        T.StructField("final_margin", T.IntegerType()),
        T.StructField("shot_number", T.IntegerType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("game_clock", T.StringType()),
        T.StructField("shot_clock", T.DoubleType()),
        T.StructField("dribbles", T.IntegerType()),
        T.StructField("touch_time", T.DoubleType()),
        T.StructField("shot_dist", T.DoubleType()),
        T.StructField("pts_type", T.IntegerType()),
        T.StructField("shot_result", T.StringType()),
        T.StructField("closest_defender", T.StringType()),
        T.StructField("closest_defender_player_id", T.LongType()),
        T.StructField("close_def_dist", T.DoubleType()),
        T.StructField("fgm", T.IntegerType()),
        T.StructField("pts", T.IntegerType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

PARKING_TICKET_SCHEMA = T.StructType(
    [
        T.StructField("summons_number", T.LongType()),
        T.StructField("plate_id", T.StringType()),
        T.StructField("registration_state", T.StringType()),
        T.StructField("plate_type", T.StringType()),
        T.StructField("issue_date", T.DateType()),
        T.StructField("violation_code", T.IntegerType()),
        T.StructField("vehicle_body_type", T.StringType()),
        T.StructField("vehicle_make", T.StringType()),
        T.StructField("issuing_agency", T.StringType()),
        T.StructField("street_code1", T.IntegerType()),
        T.StructField("street_code2", T.IntegerType()),
        T.StructField("street_code3", T.IntegerType()),
        T.StructField("violation_precinct", T.IntegerType()),
        T.StructField("violation_time", T.StringType()),
        T.StructField("violation_county", T.StringType()),
        T.StructField("house_number", T.StringType()),
        T.StructField("street_name", T.StringType()),
        T.StructField("vehicle_color", T.StringType()),
        T.StructField("vehicle_year", T.IntegerType()),
        T.StructField("violation_description", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TICKET_PROBE_SCHEMA = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("vehicle_color", T.StringType()),
        T.StructField("street_code1", T.IntegerType()),
        T.StructField("street_code2", T.IntegerType()),
        T.StructField("street_code3", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)
