"""Streaming jobs over arriving shot, ticket and probe files.

Every job takes the folder files arrive in, a checkpoint folder (progress and
saved fits) and an output folder, runs until the files available now are
processed, and returns the result table.  Run again with the same folders it
continues where it stopped.

Running counts are kept as one small table per batch that holds only the keys of
that batch, so no job carries state that grows with the keys it has ever seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonal.constants import SHOT_FEATURES, TICKET_FEATURES
from zonal.functions.vectors import all_finite
from zonal.operators import profile
from zonal.operators.kmeans import KMeansModel
from zonal.operators.newest import newest_rows
from zonal.operators.seeding import TooFewPointsError
from zonal.plans import shots as S
from zonal.plans import tickets as TK
from zonal.streaming.sinks import (
    count_sink,
    current_sink,
    read_current,
    read_latest,
    read_totals,
    run_available,
    versions,
    write_version,
)

FEATURES = list(SHOT_FEATURES)
CODES = list(TICKET_FEATURES)


def read_arrivals(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 8) -> DataFrame:
    """Stream the Parquet files of ``folder`` in arrival order."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def stream_assign_shots(spark: SparkSession, arrivals: str, schema: T.StructType, model: KMeansModel, checkpoint: str, output: str, files_per_batch: int = 8) -> DataFrame:
    """Label arriving shots with a fixed model; exactly-once Parquet output."""
    shots = read_arrivals(spark, arrivals, schema, files_per_batch)
    labeled = shots.select("game_id", "shot_number", "player_id", "player_name", "ingested_at", model.label().alias("cluster_id"))
    run_available(labeled.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", output))
    return spark.read.parquet(output)


def stream_player_zone_hit_rate(spark: SparkSession, arrivals: str, schema: T.StructType, model: KMeansModel, checkpoint: str, output: str, files_per_batch: int = 8) -> DataFrame:
    """Running n, attempts and hits per (player, zone of a fixed model)."""
    keys = ["player_name", "cluster_id"]
    shots = read_arrivals(spark, arrivals, schema, files_per_batch)
    labeled = shots.select("player_name", "fgm", model.label().alias("cluster_id")).dropna(subset=keys)

    def count(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), F.count("fgm").alias("attempts"), F.count_if(F.col("fgm") == 1).alias("hits")
        )

    run_available(labeled.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count_sink(count, output)))
    totals = read_totals(spark, output, keys, "player_name string, cluster_id int, n bigint, attempts bigint, hits bigint")
    return totals.withColumn("hit_rate", S.hit_rate_column())


_FREQ_SCHEMA = "cluster_id int, street_code1 int, street_code2 int, street_code3 int, n bigint"


def _count_locations(spark: SparkSession, arrivals: str, schema: T.StructType, model: KMeansModel, checkpoint: str, folder: str, files_per_batch: int, then=None) -> None:
    labeled = TK.labeled_points(read_arrivals(spark, arrivals, schema, files_per_batch), model).select("cluster_id", *CODES)
    sink = count_sink(lambda batch: profile.location_frequency(batch, CODES), folder, then)
    run_available(labeled.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink))


def stream_ticket_location_frequency(spark: SparkSession, arrivals: str, schema: T.StructType, model: KMeansModel, checkpoint: str, output: str, files_per_batch: int = 8) -> DataFrame:
    """Running ticket counts per (cluster, location); late tickets still count."""
    _count_locations(spark, arrivals, schema, model, checkpoint, output, files_per_batch)
    return read_totals(spark, output, ["cluster_id", *CODES], _FREQ_SCHEMA)


def stream_ticket_cluster_density(spark: SparkSession, arrivals: str, schema: T.StructType, model: KMeansModel, checkpoint: str, output: str, files_per_batch: int = 8) -> DataFrame:
    """Density score per cluster, republished after every micro-batch."""
    freq_dir, dens_dir = f"{output}/frequency", f"{output}/density"

    def publish(batch_id: int) -> None:
        freq = read_totals(spark, freq_dir, ["cluster_id", *CODES], _FREQ_SCHEMA)
        write_version(profile.density(freq), dens_dir, batch_id)

    _count_locations(spark, arrivals, schema, model, checkpoint, freq_dir, files_per_batch, publish)
    return read_latest(spark, dens_dir, "cluster_id int, tickets bigint, locations bigint, peak bigint, score double").select(
        "cluster_id", "tickets", "locations", "peak", "score"
    )


def on_time(lateness_days: int) -> F.Column:
    """Arrived before midnight UTC that starts game_date + lateness + 1 day."""
    deadline = F.timestamp_seconds((F.unix_date(F.col("game_date")) + F.lit(lateness_days + 1)).cast("bigint") * F.lit(86400))
    return F.col("ingested_at") < deadline


def stream_daily_zone_counts(spark: SparkSession, arrivals: str, schema: T.StructType, model: KMeansModel, checkpoint: str, output: str, lateness_days: int = 3, files_per_batch: int = 8) -> DataFrame:
    """Per game day and zone: on-time shots, on-time makes, and rows that came too late.

    A day closes at its deadline: a row that arrives afterwards only counts in
    ``late``, so ``n`` and ``hits`` are final from then on, in whatever order files
    are read and however often the job restarts.
    """
    keys = ["game_date", "cluster_id"]
    shots = read_arrivals(spark, arrivals, schema, files_per_batch)
    labeled = shots.select(
        "game_date", "fgm", on_time(lateness_days).alias("on_time"), model.label().alias("cluster_id")
    ).dropna(subset=["cluster_id"])

    def count(batch: DataFrame) -> DataFrame:
        ok = F.col("on_time")
        return batch.groupBy(*keys).agg(
            F.count_if(ok).alias("n"), F.count_if(ok & (F.col("fgm") == 1)).alias("hits"), F.count_if(~ok).alias("late")
        )

    run_available(labeled.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count_sink(count, output)))
    return read_totals(spark, output, keys, "game_date date, cluster_id int, n bigint, hits bigint, late bigint")


def stream_current_tickets(spark: SparkSession, arrivals: str, schema: T.StructType, checkpoint: str, output: str, files_per_batch: int = 8) -> DataFrame:
    """One row per summons, the version received last, in whatever order versions arrive."""
    newest = lambda rows: newest_rows(rows, ["summons_number"], "received_at")
    tickets = read_arrivals(spark, arrivals, schema, files_per_batch)
    sink = current_sink(newest, output, schema)
    run_available(tickets.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink))
    return read_current(spark, output, newest, schema)


def stream_probe_scores(spark: SparkSession, arrivals: str, schema: T.StructType, tickets: DataFrame, checkpoint: str, output: str, files_per_batch: int = 8) -> DataFrame:
    """Answer arriving probes from ticket clusters fitted once beforehand.

    The fitted clusters are saved beside the stream's progress, so a restarted job
    answers later probes with the same ones.
    """
    fitted = f"{checkpoint}/clusters"
    if not versions(spark, fitted):
        write_version(TK.ticket_cluster_profile(tickets), fitted, 0)
    clusters = spark.read.parquet(versions(spark, fitted)[0][1])
    centroids = clusters.orderBy("cluster_id").select(*CODES).collect()  # k rows
    model = KMeansModel(tuple(CODES), tuple(map(tuple, centroids)))
    probes = read_arrivals(spark, arrivals, schema, files_per_batch)
    answered = probes.select("probe_id", model.label().alias("cluster_id")).join(F.broadcast(clusters), "cluster_id", "left")
    answered = answered.select("probe_id", "cluster_id", "tickets", "locations", "peak", "score")
    progress = f"{checkpoint}/progress"
    run_available(answered.writeStream.format("parquet").outputMode("append").option("checkpointLocation", progress).option("path", output))
    return spark.read.parquet(output)


def stream_refit_zones(spark: SparkSession, arrivals: str, schema: T.StructType, checkpoint: str, output: str, files_per_batch: int = 8) -> DataFrame:
    """Refit all-player shot zones over every shot received so far, per micro-batch.

    Received points are appended as one version per batch (a re-run batch
    writes another attempt of the same version, read once); each refit starts
    afresh exactly like the batch fit and publishes a new zone table version.
    Until four distinct points have arrived there are no zones to publish.
    """
    received_dir, zones_dir = f"{output}/received", f"{output}/zones"
    shots = read_arrivals(spark, arrivals, schema, files_per_batch)
    points = shots.filter(all_finite([F.col(f) for f in FEATURES])).select(
        "game_id", "shot_number", "player_id", "ingested_at", *FEATURES
    )

    def refit(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, received_dir, batch_id)
        everything = spark.read.schema(points.schema).parquet(*[path for _, path in versions(spark, received_dir)])
        try:
            zones = S.kmeans_fit_shots(everything)
        except TooFewPointsError:
            return
        write_version(zones, zones_dir, batch_id)

    run_available(points.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(refit))
    columns = ", ".join(f"{f} double" for f in FEATURES)
    return read_latest(spark, zones_dir, f"cluster_id int, {columns}, n bigint, passes int, converged boolean")


CURRENT_TICKETS_SQL = """
SELECT * FROM parking_ticket
QUALIFY row_number() OVER (
    PARTITION BY summons_number
    ORDER BY received_at DESC, plate_id, registration_state, plate_type, issue_date, violation_code,
        vehicle_body_type, vehicle_make, issuing_agency, street_code1, street_code2, street_code3,
        violation_precinct, violation_time, violation_county, house_number, street_name, vehicle_color,
        vehicle_year, violation_description
) = 1
"""
