"""Streaming jobs equal their batch counterparts and resume without repeats."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonal.operators.kmeans import KMeansModel
from zonal.operators.newest import newest_rows
from zonal.plans.shots import kmeans_fit_shots
from compare import assert_same_rows
from sample_tables import data_dir
from zonal.sources.tables import PARKING_TICKET_SCHEMA, SHOT_LOG_SCHEMA, TICKET_PROBE_SCHEMA
from zonal.streaming import jobs
from zonal.streaming.sinks import current_sink, read_current

FEATURES = ("shot_dist", "close_def_dist", "shot_clock")
MODEL = KMeansModel(FEATURES, ((2.5, 3.0, 14.0), (11.0, 4.0, 9.0), (19.0, 4.5, 15.0), (25.0, 6.5, 11.0)))


def _shots(spark, n, start, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 3))
        # Most rows arrive the next day; every fifth arrives a week later (too late).
        delay = 7 if i % 5 == 0 else 1
        arrived = dt.datetime(day.year, day.month, day.day, 12) + dt.timedelta(days=delay)
        feats = [round(rnd.uniform(0, 30), 1), round(rnd.uniform(0, 8), 1), round(rnd.uniform(0, 24), 1)]
        if i % 17 == 0:
            feats[1] = None
        rows.append({
            "game_id": 100 + (start + i) // 10, "shot_number": (start + i) % 10, "player_id": 1 + i % 3,
            "player_name": f"player {i % 3}", "fgm": i % 2, "game_date": day, "ingested_at": arrived,
            "shot_dist": feats[0], "close_def_dist": feats[1], "shot_clock": feats[2],
        })
    cols = [f.name for f in SHOT_LOG_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SHOT_LOG_SCHEMA)


def _land(df, folder):
    df.coalesce(1).write.parquet(folder)


def test_assign_stream_equals_batch_and_resumes(spark, scratch_dir):
    a, b = _shots(spark, 40, 0, 1), _shots(spark, 30, 40, 2)
    arrivals, ckpt, out = f"{scratch_dir}/in", f"{scratch_dir}/ckpt", f"{scratch_dir}/out"
    _land(a, f"{arrivals}/f0")
    first = jobs.stream_assign_shots(spark, f"{arrivals}/*", SHOT_LOG_SCHEMA, MODEL, ckpt, out)
    assert first.count() == 40
    _land(b, f"{arrivals}/f1")
    both = jobs.stream_assign_shots(spark, f"{arrivals}/*", SHOT_LOG_SCHEMA, MODEL, ckpt, out)
    batch = a.unionByName(b).select("game_id", "shot_number", "player_id", "player_name", "ingested_at", MODEL.label().alias("cluster_id"))
    assert both.count() == 70
    assert both.exceptAll(batch).count() == 0 and batch.exceptAll(both).count() == 0


def test_hit_rate_stream_equals_batch(spark, scratch_dir):
    a, b = _shots(spark, 50, 0, 3), _shots(spark, 50, 50, 4)
    arrivals = f"{scratch_dir}/in"
    _land(a, f"{arrivals}/f0")
    _land(b, f"{arrivals}/f1")
    got = jobs.stream_player_zone_hit_rate(spark, f"{arrivals}/*", SHOT_LOG_SCHEMA, MODEL, f"{scratch_dir}/c", f"{scratch_dir}/o")
    allrows = a.unionByName(b).select("player_name", "fgm", MODEL.label().alias("cluster_id")).filter("cluster_id is not null")
    want = allrows.groupBy("player_name", "cluster_id").agg(F.count("*").alias("n"), F.sum("fgm").alias("hits"))
    got_map = {(r["player_name"], r["cluster_id"]): (r["n"], r["hits"]) for r in got.collect()}
    want_map = {(r["player_name"], r["cluster_id"]): (r["n"], r["hits"]) for r in want.collect()}
    assert got_map == want_map


def test_daily_counts_leave_out_late_rows(spark, scratch_dir):
    a = _shots(spark, 60, 0, 5)
    arrivals = f"{scratch_dir}/in"
    _land(a, f"{arrivals}/f0")
    got = jobs.stream_daily_zone_counts(spark, f"{arrivals}/*", SHOT_LOG_SCHEMA, MODEL, f"{scratch_dir}/c", f"{scratch_dir}/o")
    labeled = [r for r in a.select("game_date", "ingested_at", MODEL.label().alias("cid")).collect() if r["cid"] is not None]
    late = sum(1 for r in labeled if r["ingested_at"] - dt.datetime.combine(r["game_date"], dt.time()) >= dt.timedelta(days=4))
    rows = got.collect()
    assert sum(r["late"] for r in rows) == late
    assert sum(r["n"] for r in rows) == len(labeled) - late


def test_a_closed_day_stays_as_it_is_after_a_restart(spark, scratch_dir):
    folders = (f"{scratch_dir}/c", f"{scratch_dir}/o")
    day = F.lit("2024-01-01").cast("date")
    on_time = _shots(spark, 20, 0, 6).withColumn("game_date", day).withColumn("ingested_at", F.lit("2024-01-04 23:00:00").cast("timestamp"))
    late = on_time.withColumn("ingested_at", F.lit("2024-01-05 00:00:00").cast("timestamp"))
    run = lambda: jobs.stream_daily_zone_counts(spark, f"{scratch_dir}/in/*", SHOT_LOG_SCHEMA, MODEL, *folders)
    _land(on_time, f"{scratch_dir}/in/f0")
    before = {r["cluster_id"]: (r["n"], r["hits"], r["late"]) for r in run().collect()}
    _land(late, f"{scratch_dir}/in/f1")
    after = {r["cluster_id"]: (r["n"], r["hits"], r["late"]) for r in run().collect()}
    assert after == {zone: (n, hits, n) for zone, (n, hits, _) in before.items()}


def test_refits_wait_for_enough_points(spark, scratch_dir):
    few, more = _shots(spark, 3, 1, 7), _shots(spark, 60, 10, 8)
    run = lambda: jobs.stream_refit_zones(spark, f"{scratch_dir}/in/*", SHOT_LOG_SCHEMA, f"{scratch_dir}/c", f"{scratch_dir}/o")
    _land(few, f"{scratch_dir}/in/f0")
    assert run().count() == 0
    _land(more, f"{scratch_dir}/in/f1")
    assert sorted(run().collect()) == sorted(kmeans_fit_shots(few.unionByName(more)).collect())


def test_restarted_probes_keep_the_first_fit(spark, scratch_dir):
    def tickets(shift):
        rows = [(i, "BK", shift + i % 7, i % 5, i % 3, dt.datetime(2024, 1, 1)) for i in range(60)]
        return spark.createDataFrame(
            rows, "summons_number long, vehicle_color string, street_code1 int, street_code2 int, street_code3 int, received_at timestamp"
        )

    def answers(shift):
        args = (TICKET_PROBE_SCHEMA, tickets(shift), f"{scratch_dir}/c", f"{scratch_dir}/o")
        return {r["probe_id"]: tuple(r)[1:] for r in jobs.stream_probe_scores(spark, f"{scratch_dir}/in/*", *args).collect()}

    def land(probe_id):
        values = {"probe_id": probe_id, "street_code1": 3, "street_code2": 2, "street_code3": 1}
        _land(spark.createDataFrame([tuple(values.get(f.name) for f in TICKET_PROBE_SCHEMA)], TICKET_PROBE_SCHEMA), f"{scratch_dir}/in/p{probe_id}")

    land(1)
    first = answers(0)
    land(2)
    assert answers(1000) == {1: first[1], 2: first[1]}


def test_current_tickets_do_not_depend_on_arrival_or_restarts(spark, scratch_dir):
    folder = data_dir("odd")
    tickets = spark.read.parquet(f"{folder}/parking_ticket.parquet")
    for seed, per_batch in ((1, 1), (2, 3)):
        base = f"{scratch_dir}/{seed}"
        parts = tickets.withColumn("_part", F.pmod(F.xxhash64("plate_id", "vehicle_color", F.lit(seed)), F.lit(7)))
        run = lambda: jobs.stream_current_tickets(
            spark, f"{base}/in/*", PARKING_TICKET_SCHEMA, f"{base}/c", f"{base}/o", files_per_batch=per_batch
        )
        for i in range(7):
            _land(parts.filter(F.col("_part") == i).drop("_part"), f"{base}/in/f{i}")
            if i in (0, 3):
                run()
        assert_same_rows(run(), folder, jobs.CURRENT_TICKETS_SQL)
        before = run().count()  # nothing new has arrived
        _land(tickets.limit(50), f"{base}/in/again")
        assert run().count() == before
    nothing = jobs.stream_current_tickets(spark, f"{scratch_dir}/1/in/*", PARKING_TICKET_SCHEMA, f"{scratch_dir}/1/c", f"{scratch_dir}/new")
    assert nothing.count() == 0


def test_a_batch_that_runs_again_changes_nothing(spark, scratch_dir):
    schema = T.StructType([f for f in PARKING_TICKET_SCHEMA if f.name in ("summons_number", "vehicle_color", "received_at")])
    newest = lambda rows: newest_rows(rows, ["summons_number"], "received_at")
    sink = current_sink(newest, scratch_dir, schema)
    day = lambda n: dt.datetime(2024, 1, n)
    batches = [[(1, "BK", day(2)), (2, None, day(1))], [(1, "GY", day(3)), (3, "WH", day(1))], [(1, "BK", day(1)), (2, "A", day(1))]]
    for batch_id in (0, 1, 1, 0, 2, 2):
        sink(spark.createDataFrame(batches[batch_id], schema), batch_id)
    rows = read_current(spark, scratch_dir, newest, schema).collect()
    assert {r.summons_number: r.vehicle_color for r in rows} == {1: "GY", 2: "A", 3: "WH"}


def test_batches_are_searched_for_older_versions_only_when_merged(spark, scratch_dir):
    schema = T.StructType([f for f in PARKING_TICKET_SCHEMA if f.name in ("summons_number", "vehicle_color", "received_at")])
    searched = []

    def newest(rows):
        searched.append(rows.count())
        return newest_rows(rows, ["summons_number"], "received_at")

    sink = current_sink(newest, scratch_dir, schema)
    day = lambda n: dt.datetime(2024, 1, n)
    first = [(n, "BK", day(2)) for n in range(4)]
    second = [(1, "GY", day(4)), (1, "WH", day(3)), (None, "RD", None)]
    # A row that has come before, and ones without number or time.
    third = [(None, None, day(1)), (2, "BK", day(2)), (3, "A", None)]
    sink(spark.createDataFrame(first, schema), 0)
    sink(spark.createDataFrame(second, schema), 1)
    assert searched == [4]
    current = {(0, "BK", day(2)), (1, "GY", day(4)), (2, "BK", day(2)), (3, "BK", day(2))}
    waiting = read_current(spark, scratch_dir, newest, schema).collect()
    assert len(waiting) == 5 and set(map(tuple, waiting)) == current | {(None, "RD", None)}
    sink(spark.createDataFrame(third, schema), 2)
    assert searched == [4, 7, 10]
    merged = read_current(spark, scratch_dir, newest, schema).collect()
    assert len(merged) == 5 and set(map(tuple, merged)) == current | {(None, None, day(1))}
    assert searched == [4, 7, 10]
