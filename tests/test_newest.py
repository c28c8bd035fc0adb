"""The latest row of every key, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math

from zonal.operators.newest import newest_rows

SCHEMA = "game long, dist double, shot int, name string, at timestamp"
KEYS = ["game", "shot"]


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


def newest(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = newest_rows(table, KEYS, "at")
    assert found.schema == table.schema
    return sorted(map(str, found.collect()))


def test_the_latest_row_stays_whole(spark):
    rows = [
        # Latest first; no time is the oldest.
        (1, 9.0, 1, "late", day(3)), (1, 1.0, 1, "early", day(2)), (1, 0.0, 1, "a", None),
        # Ties: smaller first, then NaN, then null; the next column decides between equal ones.
        (1, 2.0, 2, None, day(1)), (1, math.nan, 2, "a", day(1)), (1, None, 2, "a", day(1)),
        (1, math.nan, 3, "B", None), (1, math.nan, 3, "a", None), (1, None, 3, "A", None),
        (1, None, 4, "", day(1)), (1, None, 4, None, day(1)),
        # Missing keys are keys of their own.
        (None, 5.0, 1, "x", day(1)), (None, 4.0, 1, "x", day(1)), (None, 7.0, None, "x", day(1)), (1, -math.inf, None, "x", None),
    ]
    kept = [rows[i] for i in (0, 3, 6, 9, 12, 13, 14)]
    want = sorted(map(str, spark.createDataFrame(kept, SCHEMA).collect()))
    assert newest(spark, rows) == want
    assert newest(spark, rows * 2) == want
    assert newest(spark, kept) == want
    assert newest(spark, []) == []


def test_tasks_send_plain_rows_at_most_one_per_key(spark):
    found = newest_rows(spark.createDataFrame([(1, 1.0, 1, "a", day(1))] * 40, SCHEMA).repartition(4), KEYS, "at")
    plan = found._jdf.queryExecution().executedPlan().toString()
    above, sent, below = plan.partition("Exchange hashpartitioning")
    assert sent and "WindowGroupLimit" in above and "WindowGroupLimit" in below
    assert "struct" not in plan
