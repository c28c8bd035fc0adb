"""CSV ingest types good rows and quarantines rows whose typed fields do not parse."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from zonal.plans.shots import read_shot_log
from zonal.sources.csv_ingest import ingest_csv, read_feed

SCHEMA = T.StructType(
    [
        T.StructField("summons_number", T.LongType()),
        T.StructField("street_code1", T.IntegerType()),
        T.StructField("vehicle_color", T.StringType()),
        T.StructField("shot_dist", T.DoubleType()),
        T.StructField("issue_date", T.DateType()),
    ]
)

# Made-up rows for the test; the header uses the feed's spaced, capitalised spelling.
LINES = [
    "Summons Number,Street Code1,Vehicle Color,Shot Dist,Issue Date,Extra",
    '1,34510,BK,1.5,2024-01-02,x',
    '2,abc,BLK,2.0,2024-01-03,x',
    '3,,"",NaN,2024-01-04,x',
    '4,10030, BK ,Infinity,not-a-date,x',
    '5,7,Black,-0.5,2024-01-06,x',
]


def _write(folder: str, lines) -> str:
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return folder


def test_ingest_types_rows_and_quarantines_bad_ones(spark, scratch_dir):
    src = _write(f"{scratch_dir}/csv", LINES)
    table, quarantine = ingest_csv(spark, src, SCHEMA, f"{scratch_dir}/table", f"{scratch_dir}/bad", required=["street_code1"])
    rows = {r["summons_number"]: r for r in table.collect()}
    assert sorted(rows) == [1, 3, 5]
    assert rows[1]["street_code1"] == 34510 and rows[1]["vehicle_color"] == "BK"
    assert rows[3]["street_code1"] is None
    assert rows[3]["vehicle_color"] == ""  # an empty quoted field stays an empty string
    assert rows[3]["shot_dist"] != rows[3]["shot_dist"]  # NaN
    assert str(rows[5]["issue_date"]) == "2024-01-06"
    bad = sorted(r["raw_line"] for r in quarantine.collect())
    assert len(bad) == 2
    assert bad[0].startswith("2,abc") and bad[1].startswith("4,10030")
    assert all(r["file_name"].endswith("part-0.csv") for r in quarantine.collect())


def test_missing_required_column_is_an_error(spark, scratch_dir):
    src = _write(f"{scratch_dir}/csv", ["Summons Number,Vehicle Color", "1,BK"])
    with pytest.raises(ValueError, match="street_code1"):
        read_feed(spark, src, SCHEMA, required=["street_code1"])


def test_surrounding_spaces_are_kept(spark, scratch_dir):
    src = _write(f"{scratch_dir}/csv", LINES[:1] + ['9,1, BK ,1.0,2024-01-02,x'])
    row = read_feed(spark, src, SCHEMA).first()
    assert row["vehicle_color"] == " BK "


def test_a_bad_field_leaves_the_rest_of_its_row(spark, scratch_dir):
    src = _write(f"{scratch_dir}/csv", LINES)
    rows = {r["summons_number"]: r["shot_dist"] for r in read_feed(spark, src, SCHEMA).collect()}
    assert rows[2] == 2.0 and rows[4] == float("inf")
    only = read_feed(spark, src, SCHEMA).select("summons_number", "shot_dist")
    assert {r[0] for r in only.collect()} == set(rows)


def test_each_file_is_read_by_its_own_header(spark, scratch_dir):
    src = _write(f"{scratch_dir}/csv", ["Shot Dist,Street Code1", "1.5,7"])
    with open(os.path.join(src, "part-1.csv"), "w") as fh:
        fh.write("Street Code1,Shot Dist\n8,2.5\n")
    rows = read_feed(spark, src, SCHEMA).select("street_code1", "shot_dist").collect()
    assert sorted(map(tuple, rows)) == [(7, 1.5), (8, 2.5)]


def test_the_content_tells_the_format(spark, scratch_dir):
    spark.createDataFrame([(1, 2.5)], "summons_number long, shot_dist double").write.parquet(f"{scratch_dir}/table")
    assert read_feed(spark, f"{scratch_dir}/table", SCHEMA).first()["shot_dist"] == 2.5


def test_a_text_feature_is_named_in_the_error(spark, scratch_dir):
    src = _write(f"{scratch_dir}/csv", ["SHOT_DIST,CLOSE_DEF_DIST,SHOT_CLOCK", "1.0,1.0,2.0", "near,2.0,3.0", ",NaN,Infinity"])
    with pytest.raises(ValueError, match="shot_dist"):
        read_shot_log(spark, src)
