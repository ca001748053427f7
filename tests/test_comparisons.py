"""Upload checks, clock offsets and build differences on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hydrocast import jobs
from hydrocast.operators import comparisons
from hydrocast.sources import hex as hx
from hydrocast.tables import PROFILE_COLUMNS, SCHEMAS

SCAN = "0" * 34  # made up for the test


def lines(spark, *rows):
    """rows: (file, line_no, text, minute of arrival)."""
    df = spark.createDataFrame([(i, f"cruises/c/hex/{f}.hex", no, text, f"2025-01-01 00:{m:02d}:00") for i, (f, no, text, m) in enumerate(rows)],
                               "line_id long, path string, line_no long, text string, t string")
    return df.select("line_id", "path", "line_no", "text", F.col("t").cast("timestamp_ntz").alias("received_ts"))


def test_uploads_are_complete_only_with_every_announced_scan(spark):
    head = "* cast 1 01 May 2025 06:00:00 samples 11 to  12, avg = 1"
    df = lines(
        spark,
        ("whole", 1, head, 0), ("whole", 2, "*END*", 0), ("whole", 3, SCAN, 0), ("whole", 4, SCAN, 0), ("whole", 4, SCAN + "\r", 9),
        ("cut", 1, head, 0), ("cut", 2, "*END*", 0), ("cut", 3, SCAN, 0),
        ("gap", 2, "*END*", 0), ("gap", 5, SCAN, 0), ("gap", 5, "junk", 1),
        ("silent", 1, "*END*", 0))
    got = {r.file_key: r for r in hx.upload_completeness(df).collect()}
    assert [got["whole"][c] for c in ("n_received", "n_missing", "n_conflicts", "n_scans", "expected_scans", "complete")] == [5, 0, 0, 2, 2, True]
    assert got["whole"].last_received_ts.minute == 9
    assert (got["cut"].n_scans, got["cut"].complete) == (1, False)
    assert (got["gap"].n_missing, got["gap"].n_conflicts, got["gap"].complete) == (3, 1, False)
    assert (got["silent"].n_scans, got["silent"].expected_scans, got["silent"].complete) == (0, None, None)


def test_clock_offset_leaves_out_casts_logged_twice(spark):
    day = "2025-03-09 0"
    headers = spark.createDataFrame([("c", k, f"{day}2:30:00") for k in "abdx"] + [("c", "n", None)], "cruise_id string, file_key string, s string")
    log = spark.createDataFrame([("c", "a", f"{day}9:30:00"), ("c", "b", f"{day}9:29:00"), ("c", "d", f"{day}3:30:00"),
                                 ("c", "x", f"{day}1:00:00"), ("c", "x", None), ("c", "n", f"{day}1:00:00")], "cruise_id string, file_key string, u string")
    row = comparisons.clock_offset(headers.withColumn("start_time", F.col("s").cast("timestamp_ntz")),
                                   log.withColumn("start_utc", F.col("u").cast("timestamp_ntz"))).first()
    assert tuple(row) == ("c", 3, -25140.0, 21540.0)


def bins(spark, *rows):
    """rows: (cruise, dbar_bin, SP, theta, qc_flag)."""
    df = spark.createDataFrame(list(rows), "cruise_id string, dbar_bin double, SP double, theta double, qc_flag long")
    fixed = {"station_id": F.lit("s"), "filename": F.lit("f"), "is_soak": F.lit(False)}
    fields = spark.createDataFrame([], PROFILE_COLUMNS).schema.fields
    return df.select(*[F.col(f.name) if f.name in df.columns else fixed.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])


def test_build_difference_merges_repeats_and_negates_when_swapped(spark):
    nan = float("nan")
    stored = bins(spark, ("c", 0.0, 34.0, 10.0, 1), ("c", 0.0, 34.0, 10.0, 1), ("c", 0.0, 36.0, None, 3), ("c", 1.0, 34.0, 9.0, 1), ("other", 0.0, 1.0, 1.0, 1))
    new = bins(spark, ("c", -0.0, 36.0, nan, 1), ("c", 2.0, 33.0, None, 1))
    got = {r.dbar_bin: r for r in comparisons.cast_profile_diff(stored, new).collect()}
    assert {k: r.presence for k, r in got.items()} == {0.0: "both", 1.0: "removed", 2.0: "added"}
    assert (got[0.0].d_SP, got[0.0].d_theta, got[0.0].n_gained, got[0.0].n_lost, got[0.0].qc_stored, got[0.0].qc_new) == (1.0, None, 0, 1, 3, 1)
    assert (got[1.0].n_lost, got[1.0].qc_new, got[2.0].n_gained, got[2.0].d_SP) == (2, None, 1, None)
    back = {r.dbar_bin: r for r in comparisons.cast_profile_diff(new, stored).where("cruise_id = 'c'").collect()}
    assert back[0.0].d_SP == -1.0 and back[1.0].presence == "added"


@pytest.mark.parametrize("since", [None, "2000-01-01 00:00:00", "2100-01-01 00:00:00"])
def test_refreshed_bins_equal_a_build_of_all_lines(spark, data_dir, since):
    base = f"{data_dir}/sf0.001"
    got, want = jobs.late_upload_refresh(spark, base, since), jobs.bin_average(spark, base)
    assert got.drop("rebuilt").dtypes == want.dtypes
    assert got.drop("rebuilt").exceptAll(want).isEmpty() and want.exceptAll(got.drop("rebuilt")).isEmpty()
    flags = {r.rebuilt for r in got.select("rebuilt").distinct().collect()}
    assert flags == {"2000-01-01 00:00:00": {True}, "2100-01-01 00:00:00": {False}}.get(since, flags)


def test_profile_rebuilds_have_the_stored_columns():
    assert SCHEMAS["profile_rebuilds"] == SCHEMAS["profile_bins"]
