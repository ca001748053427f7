"""Plan checks: no row-at-a-time Python, every window partitioned, cruise
filters reach the Parquet scan."""

from __future__ import annotations

import re

import pytest

from hydrocast import jobs
from hydrocast.operators import profiles
from hydrocast.tables import read_table

JOBS = ["scan_ingest", "bin_average", "loop_edit", "wild_edit", "profile_select", "mixed_layer_depth",
        "cruise_summary", "track_distance", "section_grid", "robust_range", "cast_quarantine"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _groups(text: str) -> list[str]:
    """Top-level [...] groups of a plan line, in order."""
    out, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                out.append(text[start + 1:i])
    return out


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators print [functions], [partition keys], [ordering]; an
    empty list is left out, so a window without partition keys shows a
    single group or an ordering right after the functions."""
    bad = []
    for line in plan.split("\n"):
        m = re.search(r"\bWindow (\[.*)$", line)
        if not m:
            continue
        groups = _groups(m.group(1))
        if len(groups) < 2 or (len(groups) == 2 and re.search(r" (ASC|DESC)( NULLS (FIRST|LAST))?$", groups[1])):
            bad.append(line.strip())
    return bad


def test_window_check_catches_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(5).withColumn("g", F.col("id") % 2)
    assert unpartitioned_windows(_plan(df.withColumn("r", F.row_number().over(Window.orderBy("id")))))
    assert not unpartitioned_windows(_plan(df.withColumn("r", F.row_number().over(
        Window.partitionBy("g").orderBy("id")))))
    assert not unpartitioned_windows(_plan(df.withColumn("r", F.count("id").over(Window.partitionBy("g")))))


@pytest.mark.parametrize("name", JOBS)
def test_no_row_python_and_no_unpartitioned_window(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan
    assert not unpartitioned_windows(plan)


def test_cruise_filter_is_pushed_to_the_scan(spark, data_dir):
    bins = read_table(spark, f"{data_dir}/sf0.001", "profile_bins")
    plan = _plan(profiles.profile_table_scan(bins, ["c-none"]))
    assert "PushedFilters: [IsNotNull(cruise_id), EqualTo(cruise_id,c-none)]" in plan


def test_read_side_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.mixed_layer_depth(spark, f"{data_dir}/sf0.001"))
    for line in plan.split("\n"):
        if "FileScan" in line:
            schema = line[line.index("ReadSchema"):]
            assert "o2_final" not in schema and "chl_final" not in schema
