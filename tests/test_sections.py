"""Section gridding and contouring on made-up station profiles."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrocast.operators import sections
from hydrocast.tables import PROFILE_COLUMNS


def plane(x, y):
    return 20.0 + 0.01 * x + 0.02 * y


def points(spark, stations):
    """stations: list of (distance_km, [depths]); value is the plane."""
    rows = [("c1", "sigma", f"s{i}", float(x), float(y), plane(x, y))
            for i, (x, depths) in enumerate(stations) for y in depths]
    return spark.createDataFrame(rows, "cruise_id string, variable string, station_id string, dist_km double, "
                                       "depth_m double, value double")


def test_grid_reproduces_a_plane_without_extrapolation(spark):
    stations = [(0.0, range(0, 101, 5)), (40.0, range(0, 61, 3)), (100.0, range(10, 121, 7))]
    grid = sections.section_grid(points(spark, stations), nx=31, ny=25).collect()
    assert grid
    for r in grid:
        assert r.value == pytest.approx(plane(r.x, r.y), abs=1e-9)
    # nothing deeper than the deepest observation on either side of a node's interval
    for r in grid:
        if r.x <= 40.0:
            assert r.y <= 100.0 + 1e-9
    keys = [(r.ix, r.iy) for r in grid]
    assert len(keys) == len(set(keys))
    assert min(r.x for r in grid) == pytest.approx(0.0) and max(r.x for r in grid) == pytest.approx(100.0)


def test_single_position_gives_no_grid(spark):
    assert sections.section_grid(points(spark, [(5.0, range(0, 50, 5))])).count() == 0


def test_one_section_is_gridded_by_several_tasks_without_sorting_its_points(spark):
    grid = sections.section_grid(points(spark, [(float(x), range(0, 101, 5)) for x in range(0, 60, 3)]), nx=31, ny=25)
    assert grid.select(F.spark_partition_id()).distinct().count() > 1
    assert "SortAggregate" not in grid._jdf.queryExecution().executedPlan().toString()


def test_contours_lie_on_their_levels(spark):
    stations = [(0.0, range(0, 101, 5)), (50.0, range(0, 101, 5)), (100.0, range(0, 101, 5))]
    grid = sections.section_grid(points(spark, stations), nx=21, ny=21)
    levels = sorted(r.level for r in sections.isopycnal_levels(grid).collect())
    lo = min(r.value for r in grid.collect())
    hi = max(r.value for r in grid.collect())
    assert levels[0] >= lo and levels[-1] <= hi and all(b - a == 0.5 for a, b in zip(levels, levels[1:]))
    segs = sections.isopycnal_segments(grid).collect()
    assert segs
    for s in segs:
        assert plane(s.x1, s.y1) == pytest.approx(s.level, abs=1e-9)
        assert plane(s.x2, s.y2) == pytest.approx(s.level, abs=1e-9)


def test_track_distance_example(spark):
    rows = [("c1", "A", "a.hex", 1.0, 0.0, 0.0, "2025-01-01 00:00:00"),
            ("c1", "B", "b.hex", 1.0, 0.0, 1.0, "2025-01-01 05:00:00"),
            ("c1", "B", "b.hex", 2.0, 9.0, 9.0, "2025-01-01 05:00:01")]
    df = spark.createDataFrame(rows, "cruise_id string, station_id string, filename string, dbar_bin double, "
                                     "lat double, lon double, t string")
    df = df.withColumn("time_iso", F.col("t").cast("timestamp_ntz")).drop("t")
    full = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in spark.createDataFrame([], PROFILE_COLUMNS).schema.fields])
    out = {r.station_id: r.dist_km for r in sections.track_distance(full.withColumn("is_soak", F.lit(False))).collect()}
    assert out["A"] == 0.0 and out["B"] == pytest.approx(111.195, abs=1e-3)


def test_many_stations_per_cell_give_the_same_grid(spark):
    # 60 stations on a 5-column grid: most stations share a cell with others
    stations = [(float(x), range(0, 51, 10)) for x in range(0, 60)]
    grid = sections.section_grid(points(spark, stations), nx=5, ny=6).collect()
    assert len(grid) == 30
    for r in grid:
        assert r.value == pytest.approx(plane(r.x, r.y), abs=1e-9)


def test_grid_equals_interpolation_node_by_node(spark):
    # ragged columns with values that are not linear, some ending right on a node
    columns = {0.0: {0.0: 1.0, 4.0: 7.0, 10.0: 2.0}, 3.0: {1.0: 5.0, 1.5: 9.0, 1.7: 4.0, 5.0: 0.0}, 4.5: {2.5: 3.0}, 10.0: {0.0: 8.0, 7.5: 6.0}}
    rows = [("c1", "theta", x, y, v) for x, col in columns.items() for y, v in col.items()]
    df = spark.createDataFrame(rows, "cruise_id string, variable string, dist_km double, depth_m double, value double")
    got = {(r.ix, r.iy): r.value for r in sections.section_grid(df, nx=21, ny=5).collect()}
    want = {}
    for iy in range(5):
        y = iy * 2.5
        level = {x: np.interp(y, list(col), list(col.values())) for x, col in columns.items() if min(col) <= y <= max(col)}
        for ix in range(21):
            x = ix * 0.5
            if level and min(level) <= x <= max(level):
                want[ix, iy] = np.interp(x, list(level), list(level.values()))
    assert got == pytest.approx(want)
