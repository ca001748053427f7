"""Per-cast window operators on small made-up casts, checked against the
worked examples of their definitions and against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrocast.operators import series


def cast(spark, values, column="p", cruise="c1", key="k1", **consts):
    rows = [(cruise, key, i, None if v is None else float(v), *[float(c) for c in consts.values()])
            for i, v in enumerate(values)]
    schema = ", ".join(["cruise_id string", "file_key string", "scan_idx long", f"{column} double",
                        *[f"{k} double" for k in consts]])
    return spark.createDataFrame(rows, schema)


def ordered(df, column, order="scan_idx"):
    return [r[0] for r in df.orderBy(order).select(column).collect()]


def test_soak_flag_example(spark):
    df = cast(spark, [9, 10, 11, 12, 13], pres_raw=0, dt=1, min_depth_floor=10, loop_min_velocity=0.25,
              soak_window_size=2).drop("pres_raw").withColumnRenamed("p", "pres_raw")
    assert ordered(series.soak_flag(df), "is_soak") == [True, True, False, False, False]


def test_soak_flag_without_descent_is_all_soak(spark):
    df = cast(spark, [1, 1, 1, 1], dt=1, min_depth_floor=10, loop_min_velocity=0.25,
              soak_window_size=2).withColumnRenamed("p", "pres_raw")
    assert ordered(series.soak_flag(df), "is_soak") == [True] * 4


def test_velocity_qc_example(spark):
    df = cast(spark, [0, 0.25, 0.75, None, 5], dt=0.25, qc_velocity=2).withColumnRenamed("p", "pres_raw")
    assert ordered(series.velocity_qc(df), "qc_flag") == [1, 1, 3, 1, 1]


def test_downcast_keeps_first_maximum(spark):
    df = cast(spark, [1, 3, 5, 5, 2, None]).withColumnRenamed("p", "pres_raw")
    assert ordered(series.downcast(df), "scan_idx") == [0, 1, 2]


def test_channel_align_example(spark):
    df = cast(spark, [1, 2, 3, 4, 5], column="x", shift=2)
    assert ordered(series.channel_align(df, "x", "shift", 2, out="y"), "y") == [3, 4, 5, 5, 5]
    df0 = cast(spark, [1, 2, 3], column="x", shift=-3)
    assert ordered(series.channel_align(df0, "x", "shift", 0, out="y"), "y") == [1, 2, 3]


@pytest.mark.parametrize("shift", [0, 7, 8, 29, 63, 99, 100, 512, 1e12])
def test_channel_align_with_many_shifts(spark, shift):
    values = [None if i % 11 == 3 else i * i for i in range(100)]
    got = ordered(series.channel_align(cast(spark, values, column="x", shift=shift), "x", "shift", 10**12, out="y"), "y")
    k = min(int(shift), 100)
    assert got == values[k:] + [values[-1]] * k


def test_edit_audit_counts_what_the_steps_remove(spark):
    rng = np.random.default_rng(4)
    depth = np.concatenate([np.cumsum(rng.normal(0.2, 0.3, 150)), np.cumsum(rng.normal(-0.25, 0.3, 90)) + 30])
    x = rng.normal(size=240)
    x[[20, 77, 200]] = 60.0
    x[[5, 6]] = np.nan
    rows = [("c", "k", i, float(d), None if np.isnan(v) else float(v)) for i, (d, v) in enumerate(zip(depth, x, strict=True))]
    constants = {"dt": 0.25, "loop_min_velocity": 0.25, "min_depth_floor": 1e6, "soak_window_size": 5.0, "wild_std_pass1": 2.0,
                 "wild_std_pass2": 5.0, "wild_scans_per_block": 100.0, "wild_distance_to_mean": 0.0}
    df = spark.createDataFrame(rows, "cruise_id string, file_key string, scan_idx long, pres_raw double, x double")
    df = df.withColumns({k: F.lit(v) for k, v in constants.items()})
    found = series.edit_audit(df, {"spikes_x": "x"}, depth="pres_raw").first()
    dropped = 240 - len(brute_loop_edit(depth, 0.25, 0.25))
    spikes = int(np.isnan(brute_wild(x, 100, 2, 5, 0)).sum()) - 2
    assert spikes == 3
    assert tuple(found) == ("c", "k", 240, dropped, pytest.approx(dropped / 2.4), spikes, True)


def test_edge_fill_and_gap_interpolate(spark):
    df = cast(spark, [None, 2, None, None, 8, None], column="x")
    assert ordered(series.edge_fill(df, "x", out="y"), "y") == [2, 2, 2, 2, 8, 8]
    assert ordered(series.gap_interpolate(df, "x", out="y"), "y") == [2, 2, 4, 6, 8, 8]
    empty = cast(spark, [None, None], column="x")
    assert ordered(series.gap_interpolate(empty, "x", out="y"), "y") == [None, None]


def test_loop_edit_example(spark):
    df = cast(spark, [1, 2, 3, 2, 2.5, 4], column="depth", dt=1, loop_min_velocity=0.25)
    out = series.loop_edit(df, depth="depth").orderBy("scan_idx").select("scan_idx", "seq").collect()
    assert [tuple(r) for r in out] == [(1, 0), (2, 1), (5, 2)]


def test_loop_edit_up_leg_mirrors_down_leg(spark):
    df = cast(spark, [0, 1, 2, 3, 2, 2.5, 1, 0], column="depth", dt=1, loop_min_velocity=0.25)
    kept = ordered(series.loop_edit(df, depth="depth"), "scan_idx")
    assert kept == [1, 2, 3, 4, 6, 7]


def brute_wild(x, n_blk, s1, s2, m):
    x = np.asarray(x, dtype=float)
    n = x.size
    out = x.copy()
    starts = list(range(0, n, n_blk)) if n >= n_blk else [0]
    for b0 in starts:
        own = np.arange(b0, min(b0 + n_blk, n)) if n >= n_blk else np.arange(n)
        stats = own if own.size == n_blk or n < n_blk else np.arange(n - n_blk, n)
        v = x[stats]
        v = v[~np.isnan(v)]
        if v.size == 0:
            continue
        mu, sd = v.mean(), v.std()
        rest = v[np.abs(v - mu) <= s1 * sd]
        mu2, sd2 = rest.mean(), rest.std()
        for i in own:
            d = abs(x[i] - mu2)
            if not np.isnan(x[i]) and d > s2 * sd2 and d > m:
                out[i] = np.nan
    return out


def test_wild_edit_example(spark):
    values = [10.0 if i % 2 == 0 else 10.1 for i in range(99)] + [50.0]
    df = cast(spark, values, column="x", wild_std_pass1=2, wild_std_pass2=20, wild_scans_per_block=100,
              wild_distance_to_mean=0)
    got = ordered(series.wild_edit(df, ["x"]), "x")
    assert got.count(None) == 1 and 50.0 not in got


@pytest.mark.parametrize("n,block", [(250, 100), (40, 100), (300, 100), (101, 10)])
def test_wild_edit_matches_brute_force(spark, n, block):
    rng = np.random.default_rng(n)
    x = rng.normal(size=n)
    x[rng.integers(0, n, 5)] = 40.0
    x[rng.integers(0, n, 3)] = np.nan
    vals = [None if np.isnan(v) else float(v) for v in x]
    df = cast(spark, vals, column="x", wild_std_pass1=2, wild_std_pass2=3, wild_scans_per_block=block,
              wild_distance_to_mean=0)
    got = np.array([np.nan if v is None else v for v in ordered(series.wild_edit(df, ["x"]), "x")])
    want = brute_wild(x, block, 2, 3, 0)
    assert np.array_equal(np.isnan(got), np.isnan(want))
    assert np.allclose(got[~np.isnan(got)], want[~np.isnan(want)])


def test_casts_do_not_affect_each_other(spark):
    a = cast(spark, [1, 2, 3, 4, 5], column="x", key="a", shift=1)
    b = cast(spark, [10, 20], column="x", key="b", shift=1)
    both = series.channel_align(a.unionByName(b), "x", "shift", 1, out="y")
    alone = series.channel_align(a, "x", "shift", 1, out="y")
    assert ordered(both.where(F.col("file_key") == "a"), "y") == ordered(alone, "y")


def brute_loop_edit(d, dt, vmin):
    split = int(np.argmax(d))
    kept, deepest, shallowest = [], None, None
    for i in range(1, len(d)):
        rate = (d[i] - d[i - 1]) / dt
        if i <= split:
            if rate >= vmin:
                if deepest is None or d[i] > deepest:
                    kept.append(i)
                deepest = d[i] if deepest is None else max(deepest, d[i])
        elif rate <= -vmin:
            if shallowest is None or d[i] < shallowest:
                kept.append(i)
            shallowest = d[i] if shallowest is None else min(shallowest, d[i])
    return kept


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_loop_edit_matches_brute_force_and_deepens(spark, seed):
    rng = np.random.default_rng(seed)
    down = np.cumsum(rng.normal(0.2, 0.3, 300))
    up = down[-1] + np.cumsum(rng.normal(-0.25, 0.3, 200))
    depth = np.concatenate([down, up])
    df = cast(spark, [float(v) for v in depth], column="depth", dt=0.25, loop_min_velocity=0.25)
    kept = ordered(series.loop_edit(df, depth="depth"), "scan_idx")
    assert kept == brute_loop_edit(depth, 0.25, 0.25)
    split = int(np.argmax(depth))
    down_kept = [depth[i] for i in kept if i <= split]
    assert all(b > a for a, b in zip(down_kept, down_kept[1:]))


def brute_soak(p, dt, floor, vmin, n_run):
    passes = [False] + [p[i] > floor and (p[i] - p[i - 1]) / dt > vmin for i in range(1, len(p))]
    run = 0
    for i, ok in enumerate(passes):
        run = run + 1 if ok else 0
        if run >= n_run:
            start = i - n_run + 1
            return [j < start for j in range(len(p))]
    return [True] * len(p)


@pytest.mark.parametrize("seed,window", [(1, 20), (2, 5), (3, 60)])
def test_soak_flag_matches_brute_force(spark, seed, window):
    rng = np.random.default_rng(seed)
    soak = 8 + rng.normal(0, 1.5, 150)
    descent = 8 + np.cumsum(rng.normal(0.15, 0.2, 250))
    p = np.concatenate([soak, descent])
    df = cast(spark, [float(v) for v in p], dt=0.25, min_depth_floor=10, loop_min_velocity=0.25,
              soak_window_size=window + 0.7).withColumnRenamed("p", "pres_raw")
    assert ordered(series.soak_flag(df), "is_soak") == brute_soak(p, 0.25, 10, 0.25, window)


def test_wild_edit_blanks_only_the_spike_of_a_constant_block(spark):
    for level in (10.1, 8.05, 0.3, 0.123):
        rows = [("c", "f", i, 500.0 if i == 40 else level, 2.0, 10.0, 100, 0.0) for i in range(100)]
        df = spark.createDataFrame(rows, "cruise_id string, file_key string, scan_idx bigint, x double, wild_std_pass1 double, "
                                         "wild_std_pass2 double, wild_scans_per_block int, wild_distance_to_mean double")
        blank = series.wild_edit(df, ["x"]).where("x is null").select("scan_idx").collect()
        assert [r[0] for r in blank] == [40]
