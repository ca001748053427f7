"""Casts against their neighbours, water masses and oxygen lag on made-up archives."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrocast.operators import nearby, oxygen_lag, water_masses
from hydrocast.tables import PROFILE_COLUMNS, PROFILE_FIELDS

T0 = dt.datetime(2020, 1, 1)


def bins(spark, rows):
    """Profile rows from dicts; fields left out take a plain value."""
    plain = {"station_id": "S_Cast1", "is_soak": False, "qc_flag": 1, "lat": 0.0, "lon": 0.0, "time_iso": T0, "dbar_bin": 250.0}
    return spark.createDataFrame([tuple((plain | r).get(f) for f in PROFILE_FIELDS) for r in rows], PROFILE_COLUMNS)


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("where", ["mooring", "date line", "pole"])
def test_predecessors_equal_brute_force(spark, where):
    draw = np.random.default_rng(3)
    n = 400
    lat, lon = {"mooring": (draw.choice([10, 10.4, 12], n) + draw.normal(0, 0.01, n), draw.choice([20, 20.3], n) + draw.normal(0, 0.1, n)),
                "date line": (draw.uniform(-1, 1, n), np.where(draw.random(n) < 0.5, 179.9, -179.9) + draw.normal(0, 0.3, n)),
                "pole": (draw.uniform(89, 90, n), draw.uniform(-180, 180, n))}[where]
    days = draw.integers(0, 900, n) // 3 * 3  # with ties
    casts = [(f"c{i % 7}", f"{i:03}.hex", float(d), float(a), float(b)) for i, (d, a, b) in enumerate(zip(days, lat, lon, strict=True))]
    df = spark.createDataFrame([(c, f, d * 86400, a, b) for c, f, d, a, b in casts], "cruise_id string, filename string, t double, lat double, lon double")
    expected = {}
    for c, f, d, a, b in casts:
        near = [(-e, o[0], o[1]) for o in casts if (e := o[2]) < d and km((a, b), o[3:]) <= 50]
        if near:
            expected[c, f] = min(near)[1:]
    found = {(r.cruise_id, r.filename): (r.prev_cruise_id, r.prev_filename) for r in nearby.predecessors(df, ["cruise_id", "filename"], 50).collect()}
    assert len(expected) > 100 and found == expected


def test_drift_is_the_mean_difference_over_shared_bins(spark):
    old = [{"cruise_id": "a", "filename": "1", "dbar_bin": d, "SP": 34.0, "theta": t} for d, t in ((200.0, 5.0), (210.0, 4.0), (220.0, 3.0))]
    new = [{"cruise_id": "b", "filename": "2", "time_iso": T0 + dt.timedelta(400), "lat": 0.1, "dbar_bin": d, "SP": 34.5, "theta": t}
           for d, t in ((200.0, 5.1), (210.0, float("nan")), (220.0, 3.3), (230.0, 9.0))]
    shallow = [{"cruise_id": "c", "filename": "3", "time_iso": T0 + dt.timedelta(9), "dbar_bin": 199.0}]
    found = {r.variable: r for r in nearby.repeat_cast_drift(bins(spark, [*old, *new, *shallow])).collect()}
    assert {v: (r.cruise_id, r.prev_cruise_id, r.n_bins) for v, r in found.items()} == {
        "SP": ("b", "a", 3), "theta": ("b", "a", 2), "o2_final": ("b", "a", 0), "ph_final": ("b", "a", 0)}
    assert (found["SP"].mean_diff, found["theta"].mean_diff, found["o2_final"].mean_diff) == (0.5, pytest.approx(0.2), None)
    assert found["SP"].distance_km == pytest.approx(11.12, abs=0.01)


def test_copies_of_a_cast_are_paired_once(spark):
    copies = [{"cruise_id": c, "filename": "1", "time_iso": T0 + dt.timedelta(seconds=s), "lat": lat, "lon": 180.0 * sign, "theta": t}
              for c, s, lat, sign, t in (("a", 59, 0.0, 1, 5.0), ("b", 0, 0.005, -1, 5.5), ("c", 61, 0.0, 1, 5.0), ("far", 30, 0.02, 1, 5.0))]
    stored = bins(spark, [*copies[:1], {**copies[1], "theta": 99.0}])
    found = nearby.duplicate_casts(stored, bins(spark, copies[1:])).orderBy("cruise_id", "dup_cruise_id").collect()
    assert [(r.cruise_id, r.dup_cruise_id, r.n_bins, r.mean_abs_dtheta) for r in found] == [("a", "b", 1, 0.5), ("a", "c", 1, 0.0)]


def test_properties_on_density_surfaces(spark):
    profile = [(10, 35, 10.0, 200.0), (20, 35, 5.0, None), (30, 35, 9.0, 180.0), (40, 35, 4.0, 170.0), (50, -1, 4.0, 1.0)]
    df = bins(spark, [{"cruise_id": "a", "filename": "1", "dbar_bin": float(d), "depth_m": d * 1.0, "SP": float(s), "theta": t, "o2_final": o} for d, s, t, o in profile])
    found = water_masses.isopycnal_properties(df).collect()
    # sigma at salinity 35: 26.95 at 10 degrees, 27.12 at 9, 27.68 at 5 and 27.79 at 4
    assert sorted((r.level, r.n_crossings, r.o2_final) for r in found) == [(27.0, 1, None), (27.5, 2, None)]
    half = next(r for r in found if r.level == 27.5)
    share = (27.5 - 26.952) / (27.67547 - 26.952)
    assert (half.dbar, half.theta, half.SP) == (pytest.approx(10 + 10 * share, abs=0.01), pytest.approx(10 - 5 * share, abs=0.01), 35)


def test_climate_counts_each_cast_once(spark):
    casts = [("a", "1", 181.0, (2.0, 4.0)), ("a", "2", -179.5, (5.0,)), ("b", "3", 180.0, (7.0,)), ("b", "4", 179.0, (1.0, float("nan")))]
    df = bins(spark, [{"cruise_id": c, "filename": f, "lat": -0.5, "lon": lon, "dbar_bin": 11.0 + i, "theta": t} for c, f, lon, ts in casts for i, t in enumerate(ts)])
    for rows in (df, df.unionByName(df)):
        found = {r.lon_from: r for r in water_masses.regional_climatology(rows).collect()}
        assert {k: (r.lat_from, r.month, r.dbar_from, r.variable, r.n_casts, r.n_cruises, r["mean"], r.sd) for k, r in found.items()} == {
            -180.0: (-5.0, 1, 10.0, "theta", 3, 2, 5.0, 2.0), 175.0: (-5.0, 1, 10.0, "theta", 1, 1, 1.0, None)}


def test_oxygen_lag_is_found(spark):
    p = np.concatenate([np.arange(0, 60, 0.5), np.arange(60, 0, -0.5)])
    rows = [("c", f, i, float(p[i]), float(p[max(i - lag, 0)]) / 50) for f, lag in (("1", 7), ("2", 7)) for i in range(len(p))]
    df = spark.createDataFrame([*rows, ("few", "1", 0, 20.0, 1.0)], "cruise_id string, file_key string, scan_idx long, pres_raw double, o2_v double")
    found = oxygen_lag.oxygen_lag_fit(df, max_shift=12).orderBy("shift").collect()
    assert [r.shift for r in found] == list(range(13)) and [r.shift for r in found if r.best] == [7]
    n = len(p) - 12
    legs = [{}, {}]  # brute force for a shift of 3
    for i in range(n):
        if p[i] >= 10:
            legs[i > 120].setdefault(round(p[i]), []).append(p[max(i + 3 - 7, 0)] / 50)
    apart = [np.mean(legs[0][b]) - np.mean(legs[1][b]) for b in legs[0] if b in legs[1]]
    assert found[3].n_bins == 2 * len(apart) and found[3].mismatch_v == pytest.approx(np.sqrt(np.mean(np.square(apart))))
    assert oxygen_lag.oxygen_lag_fit(df.where(F.lit(False))).count() == 0
