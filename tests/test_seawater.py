"""Seawater equations against the published check values (UNESCO 1983,
Garcia and Gordon 1992)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hydrocast.functions import seawater

C3515_S_M = 4.2914  # conductivity of standard seawater, S/m


def _one(spark, **cols):
    return spark.createDataFrame([tuple(float(v) for v in cols.values())], list(cols))


def test_salinity_check_values(spark):
    # R = 1 at t68 = 15, p = 0 is S = 35 by definition; R = 1.888091 at 40 C, 10000 dbar is 40.
    rows = [(C3515_S_M, 15.0 / 1.00024, 0.0), (1.888091 * C3515_S_M, 40.0 / 1.00024, 10000.0)]
    df = spark.createDataFrame(rows, "c double, t double, p double")
    out = seawater.with_practical_salinity(df, "c", "t", "p").select("SP").collect()
    assert out[0][0] == pytest.approx(35.0, abs=1e-4)
    assert out[1][0] == pytest.approx(40.0, abs=1e-4)


def test_salinity_offset_and_negative_conductivity(spark):
    df = spark.createDataFrame([(C3515_S_M, 15.0 / 1.00024, 0.0, 0.5), (-0.1, 10.0, 0.0, 0.0)],
                               "c double, t double, p double, off double")
    out = seawater.with_practical_salinity(df, "c", "t", "p", offset=F.col("off")).select("SP").collect()
    assert out[0][0] == pytest.approx(35.5, abs=1e-4)
    assert out[1][0] is None


def test_low_salinity_extension_is_continuous(spark):
    # Around SP = 2 the Hill extension must meet PSS-78 without a jump.
    rows = [(c / 1000.0, 10.0, 0.0) for c in range(300, 340)]
    df = spark.createDataFrame(rows, "c double, t double, p double")
    sp = [r[0] for r in seawater.with_practical_salinity(df, "c", "t", "p").select("SP").collect()]
    steps = [b - a for a, b in zip(sp, sp[1:])]
    assert all(s > 0 for s in steps)
    assert max(steps) < 2.5 * min(steps)


def test_potential_temperature_check_value(spark):
    df = _one(spark, s=40.0, t=40.0, p=10000.0)
    theta = seawater.with_potential_temperature(df, "s", "t", "p").select("theta").first()[0]
    assert theta == pytest.approx(36.89073, abs=1e-5)
    surface = seawater.with_potential_temperature(_one(spark, s=35.0, t=12.3, p=0.0), "s", "t", "p")
    assert surface.select("theta").first()[0] == pytest.approx(12.3, abs=1e-12)


@pytest.mark.parametrize("s,t,p,rho", [(35.0, 5.0, 0.0, 1027.67547), (35.0, 25.0, 10000.0, 1062.53817)])
def test_density_check_values(spark, s, t, p, rho):
    out = seawater.with_density(_one(spark, s=s, t=t, p=p), "s", "t", "p").select("rho").first()[0]
    assert out == pytest.approx(rho, abs=1e-5)


def test_density_negative_salinity_is_null(spark):
    assert seawater.with_density(_one(spark, s=-1.0, t=5.0, p=0.0), "s", "t", "p").first()["rho"] is None


def test_depth_check_value(spark):
    out = _one(spark, p=10000.0, lat=30.0).select(seawater.depth_from_pressure("p", "lat")).first()[0]
    assert out == pytest.approx(9712.653, abs=1e-3)


def test_oxygen_solubility_check_values(spark):
    df = _one(spark, s=35.0, t=10.0)
    umol = df.select(seawater.oxygen_solubility_umol_kg("s", "t")).first()[0]
    ml = df.select(seawater.oxygen_solubility_ml_l("s", "t")).first()[0]
    assert umol == pytest.approx(274.610, abs=1e-3)
    assert ml == pytest.approx(6.315, abs=1e-3)
