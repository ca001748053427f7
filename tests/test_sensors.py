"""Calibration equations against values worked out by hand with 40 digits.

The coefficients are made up for the tests.  None is neutral, so a wrong or
swapped one changes the result.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hydrocast.functions import sensors


def value(spark, column):
    return spark.range(1).select(column.alias("v")).first().v


def coefficients(**values):
    return F.struct(*[F.lit(float(v)).alias(k) for k, v in values.items()])


def test_temperature(spark):
    k = coefficients(a0=1.25e-3, a1=2.6e-4, a2=-3e-6, a3=1.5e-7)
    # -0.001518 V, 4715.1504 ohm
    assert value(spark, sensors.temperature_its90(F.lit(500000), k)) == pytest.approx(27.56967274388248, abs=1e-9)


def test_pressure(spark):
    k = coefficients(pa0=0.05, pa1=1.5e-3, pa2=-6e-12, ptempa0=-60, ptempa1=50, ptempa2=-0.3, ptca0=520000, ptca1=8,
                     ptca2=-0.2, ptcb0=25, ptcb1=-1e-3, ptcb2=2e-5)
    # 19.232 degrees at the gauge, 280052.69 counts after both temperature corrections
    assert value(spark, sensors.pressure_dbar(F.lit(800000), F.lit(1.6), k)) == pytest.approx(279.2091382320003, abs=1e-9)


def test_conductivity(spark):
    k = coefficients(g=-1.01, h=0.142, i=-3.2e-4, j=4.1e-5, cpcor=-9e-8, ctcor=3.1e-6, wbotc=2e-7)
    found = value(spark, sensors.conductivity_s_m(F.lit(6000.0), F.lit(15.0), F.lit(500.0), k))
    assert found == pytest.approx(4.086025214738423, abs=1e-12)


def test_ph(spark):
    k = coefficients(slope=4.6, offset=2.53)
    assert value(spark, sensors.ph_units(F.lit(2.9), F.lit(10.0), k)) == pytest.approx(8.43169542203344, abs=1e-12)


def test_chlorophyll(spark):
    assert value(spark, sensors.chlorophyll_ug_l(F.lit(0.35), coefficients(scale_factor=6.5, vblank=0.062))) == pytest.approx(1.872)


def test_oxygen(spark):
    k = coefficients(soc=0.51, a=-3.1e-3, b=1.6e-4, c=-2.4e-6, e=0.036, tau20=1.4, d1=1.9e-4, d2=-4.6e-2)
    found = value(spark, sensors.oxygen_ml_l(F.lit(2.1), F.lit(0.03), F.lit(12.0), F.lit(800.0), F.lit(6.2), k))
    assert found == pytest.approx(7.454007408372431, abs=1e-12)


def test_a_missing_reading_or_coefficient_gives_null(spark):
    k = coefficients(slope=4.6, offset=2.53)
    assert value(spark, sensors.ph_units(F.lit(None).cast("double"), F.lit(10.0), k)) is None
    assert value(spark, sensors.ph_units(F.lit(2.9), F.lit(10.0), F.lit(None).cast("struct<slope:double,offset:double>"))) is None
