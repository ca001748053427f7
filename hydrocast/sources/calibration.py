"""Calibration files (``calibration.xmlcon``) to one coefficient row per cruise.

XPath runs JVM-side on each file's text (``xpath_string``/``xpath_boolean``).
The table is one small row per cruise, so downstream joins broadcast it
behind a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENSOR_ROOT = "/SBE_InstrumentConfiguration/Instrument/SensorArray/Sensor"

# Sensor kinds: struct name -> (element name, coefficient block or None,
# [(field name, element name)]).  Field names are the element names in lower
# case, except oxygen 'offset' -> v_offset and chlorophyll ScaleFactor -> scale_factor.
SENSORS = {
    "temperature": ("TemperatureSensor", None,
                    [("a0", "A0"), ("a1", "A1"), ("a2", "A2"), ("a3", "A3")]),
    "conductivity": ("ConductivitySensor", "Coefficients",
                     [("g", "G"), ("h", "H"), ("i", "I"), ("j", "J"), ("cpcor", "CPcor"),
                      ("ctcor", "CTcor"), ("wbotc", "WBOTC")]),
    "pressure": ("PressureSensor", None,
                 [("pa0", "PA0"), ("pa1", "PA1"), ("pa2", "PA2"), ("ptempa0", "PTEMPA0"),
                  ("ptempa1", "PTEMPA1"), ("ptempa2", "PTEMPA2"), ("ptca0", "PTCA0"), ("ptca1", "PTCA1"),
                  ("ptca2", "PTCA2"), ("ptcb0", "PTCB0"), ("ptcb1", "PTCB1"), ("ptcb2", "PTCB2")]),
    "oxygen": ("OxygenSensor", "CalibrationCoefficients",
               [("soc", "Soc"), ("v_offset", "offset"), ("a", "A"), ("b", "B"), ("c", "C"),
                ("d0", "D0"), ("d1", "D1"), ("d2", "D2"), ("e", "E"), ("tau20", "Tau20"),
                ("h1", "H1"), ("h2", "H2"), ("h3", "H3")]),
    "ph": ("pH_Sensor", None, [("slope", "Slope"), ("offset", "Offset")]),
    "chlorophyll": ("FluoroWetlabECO_AFL_FL_Sensor", None,
                    [("scale_factor", "ScaleFactor"), ("vblank", "Vblank")]),
}

CALIBRATION_COLUMNS = ["cruise_id", *SENSORS]


def _sensor_path(element: str, block: str | None) -> str:
    base = f"({SENSOR_ROOT}/{element})[1]"
    return f"{base}/{block}[@equation='1']" if block else base


def _xpath_string(xml: Column, path: str) -> Column:
    return F.xpath_string(xml, F.lit(path))


def _xpath_exists(xml: Column, path: str) -> Column:
    return F.xpath_boolean(xml, F.lit(f"boolean({path})"))


def sensor_struct(xml: Column, name: str) -> Column:
    """One sensor's coefficients as a struct of doubles; NULL when the sensor
    (or its equation-1 block) is absent.  Unreadable numbers are NULL."""
    element, block, fields = SENSORS[name]
    path = _sensor_path(element, block)
    values = [F.trim(_xpath_string(xml, f"{path}/{tag}")).try_cast("double").alias(field)
              for field, tag in fields]
    return F.when(_xpath_exists(xml, path), F.struct(*values))


def calibration_table(calibrations: DataFrame) -> DataFrame:
    """One row per calibration file: cruise_id and six sensor structs."""
    xml = F.col("xml")
    return calibrations.select("cruise_id", *[sensor_struct(xml, n).alias(n) for n in SENSORS])


def missing_items(calibrations: DataFrame) -> DataFrame:
    """Per calibration file, the required items it lacks: a sensor element name,
    or 'ConductivitySensor equation 1' / 'OxygenSensor equation 1' when that
    sensor is present without its equation-1 block."""
    xml = F.col("xml")
    checks = []
    for element, block, _ in SENSORS.values():
        present = _xpath_exists(xml, _sensor_path(element, None))
        checks.append(F.when(~present, F.lit(element)))
        if block:
            has_block = _xpath_exists(xml, _sensor_path(element, block))
            checks.append(F.when(present & ~has_block, F.lit(f"{element} equation 1")))
    return (calibrations.select("cruise_id", F.explode(F.array(*checks)).alias("missing"))
            .where(F.col("missing").isNotNull()))
