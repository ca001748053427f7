"""Jobs over one small folder of raw tables, with results worked out by hand.

Everything in the folder is made up for the tests.  Pressure is linear in its
counts (1000 a decibar) and chlorophyll in its volts (10 a volt), so bins and
means can be followed without a calculator.
"""

from __future__ import annotations

import datetime as dt

import pytest

from hydrocast import jobs
from hydrocast.operators import series
from hydrocast.sources import hex as hx
from hydrocast.tables import SCHEMAS, read_table

SENSORS = {
    "TemperatureSensor": "<A0>1.25e-3</A0><A1>2.6e-4</A1><A2>-3e-6</A2><A3>1.5e-7</A3>",
    "ConductivitySensor": '<Coefficients equation="1"><G>-1</G><H>0.14</H><I>-3e-4</I><J>4e-5</J><CPcor>-9e-8</CPcor>'
                          "<CTcor>3e-6</CTcor><WBOTC>0</WBOTC></Coefficients>",
    "PressureSensor": f"<PA0>14.7</PA0><PA1>{0.001 / 0.689476!r}</PA1><PA2>0</PA2><PTEMPA0>0</PTEMPA0><PTEMPA1>1</PTEMPA1><PTEMPA2>0</PTEMPA2>"
                      "<PTCA0>0</PTCA0><PTCA1>0</PTCA1><PTCA2>0</PTCA2><PTCB0>1</PTCB0><PTCB1>0</PTCB1><PTCB2>0</PTCB2>",
    "OxygenSensor": '<CalibrationCoefficients equation="1"><Soc>0.5</Soc><offset>-0.5</offset><A>0</A><B>0</B><C>0</C><D0>2.5</D0><D1>2e-4</D1>'
                    "<D2>-5e-2</D2><E>0.036</E><Tau20>1.5</Tau20><H1>-0.033</H1><H2>5000</H2><H3>1450</H3></CalibrationCoefficients>",
    "pH_Sensor": "<Slope>4.6</Slope><Offset>2.5</Offset>",
    "FluoroWetlabECO_AFL_FL_Sensor": "<ScaleFactor>10</ScaleFactor><Vblank>0</Vblank>",
}
XML = ("<SBE_InstrumentConfiguration><Instrument><SensorArray>" + "".join(f"<Sensor><{k}>{v}</{k}></Sensor>" for k, v in SENSORS.items())
       + "</SensorArray></Instrument></SBE_InstrumentConfiguration>")
TOML = "[soak_detection]\nMIN_DEPTH_FLOOR = 5\nSOAK_WINDOW_SIZE = 1\n[qc]\nQC_VELOCITY = 5\n[offsets]\nPH_DRIFT = 0.25\n"
LOG = """file_key,lat,lon,station_name,sb_cast,wf_cast,start_utc
001,10-30.00N,110-00.00W,Neri,1,2,2024-05-05 05:05:05
002,somewhere,111-00.00W,Sur,3,4,2024-02-03 04:05:06
004,,112-00.00W,,,,
005,12-30.00N,113-00.00W,Late,5,6,
"""
DATED = ["* cast   1 02 Jan 2024 08:00:00 samples 1 to 6", "* sample interval: 0.5"]


def scan(dbar: float, volts: int = 1) -> str:
    return f"{500000:06X}{6000 * 256:06X}{round(dbar * 1000):06X}{13107:04X}{26214:04X}{32768:04X}{13107 * volts:04X}"


CASTS = {
    "c1/hex/001": [*DATED, "*END*", *map(scan, (1.2, 6, 7.2, 7.4, 9, 8), (1, 2, 3, 4, 5, 1))],
    "c1/hex/002": ["*END*", scan(3), scan(4)],
    "c1/hex/003": ["*END*", scan(3), scan(4)],
    "c1/hex/004": ["*END*", scan(3)],
    "c2/hex/001": [*DATED, "*END*", scan(3)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("raw")
    lines = [(f"cruises/{path}.hex", n, text) for path, texts in CASTS.items() for n, text in enumerate(texts, 1)]
    tables = {
        "hex_lines": [(i, *line, dt.datetime(2024, 6, 1)) for i, line in enumerate(lines)],
        "calibrations": [(i, c, f"cruises/{c}/calibration.xmlcon", XML) for i, c in enumerate(("c1", "c2"))],
        "cruise_configs": [(1, "c1", "cruises/c1/config.toml", TOML), (2, "c2", "cruises/c2/config.toml", "[broken")],
        "station_logs": [(1, "c1", "cruises/c1/stations.csv", LOG)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    return str(base)


def rows(df, *keys):
    return [tuple(r) for r in df.orderBy(*keys).collect()]


def test_stations_and_fallback_positions(spark, folder):
    found = rows(jobs.station_enrich(spark, folder).where("cruise_id = 'c1'").drop("cruise_id"), "file_key")
    assert found == [("001", "Neri", 1, 2, "Neri_Cast2", 10.5, -110.0, True),
                     ("002", "Sur", 3, 4, "Sur_Cast4", 11.5, -111.0, True),  # median of the valid latitudes 10.5 and 12.5
                     ("003", "Unknown", 0, 0, "Unknown_Cast0", 11.5, -111.5, False),
                     ("004", "Unknown", 0, 0, "Unknown_Cast0", None, -112.0, True)]


def test_clock_time_of_scans(spark, folder):
    found = {(r.file_key, r.scan_idx): (r.time_elapsed, r.time_iso)
             for r in jobs.scan_timestamps(spark, folder).where("cruise_id = 'c1'").collect()}
    assert found[("001", 5)] == (2.5, dt.datetime(2024, 1, 2, 8, 0, 2, 500000))  # the header wins over the log
    assert found[("002", 1)] == (0.25, dt.datetime(2024, 2, 3, 4, 5, 6, 250000))
    assert found[("003", 1)] == (0.25, dt.datetime(2025, 1, 1, 0, 0, 0, 250000))
    assert found[("004", 0)] == (0.0, None)  # logged without a start
    assert dict(rows(jobs.sample_interval_infer(spark, folder).where("cruise_id = 'c1'").select("file_key", "dt"), "file_key")) == {
        "001": 0.5, "002": 0.25, "003": 0.25, "004": 0.25}


def test_attached_coefficients_and_parameters(spark, folder):
    found = jobs.calibration_attach(spark, folder).where("scan_idx = 0 and file_key = '001'").collect()
    assert [(r.cruise_id, r.temperature.a1, r.pressure.pa0, r.min_depth_floor, r.bin_size_meters) for r in found][0] == (
        "c1", 2.6e-4, 14.7, 5.0, 1.0)


def test_bin_means(spark, folder):
    df = jobs.bin_average(spark, folder).where("file_key = '001'")
    start = dt.datetime(2024, 1, 2, 8)
    half = dt.timedelta(seconds=0.5)
    assert rows(df.select("station_id", "dbar_bin", "is_soak", "time_iso", "lat", "qc_flag"), "dbar_bin") == [
        ("Neri_Cast2", 1.0, True, start, 10.5, 1), ("Neri_Cast2", 6.0, False, start + half, 10.5, 3),
        ("Neri_Cast2", 7.0, False, start + 2 * half, 10.5, 1), ("Neri_Cast2", 9.0, False, start + 4 * half, 10.5, 1)]
    assert [r.chl_raw for r in df.orderBy("dbar_bin").collect()] == pytest.approx([10, 20, 35, 50])
    assert [r.pres_raw for r in df.orderBy("dbar_bin").collect()] == pytest.approx([1.2, 6, 7.3, 9])


def test_cast_statistics(spark, folder):
    found = jobs.cast_ingest_stats(spark, folder).where("cruise_id = 'c1' and file_key = '001'").first()
    assert (found.n_scans, found.sample_interval_s) == (6, 0.5)
    assert (found.max_pres, found.mean_temp) == (pytest.approx(9), pytest.approx(27.56967274388248))


def test_defaults_where_a_cruise_has_no_usable_config(spark, folder):
    warm = 27.56967274388248
    found = {r.cruise_id: r for r in jobs.potential_temperature(spark, folder).where("file_key = '001' and scan_idx = 0").collect()}
    assert found["c1"].t68 == found["c2"].t68 == pytest.approx(warm * 1.00024)
    assert found["c1"].theta == pytest.approx(warm * 1.00024, abs=1e-3) and found["c2"].theta is None
    found = {r.cruise_id: r.ph_final for r in jobs.ph_drift_correct(spark, folder).where("file_key = '001' and scan_idx = 0").collect()}
    assert found["c1"] - found["c2"] == pytest.approx(0.25)


def test_bad_casts_are_listed(spark, folder):
    assert rows(jobs.cast_quarantine(spark, folder), "cruise_id", "file_key") == [("c2", "001", "config")]


@pytest.mark.parametrize("job", [jobs.loop_edit, jobs.smooth_temperature, jobs.chlorophyll_adjust])
def test_loop_edited_scans_are_sorted_once(spark, folder, job):
    plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1  # each sort holds the rows of its task in memory


def passes(df) -> int:
    """Window steps in the plan; each copies every row."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("Window [")


def test_header_and_scan_numbers_take_two_window_passes(spark, folder):
    assert passes(hx.decoded_scans(read_table(spark, folder, "hex_lines"), keep_header=True)) == 2


def test_loop_edit_takes_three_window_passes(spark):
    scans = spark.createDataFrame([("c", "f", 0, 1.0, 0.25, 0.1)],
                                  "cruise_id string, file_key string, scan_idx long, depth double, dt double, loop_min_velocity double")
    assert passes(series.loop_flag(scans)) == 3
