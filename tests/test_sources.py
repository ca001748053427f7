"""Readers of the raw tables on small invented files, including dirty rows."""

from __future__ import annotations

import datetime as dt

import pytest

from hydrocast.operators import checks
from hydrocast.operators.stations import coordinate_normalize, cruise_median_position
from hydrocast.sources import calibration as cal
from hydrocast.sources import config as cfg
from hydrocast.sources import hex as hx
from hydrocast.sources.station_log import station_log_scan
from hydrocast.tables import SCHEMAS

T0 = dt.datetime(2025, 4, 16, 12, 0, 0)
SCAN_A = "04500018A000081A00800073009000019A"
SCAN_B = "04501018a010081a28800073109001019c"


def lines(spark, files):
    """files: path -> list of text lines (made up for the test); line ids in order."""
    rows, lid = [], 0
    for path, texts in files.items():
        for no, text in enumerate(texts, start=1):
            lid += 1
            rows.append((lid, path, no, text, T0 + dt.timedelta(seconds=lid)))
    return spark.createDataFrame(rows, SCHEMAS["hex_lines"])


HEADER = ["* synthetic cast", "** a note", "", "* cast   1 02 Jan 2024 08:00:00 samples 1 to 2, avg = 1",
          "* sample interval: 0.5", "*END*"]


def test_catalog_keeps_only_exact_hex_paths(spark):
    df = lines(spark, {"cruises/c1/hex/001.hex": ["*END*"], "cruises/c1/hex/002.HEX": ["x"],
                       "cruises/c1/hex/003.hex.bak": ["x"], "cruises/c1/hex/004.hdr": ["x"]})
    out = hx.cast_file_catalog(df).collect()
    assert [(r.cruise_id, r.file_key, r.file_name, r.n_lines) for r in out] == [("c1", "001", "001.hex", 1)]


def test_decode_fields_crlf_and_lower_case(spark):
    df = lines(spark, {"cruises/c1/hex/a.hex": [h + "\r" for h in HEADER] + [SCAN_A + "\r", SCAN_B + "\r", ""]})
    out = hx.hex_scan_decode(df).orderBy("scan_idx").collect()
    assert len(out) == 2
    first = out[0]
    assert first.temp_counts == int(SCAN_A[0:6], 16)
    assert first.cond_hz == int(SCAN_A[6:12], 16) / 256.0
    assert first.pres_counts == int(SCAN_A[12:18], 16)
    assert first.pres_temp_v == int(SCAN_A[18:22], 16) / 13107.0
    assert first.chl_v == int(SCAN_A[30:34], 16) / 13107.0
    assert out[1].o2_v == int(SCAN_B[22:26], 16) / 13107.0


def test_malformed_or_missing_scans_drop_the_cast(spark):
    df = lines(spark, {"cruises/c1/hex/bad.hex": HEADER + [SCAN_A, SCAN_A[:30], SCAN_A],
                       "cruises/c1/hex/nonhex.hex": HEADER + [SCAN_A[:-1] + "G"],
                       "cruises/c1/hex/empty.hex": HEADER,
                       "cruises/c1/hex/noend.hex": HEADER[:-1] + [SCAN_A],
                       "cruises/c1/hex/ok.hex": HEADER + [SCAN_A]})
    assert [r.file_key for r in hx.hex_scan_decode(df).collect()] == ["ok"]
    status = {r.file_key: (r.n_scan_lines, r.n_bad) for r in hx.cast_scan_status(df).collect()}
    assert status == {"bad": (3, 1), "nonhex": (1, 1), "empty": (0, 0), "noend": (0, 0), "ok": (1, 0)}


def test_resent_lines_count_once_earliest_wins(spark):
    df = lines(spark, {"cruises/c1/hex/a.hex": HEADER + [SCAN_A, SCAN_B]})
    # a late copy of line 7 with different text must not replace the first arrival
    late = spark.createDataFrame([(999, "cruises/c1/hex/a.hex", 7, SCAN_B, T0 + dt.timedelta(days=3))],
                                 SCHEMAS["hex_lines"])
    out = hx.hex_scan_decode(df.unionByName(late)).orderBy("scan_idx").collect()
    assert len(out) == 2 and out[0].temp_counts == int(SCAN_A[0:6], 16)


def test_header_start_and_interval(spark):
    df = lines(spark, {
        "cruises/c1/hex/a.hex": HEADER + [SCAN_A],
        "cruises/c1/hex/b.hex": ["* cast 1 31 Feb 2024 08:00:00", "* cast 2 01 Mar 2024 08:00:00",
                                 "* Sample_Interval = 2: 0.125", "* sample interval: 1.2.3", "*END*"],
        "cruises/c1/hex/c.hex": ["* no date here", "*END*"],
    })
    got = {r.file_key: (r.start_time, r.sample_interval_s) for r in hx.hex_header_table(df).collect()}
    assert got["a"] == (dt.datetime(2024, 1, 2, 8, 0, 0), 0.5)
    # the first dated line holds an impossible date: NULL, later lines are not consulted;
    # the first ':' is followed by '0.125' on the interval line; '1.2.3' is not a number
    assert got["b"] == (None, 0.125)
    assert got["c"] == (None, 0.25)


# Calibration file made up for the test: a spare temperature sensor, an equation-0 block,
# an unreadable coefficient and no pressure, pH or fluorometer sensor.
XML = """<?xml version="1.0"?>
<SBE_InstrumentConfiguration><Instrument><SensorArray>
<Sensor index="0"><TemperatureSensor><A0> 1.2e-003</A0><A1>2.5e-004</A1><A2>x</A2><A3>1.0E-007</A3></TemperatureSensor></Sensor>
<Sensor index="1"><TemperatureSensor><A0>9</A0><A1>9</A1><A2>9</A2><A3>9</A3></TemperatureSensor></Sensor>
<Sensor index="2"><ConductivitySensor>
<Coefficients equation="0"><G>7</G></Coefficients>
<Coefficients equation="1"><G>-1.0</G><H>0.15</H><I>-2e-4</I><J>3e-5</J><CPcor>-8.1e-008</CPcor><CTcor>4.5e-006</CTcor><WBOTC>0</WBOTC></Coefficients>
</ConductivitySensor></Sensor>
<Sensor index="3"><OxygenSensor><CalibrationCoefficients equation="0"><Soc>5</Soc></CalibrationCoefficients></OxygenSensor></Sensor>
</SensorArray></Instrument></SBE_InstrumentConfiguration>"""


def test_calibration_table_and_missing_items(spark):
    df = spark.createDataFrame([(1, "c1", "cruises/c1/calibration.xmlcon", XML)], SCHEMAS["calibrations"])
    row = cal.calibration_table(df).first()
    assert row.temperature.a0 == pytest.approx(1.2e-3) and row.temperature.a2 is None
    assert row.conductivity.g == -1.0 and row.conductivity.cpcor == pytest.approx(-8.1e-8)
    assert row.oxygen is None and row.pressure is None
    missing = {r.missing for r in cal.missing_items(df).collect()}
    assert missing == {"PressureSensor", "OxygenSensor equation 1", "pH_Sensor", "FluoroWetlabECO_AFL_FL_Sensor"}


# Parameter files made up for the test: a quoted number, a rule breach, a repeated key, broken TOML.
TOML_OK = """[metadata]
CTD_SERIAL = "1906"
[processing]
LPF_TIME_CONSTANT = "0.75"  # quoted number counts
SOAK_WINDOW_SIZE = 0.5
[qc]
QC_VELOCITY = -1
"""
TOML_REPEAT = "[a]\nCTM_TAU = 8\n[b]\nCTM_TAU = 9\n"
TOML_BROKEN = "[a\nX = 1\n"


def test_parameters_defaults_violations_and_repeats(spark):
    df = spark.createDataFrame([(1, "ok", "cruises/ok/config.toml", TOML_OK.replace("\n", "\r\n")),
                                (2, "rep", "cruises/rep/config.toml", TOML_REPEAT),
                                (3, "bad", "cruises/bad/config.toml", TOML_BROKEN)], SCHEMAS["cruise_configs"])
    params = cfg.parameter_table(df, bin_size=2.0)
    got = {(r.cruise_id, r.key): (r.value, r.source) for r in params.collect()}
    assert {c for c, _ in got} == {"ok"}
    assert got[("ok", "LPF_TIME_CONSTANT")] == (0.75, "file")
    assert got[("ok", "CTD_SERIAL")] == (1906.0, "file")
    assert got[("ok", "CTM_TAU")] == (8.0, "default")
    assert got[("ok", "BIN_SIZE_METERS")] == (2.0, "override")
    viol = {(r.key, r.rule) for r in cfg.parameter_violations(params).collect()}
    assert viol == {("SOAK_WINDOW_SIZE", "integer >= 1"), ("QC_VELOCITY", "> 0")}
    reps = {(r.cruise_id, r.key, r.occurrences) for r in cfg.repeated_parameters(cfg.config_entries(df)).collect()}
    assert reps == {("rep", "CTM_TAU", 2)}


# Station-log text made up for the test: BOM, CRLF, reordered columns, junk and a quoted comma.
CSV_A = ("﻿file_key,lat,lon,station_name,sb_cast,wf_cast,start_utc\r\n"
         "001,10-30.00N,20-7.5W, Bahia ,1,1,2025-04-16 14:00:00\r\n"
         "002,junk,120-00.0E,\"Punta, Norte\",2,x,\r\n\r\n")
CSV_B = ("station_name,file_key,start_utc,lat,lon,wf_cast,sb_cast\n"
         "Sur,003,,12.25,-110.5,3,3\n"
         "Sur,004,,,-111.5,4,4\n")


def test_station_log_and_coordinates(spark):
    logs = spark.createDataFrame([(1, "c1", "cruises/c1/stations.csv", CSV_A),
                                  (2, "c1", "cruises/c1/stations_b.csv", CSV_B)], SCHEMAS["station_logs"])
    rows = station_log_scan(logs)
    got = {r.file_key: r for r in rows.collect()}
    assert got["001"].station_name == " Bahia " and got["001"].start_utc == dt.datetime(2025, 4, 16, 14)
    assert got["002"].station_name == "Punta, Norte" and got["002"].wf_cast is None
    assert got["003"].row_no == 1 and got["003"].sb_cast == 3
    coords = {r.file_key: r for r in coordinate_normalize(rows).collect()}
    assert coords["001"].lat == pytest.approx(10.5) and coords["001"].lon == pytest.approx(-20.125)
    assert coords["002"].lat is None and coords["002"].lat_invalid
    assert coords["003"].lat == 12.25 and not coords["003"].lat_invalid
    assert coords["004"].lat is None and not coords["004"].lat_invalid
    med = cruise_median_position(coordinate_normalize(rows)).first()
    assert med.median_lat == pytest.approx((10.5 + 12.25) / 2)
    assert med.median_lon == pytest.approx(sorted([-20.125, 120.0, -110.5, -111.5])[1:3][0] / 2
                                           + sorted([-20.125, 120.0, -110.5, -111.5])[1:3][1] / 2)


def test_duplicate_file_keys(spark):
    csv = "file_key,lat,lon,station_name,sb_cast,wf_cast,start_utc\n001,,,A,1,1,\n001,,,A,1,1,\n"
    logs = spark.createDataFrame([(1, "c1", "cruises/c1/stations.csv", csv)], SCHEMAS["station_logs"])
    configs = spark.createDataFrame([(1, "c1", "cruises/c1/config.toml", TOML_REPEAT)], SCHEMAS["cruise_configs"])
    got = {(r.kind, r.key_value, r.occurrences) for r in checks.duplicate_keys(logs, configs).collect()}
    assert got == {("file_key", "001", 2), ("parameter", "CTM_TAU", 2)}


def test_median_position_equals_the_built_in_median(spark, data_dir):
    from pyspark.sql import functions as F

    from hydrocast.tables import read_table

    coords = coordinate_normalize(station_log_scan(read_table(spark, f"{data_dir}/odd", "station_logs")))
    found = {r[0]: tuple(r)[1:] for r in cruise_median_position(coords).collect()}
    assert found == {r[0]: tuple(r)[1:] for r in coords.groupBy("cruise_id").agg(F.median("lat"), F.median("lon")).collect()}


def test_station_log_reads_quotes_line_breaks_and_late_columns(spark):
    from hydrocast.sources.station_log import station_log_scan

    # made-up log with sixteen columns before file_key
    names = ",".join(f"extra{i}" for i in range(16)) + ",file_key,station_name,sb_cast"
    text = names + "\r\n" + "," * 16 + '007,"A ""q"" B\nsecond line",3\r\n\r\n' + "," * 16 + "8,,x\r\n"
    logs = spark.createDataFrame([("c", "cruises/c/stations.csv", text)], "cruise_id string, path string, csv string")
    rows = station_log_scan(logs).orderBy("row_no").select("row_no", "file_key", "station_name", "sb_cast").collect()
    assert [tuple(r) for r in rows] == [(1, "007", 'A "q" B\nsecond line', 3), (2, "8", None, None)]
