"""Declared schemas of the input tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROFILE_COLUMNS = (
    "station_id STRING, station_name STRING, sb_cast BIGINT, wf_cast BIGINT, dbar_bin DOUBLE, "
    "depth_m DOUBLE, is_soak BOOLEAN, time_iso TIMESTAMP_NTZ, rho DOUBLE, SP DOUBLE, theta DOUBLE, "
    "o2_final DOUBLE, ph_final DOUBLE, chl_final DOUBLE, in_situ_temp DOUBLE, lat DOUBLE, lon DOUBLE, "
    "qc_flag BIGINT, cruise_id STRING, filename STRING"
)

SCHEMAS = {
    # one row per received line of a raw cast file
    "hex_lines": "line_id BIGINT, path STRING, line_no BIGINT, text STRING, received_ts TIMESTAMP_NTZ",
    # one row per calibration file (whole XML text)
    "calibrations": "calibration_id BIGINT, cruise_id STRING, path STRING, xml STRING",
    # one row per parameter file (whole TOML text)
    "cruise_configs": "config_id BIGINT, cruise_id STRING, path STRING, toml STRING",
    # one row per station-log file (whole CSV text)
    "station_logs": "log_id BIGINT, cruise_id STRING, path STRING, csv STRING",
    # binned profiles, the stored fact table
    "profile_bins": PROFILE_COLUMNS,
    # binned profiles of a newer build, not yet accepted
    "profile_rebuilds": PROFILE_COLUMNS,
}

PROFILE_FIELDS = [c.strip().split(" ")[0] for c in PROFILE_COLUMNS.split(",")]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")
