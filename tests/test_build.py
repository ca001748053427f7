"""Whole builds: quarantine, stored rows and a restart after a stop."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from hydrocast.operators import checks
from hydrocast.plans import build
from hydrocast.sources import hex as hx
from hydrocast.tables import read_table
from tests.compare import assert_same_bag

STARTED = dt.datetime(2026, 3, 1, 12, 0, 0)


def _inputs(spark, base):
    return [read_table(spark, base, n) for n in ("hex_lines", "calibrations", "cruise_configs", "station_logs")]


def test_raw_ingest_rerun_is_idempotent(spark, data_dir):
    lines, cals, configs, _ = _inputs(spark, f"{data_dir}/odd")
    root = tempfile.mkdtemp(prefix="ingest-")
    build.raw_cast_ingest(lines, cals, configs, root)
    first = build.read_decoded(spark, root).select(*hx.DECODED_COLUMNS).toPandas()
    build.raw_cast_ingest(lines, cals, configs, root)
    again = build.read_decoded(spark, root).select(*hx.DECODED_COLUMNS)
    assert_same_bag(again, first)
    good = hx.hex_scan_decode(lines).join(
        checks.cast_quarantine(lines, cals, configs).select("cruise_id", "file_key"),
        ["cruise_id", "file_key"], "left_anti")
    assert_same_bag(again, good.toPandas())


def test_setup_tables_hold_the_ready_cruises(spark, data_dir):
    tables = _inputs(spark, f"{data_dir}/odd")
    root = tempfile.mkdtemp(prefix="setup-")
    setup = build.store_setup(*tables, root)
    ready = {r.cruise_id for r in setup.where("ready").collect()}
    assert ready and setup.where("not ready").count() > 0
    for name in ("parameters", "calibrations", "stations"):
        stored = spark.read.parquet(build.layout(root)[name])
        assert {r.cruise_id for r in stored.select(F.col("cruise_id").cast("string")).distinct().collect()} == ready
    casts = hx.cast_file_catalog(tables[0]).where(F.col("cruise_id").isin(list(ready))).count()
    assert spark.read.parquet(build.layout(root)["stations"]).count() == casts
