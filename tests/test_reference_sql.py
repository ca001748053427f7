"""Each job that has reference SQL gives the same rows as DuckDB running it
over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from hydrocast import jobs
from hydrocast.oracles import ORACLES
from tests.compare import assert_same_bag

TABLES = ["hex_lines", "calibrations", "cruise_configs", "station_logs", "profile_bins", "profile_rebuilds"]


def _duckdb(base: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("scale", os.environ.get("HYDROCAST_SQL_SCALES", "sf0.001,odd").split(","))
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    base = f"{data_dir}/{scale}"
    result = getattr(jobs, name)(spark, base)
    assert_same_bag(result, _duckdb(base, ORACLES[name]), rel=1e-9)
