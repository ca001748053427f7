"""Keep stored pressure bins up to date as raw lines arrive late.

Only cruises that gained a line are rebuilt.  Each is replaced as a whole, so a
cast that a late line makes malformed loses its earlier rows, and all other
cruises keep their files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrocast.operators.joins import bounded_broadcast
from hydrocast.plans import cleaning
from hydrocast.plans.build import layout, lines_of, with_every_cruise
from hydrocast.session import materialize
from hydrocast.sources import hex as hx
from hydrocast.sources import profile_store as store

BIN_COLUMNS = ("cruise_id STRING, file_key STRING, station_id STRING, dbar_bin DOUBLE, is_soak BOOLEAN, "
               "time_iso TIMESTAMP_NTZ, temp_raw DOUBLE, cond_raw DOUBLE, pres_raw DOUBLE, ph_raw DOUBLE, "
               "chl_raw DOUBLE, lat DOUBLE, lon DOUBLE, qc_flag BIGINT")
BIN_FIELDS = [c.strip().split(" ")[0] for c in BIN_COLUMNS.split(",")]


def read_bins(spark: SparkSession, root: str) -> DataFrame:
    return (spark.read.schema(BIN_COLUMNS).parquet(layout(root)["profiles"]).where("file_key is not null")
            .select(*BIN_FIELDS))


def cruises_with_new_lines(lines: DataFrame, since: Column) -> DataFrame:
    """Cruises with a line of a cast file that first arrived at or after
    ``since``; a line that is only sent again doesn't count."""
    casts = lines.where(F.col("path").rlike(hx.CAST_PATH))
    return (casts.groupBy("path", "line_no").agg(F.min("received_ts").alias("first")).where(F.col("first") >= since)
            .select(F.regexp_extract("path", hx.CAST_PATH, 1).alias("cruise_id")).distinct())


def store_bins(lines: DataFrame, calibrations: DataFrame, configs: DataFrame, logs: DataFrame, cruises: DataFrame,
               root: str, revision: str | None = None) -> None:
    """Bin the scans of the given cruises and replace their stored rows, then
    their provenance."""
    started, paths = store.utc_now(), layout(root)
    rows = cleaning.binned_scans(lines_of(lines, cruises), calibrations, configs, logs).select(*BIN_FIELDS)
    store.overwrite_partitions(with_every_cruise(rows, cruises), paths["profiles"], "cruise_id")
    stored = read_bins(lines.sparkSession, root).join(bounded_broadcast(cruises, cruises), "cruise_id", "left_semi")
    store.write_provenance(store.provenance_rows(stored, calibrations, started, store.utc_now(), revision, cruises),
                           paths["provenance"])


def refresh(lines: DataFrame, calibrations: DataFrame, configs: DataFrame, logs: DataFrame, root: str,
            since: Column, revision: str | None = None) -> DataFrame:
    """Rebuild the cruises that gained lines at or after ``since``; returns them."""
    cruises = materialize(cruises_with_new_lines(lines, since))
    store_bins(lines, calibrations, configs, logs, cruises, root, revision)
    return cruises
