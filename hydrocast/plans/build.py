"""Whole builds: raw-cast ingest, cruise build and restart.

``raw_cast_ingest`` stores the decoded scans of every buildable cast,
partitioned by cruise, and the quarantine list beside them.  ``cruise_build``
then takes cruises in groups of bounded size: it reads their stored scans
(cutting the lineage at a written table in the shared folder), calibrates,
cleans and bins them, writes the profile rows and provenance, and last one
commit record per cruise.  ``build_restart`` reruns a build under the same build
id: cruises with a commit record stay as they are, scans already decoded are not
decoded again, and the build goes on at the first group that was not committed.

A cast that cannot be built never stops its cruise: it is listed with the
reason, and the other casts are stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrocast.operators import checks
from hydrocast.operators.joins import bounded_broadcast
from hydrocast.operators.ranking import group_cumsum
from hydrocast.plans import cleaning, ingest
from hydrocast.session import CAST_KEY, materialize
from hydrocast.sources import calibration as cal
from hydrocast.sources import config as cfg
from hydrocast.sources import hex as hx
from hydrocast.sources import profile_store as store

DECODED_STORE_COLUMNS = (
    "cruise_id STRING, file_key STRING, scan_idx BIGINT, temp_counts BIGINT, cond_hz DOUBLE, "
    "pres_counts BIGINT, pres_temp_v DOUBLE, o2_v DOUBLE, ph_v DOUBLE, chl_v DOUBLE, "
    "start_time TIMESTAMP_NTZ, sample_interval_s DOUBLE")
QUARANTINE_COLUMNS = "cruise_id STRING, file_key STRING, reason STRING"
JOURNAL_COLUMNS = "cruise_id STRING, build_id STRING, step STRING, finished_ts TIMESTAMP_NTZ"
DECODED, STORED = "decoded", "stored"  # steps of a cruise in the journal
# Raw lines of the cruises that are built and committed together: enough to keep
# a large cluster busy, and the most that a restart has to repeat.
COMMIT_LINES = 20_000_000_000


def layout(root: str) -> dict[str, str]:
    """Table locations under one store root."""
    root = root.rstrip("/")
    return {name: f"{root}/{name}" for name in ("scans", "quarantine", "profiles", "provenance", "journal",
                                                "parameters", "calibrations", "stations")}


def lines_of(lines: DataFrame, cruises: DataFrame) -> DataFrame:
    """The raw lines of the given cruises."""
    wanted = bounded_broadcast(cruises.select(F.col("cruise_id").alias("wanted")), cruises)
    return lines.join(wanted, F.regexp_extract("path", hx.CAST_PATH, 1) == F.col("wanted"), "left_semi")


def store_setup(lines: DataFrame, calibrations: DataFrame, configs: DataFrame, logs: DataFrame,
                root: str) -> DataFrame:
    """Check the setup of every cruise, store the parameter, calibration and
    station tables of the ready ones, and return the checks.  A cruise that is
    not ready keeps the tables of its last good setup, if it had one."""
    paths = layout(root)
    catalog = materialize(hx.cast_file_catalog(lines))
    setup = materialize(checks.cruise_setup_validate(catalog, calibrations, configs, logs))
    ready = setup.where("ready").select("cruise_id")
    tables = {"parameters": cfg.parameter_table(configs), "calibrations": cal.calibration_table(calibrations),
              "stations": ingest.cast_stations(catalog.join(ready, "cruise_id", "left_semi"), logs)}
    for name, rows in tables.items():
        store.overwrite_partitions(rows.join(bounded_broadcast(ready, ready), "cruise_id", "left_semi"), paths[name], "cruise_id")
    return setup


def with_every_cruise(rows: DataFrame, cruises: DataFrame) -> DataFrame:
    """The rows and, for each cruise, one without a cast, so that writing
    replaces the partition of a cruise that has no rows left."""
    return rows.unionByName(cruises, allowMissingColumns=True)


def raw_cast_ingest(lines: DataFrame, calibrations: DataFrame, configs: DataFrame, root: str,
                    catalog: DataFrame | None = None) -> DataFrame:
    """Decode every cast file, store the scans of casts that pass the checks
    partitioned by cruise (each cruise replaced as a whole), store the
    quarantine list, and return it.  ``catalog`` may pass the cast catalog of
    ``lines``."""
    paths = layout(root)
    catalog = materialize(hx.cast_file_catalog(lines)) if catalog is None else catalog
    cruises = materialize(catalog.select("cruise_id").distinct())
    # The de-duplicated, numbered scan lines feed both the checks and the stored
    # scans; keeping them on executor disk for the two saves a second shuffle of
    # the raw lines (lost blocks are recomputed from lineage).
    staged = hx.scan_lines(lines).persist(StorageLevel.DISK_ONLY)
    try:
        quarantine = materialize(checks.cast_quarantine(lines, calibrations, configs, catalog, staged))
        store.overwrite_partitions(with_every_cruise(quarantine, cruises), paths["quarantine"], "cruise_id")
        good = hx.decode(staged, keep_header=True).join(quarantine.select(*CAST_KEY), CAST_KEY, "left_anti")
        store.overwrite_partitions(with_every_cruise(good, cruises), paths["scans"], "cruise_id")
    finally:
        staged.unpersist()
    return quarantine


def read_decoded(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(DECODED_STORE_COLUMNS).parquet(layout(root)["scans"]).where("file_key is not null")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_COLUMNS).parquet(layout(root)["quarantine"]).where("file_key is not null")


def read_journal(spark: SparkSession, root: str) -> DataFrame:
    """The last step that each cruise has completed, and in which build."""
    path = layout(root)["journal"]
    try:
        return spark.read.schema(JOURNAL_COLUMNS).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # No journal yet: nothing has finished.
        return spark.createDataFrame([], JOURNAL_COLUMNS)


def _record(cruises: DataFrame, root: str, build_id: str, step: str) -> None:
    done = cruises.select("cruise_id", F.lit(build_id).alias("build_id"), F.lit(step).alias("step"),
                          F.lit(str(store.utc_now())).cast("timestamp_ntz").alias("finished_ts"))
    store.overwrite_partitions(done, layout(root)["journal"], "cruise_id")


def commit_groups(catalog: DataFrame, commit_lines: int) -> list[DataFrame]:
    """The cruises of the catalog, in order of id, as groups of about
    ``commit_lines`` raw lines; a larger cruise is a group of its own."""
    sizes = catalog.groupBy(F.lit(0).alias("all"), "cruise_id").agg(F.sum("n_lines").alias("n"))
    summed = group_cumsum(sizes, ["all"], ["cruise_id"], "n", "upto")
    number = F.floor((F.col("upto") - F.col("n")) / commit_lines)
    groups = materialize(summed.select("cruise_id", number.alias("group")))
    numbers = sorted(r[0] for r in groups.select("group").distinct().collect())  # at most one per commit_lines lines
    return [groups.where(F.col("group") == n).select("cruise_id") for n in numbers]


def _store_group(spark: SparkSession, root: str, cruises: DataFrame, catalog: DataFrame, stations: DataFrame, params: DataFrame,
                 calibrations: DataFrame, started: dt.datetime, revision: str | None) -> None:
    """Build the given cruises from their stored scans and replace their rows
    and provenance.  Casts that turn out unbuildable join the quarantine list."""
    paths = layout(root)
    decoded = read_decoded(spark, root).join(bounded_broadcast(cruises, cruises), "cruise_id", "left_semi")
    scans = ingest.calibrated_scans(decoded, stations, calibrations, station_columns=False, params=params)
    cleaned = cleaning.scan_cleaning(scans, params=params)
    # The binned rows are searched for failed casts, written and counted for
    # provenance; checkpointing them (a small table next to the scans) runs
    # the cleaning chain once.
    rows = materialize(cleaning.bin_profiles(cleaned, stations, params))
    built = rows.where("in_situ_temp is not null").select(*CAST_KEY).distinct()
    listed = read_quarantine(spark, root).join(cruises, "cruise_id", "left_semi")
    failed = (catalog.join(cruises, "cruise_id", "left_semi").select(*CAST_KEY).join(built, CAST_KEY, "left_anti")
              .join(listed, CAST_KEY, "left_anti").withColumn("reason", F.lit(checks.PROCESSING)))
    listed = materialize(listed.select(*CAST_KEY, "reason").unionByName(failed))
    store.overwrite_partitions(with_every_cruise(listed, cruises), paths["quarantine"], "cruise_id")
    good = rows.join(built, CAST_KEY, "left_semi").drop("file_key")
    store.store_build(good, calibrations, paths["profiles"], paths["provenance"], started, revision)


def cruise_build(lines: DataFrame, calibrations: DataFrame, configs: DataFrame, logs: DataFrame,
                 root: str, started: dt.datetime, revision: str | None = None, build_id: str | None = None,
                 skip_finished: bool = False, commit_lines: int = COMMIT_LINES) -> DataFrame:
    """Build every ready cruise from raw lines to stored profiles and
    provenance; returns the quarantine list of the cruises built.

    Cruises are committed in groups of about ``commit_lines`` raw lines (1: each
    on its own).  With ``skip_finished``, what the journal records as done under
    ``build_id`` is not done again, so the inputs must be those of that build."""
    spark = lines.sparkSession
    build_id = build_id or f"{started.isoformat()}|{revision}"
    catalog = materialize(hx.cast_file_catalog(lines))
    ready = checks.cruise_setup_validate(catalog, calibrations, configs, logs).where("ready").select("cruise_id")
    done = materialize(read_journal(spark, root).where(F.col("build_id") == build_id)) if skip_finished else None
    if done is not None:
        ready = ready.join(done.where(F.col("step") == STORED), "cruise_id", "left_anti")
    ready = materialize(ready)
    if ready.isEmpty():
        return spark.createDataFrame([], QUARANTINE_COLUMNS)
    catalog = materialize(catalog.join(ready, "cruise_id", "left_semi"))
    raw = ready if done is None else materialize(ready.join(done, "cruise_id", "left_anti"))
    if not raw.isEmpty():
        raw_cast_ingest(lines_of(lines, raw), calibrations, configs, root, catalog.join(raw, "cruise_id", "left_semi"))
        _record(raw, root, build_id, DECODED)
    stations, params = ingest.cast_stations(catalog, logs), cleaning.parameter_dimension(configs)
    for cruises in commit_groups(catalog, commit_lines):
        _store_group(spark, root, cruises, catalog, stations, params, calibrations, started, revision)
        _record(cruises, root, build_id, STORED)
    return read_quarantine(spark, root).join(ready, "cruise_id", "left_semi").select(*CAST_KEY, "reason")


def build_restart(lines: DataFrame, calibrations: DataFrame, configs: DataFrame, logs: DataFrame,
                  root: str, started: dt.datetime, revision: str | None = None,
                  build_id: str | None = None, commit_lines: int = COMMIT_LINES) -> DataFrame:
    """Resume a build: cruises committed under this build id are kept, every
    other ready cruise is built.  Returns the quarantine list of the latter."""
    return cruise_build(lines, calibrations, configs, logs, root, started, revision, build_id,
                        skip_finished=True, commit_lines=commit_lines)
