"""Data-quality checks: each returns a table of offending rows instead of raising.

A failed cruise or cast is listed with its reason and the rest proceed.  All
inputs here are sidecar files and per-cast summaries, small next to the scan
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrocast.session import CAST_KEY, materialize
from hydrocast.sources import calibration as cal
from hydrocast.sources import config as cfg
from hydrocast.sources import hex as hx
from hydrocast.sources.station_log import station_log_scan

QUARANTINE_REASONS = ("calibration", "config", "no_scans", "malformed_scan")
# Found only by building: no scan is left, or too few to filter.
PROCESSING = "processing"


def duplicate_keys(logs: DataFrame, configs: DataFrame) -> DataFrame:
    """Keys occurring more than once: a file_key in two or more rows of a
    cruise's station logs (kind 'file_key'), or a parameter set in two or more
    sections of a valid config (kind 'parameter')."""
    rows = station_log_scan(logs).where(F.col("file_key").isNotNull())
    keys = (rows.groupBy("cruise_id", "file_key").agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select("cruise_id", F.lit("file_key").alias("kind"), F.col("file_key").alias("key_value"),
                    "occurrences"))
    params = (cfg.repeated_parameters(cfg.config_entries(configs))
              .select("cruise_id", F.lit("parameter").alias("kind"), F.col("key").alias("key_value"),
                      "occurrences"))
    return keys.unionByName(params)


def missing_sensors(calibrations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cruises whose calibration lacks a required sensor or equation-1 block,
    and cruises of the cast catalog without a calibration ('calibration file')."""
    no_file = (catalog.select("cruise_id").distinct().join(calibrations.select("cruise_id"), "cruise_id", "left_anti")
               .select("cruise_id", F.lit("calibration file").alias("missing")))
    return cal.missing_items(calibrations).unionByName(no_file).distinct()


def config_status(configs: DataFrame) -> DataFrame:
    """Per cruise with a config: config_parses, n_violations, n_repeated.
    The files are parsed once and the parsed entries checkpointed, since three
    checks read them."""
    entries = materialize(cfg.config_entries(configs))
    parses = entries.groupBy("cruise_id").agg(F.bool_and("ok").alias("config_parses"))
    reps = cfg.repeated_parameters(entries).groupBy("cruise_id").agg(F.count("*").alias("n_repeated"))
    viol = (cfg.parameter_violations(cfg.parameter_table(configs, entries=entries))
            .groupBy("cruise_id").agg(F.count("*").alias("n_violations")))
    return (parses.join(reps, "cruise_id", "left").join(viol, "cruise_id", "left")
            .select("cruise_id", "config_parses", F.coalesce("n_violations", F.lit(0)).alias("n_violations"),
                    F.coalesce("n_repeated", F.lit(0)).alias("n_repeated")))


def cruise_setup_validate(catalog: DataFrame, calibrations: DataFrame, configs: DataFrame,
                          logs: DataFrame) -> DataFrame:
    """Entry check of every cruise with cast files, before its casts are read:
    sidecar files present, config valid TOML, counts of rule violations,
    duplicate keys and missing sensors; ``ready`` when all pass.  A missing
    station log does not block (its casts become unlisted).  ``catalog`` is the
    cast catalog of the raw lines."""
    cruises = catalog.groupBy("cruise_id").agg(F.count("*").alias("n_casts"))

    def present(df: DataFrame, name: str) -> DataFrame:
        return df.select("cruise_id").distinct().withColumn(name, F.lit(True))

    dups = duplicate_keys(logs, configs).groupBy("cruise_id").agg(F.count("*").alias("n_duplicates"))
    missing = missing_sensors(calibrations, catalog).groupBy("cruise_id").agg(F.count("*").alias("n_missing"))
    df = (cruises.join(present(calibrations, "has_calibration"), "cruise_id", "left")
          .join(present(configs, "has_config"), "cruise_id", "left")
          .join(present(logs, "has_log"), "cruise_id", "left")
          .join(config_status(configs), "cruise_id", "left")
          .join(dups, "cruise_id", "left").join(missing, "cruise_id", "left"))
    b = {c: F.coalesce(F.col(c), F.lit(False)) for c in ("has_calibration", "has_config", "has_log", "config_parses")}
    n = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("n_violations", "n_duplicates", "n_missing")}
    ready = (b["has_calibration"] & b["has_config"] & b["config_parses"]
             & (n["n_violations"] == 0) & (n["n_duplicates"] == 0) & (n["n_missing"] == 0))
    return df.select("cruise_id", F.col("n_casts").cast("bigint").alias("n_casts"),
                     *[v.alias(k) for k, v in b.items()], *[v.alias(k) for k, v in n.items()],
                     ready.alias("ready"))


def cast_quarantine(lines: DataFrame, calibrations: DataFrame, configs: DataFrame, catalog: DataFrame | None = None,
                    scans: DataFrame | None = None) -> DataFrame:
    """Casts that cannot be built, with the first reason that applies:
    'calibration' (no calibration or a missing sensor), 'config' (no config,
    invalid TOML, a repeated key or a rule violation), 'no_scans' (no scan
    line) or 'malformed_scan' (a scan line that is not 34 hex digits).  The
    cast catalog and the scan lines are derived from ``lines`` unless given."""
    catalog = hx.cast_file_catalog(lines) if catalog is None else catalog
    status = hx.cast_scan_status(lines, catalog, scans)
    bad_cal = missing_sensors(calibrations, catalog).select("cruise_id").distinct().withColumn("_cal", F.lit(True))
    cfg_ok = (config_status(configs)
              .select("cruise_id", (F.col("config_parses") & (F.col("n_violations") == 0)
                                    & (F.col("n_repeated") == 0)).alias("_cfg_ok")))
    df = status.join(bad_cal, "cruise_id", "left").join(cfg_ok, "cruise_id", "left")
    reason = (F.when(F.coalesce(F.col("_cal"), F.lit(False)), F.lit("calibration"))
              .when(~F.coalesce(F.col("_cfg_ok"), F.lit(False)), F.lit("config"))
              .when(F.col("n_scan_lines") == 0, F.lit("no_scans"))
              .when(F.col("n_bad") > 0, F.lit("malformed_scan")))
    return df.select(*CAST_KEY, reason.alias("reason")).where(F.col("reason").isNotNull())


def build_health(setup: DataFrame, quarantine: DataFrame, audit: DataFrame) -> DataFrame:
    """Per cruise, how a build would go: cast files, readiness, casts
    quarantined by reason, and over the buildable casts the scans, the share
    dropped by loop edit, the values blanked by wild edit and the casts that
    never leave the soak.  Inputs are the per-cruise entry check, the
    quarantine list and the per-cast edit audit, all small next to the scans."""
    reasons = (quarantine.groupBy("cruise_id").agg(
        F.count("*").alias("n_quarantined"),
        *[F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in QUARANTINE_REASONS]))
    good = audit.join(quarantine.select(*CAST_KEY), CAST_KEY, "left_anti")
    edits = good.groupBy("cruise_id").agg(
        F.count("*").alias("n_built_casts"), F.sum("n_scans").alias("n_scans"),
        F.sum("n_loop_dropped").alias("n_loop_dropped"),
        (F.sum("spikes_temp") + F.sum("spikes_cond") + F.sum("spikes_ph") + F.sum("spikes_chl")).alias("n_spikes"),
        F.count_if("all_soak").alias("n_all_soak"))
    counts = ["n_quarantined", *[f"n_{r}" for r in QUARANTINE_REASONS], "n_built_casts", "n_scans",
              "n_loop_dropped", "n_spikes", "n_all_soak"]
    df = setup.select("cruise_id", "n_casts", "ready").join(reasons, "cruise_id", "left").join(edits, "cruise_id", "left")
    return df.select(
        "cruise_id", "n_casts", "ready", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.when(F.col("n_scans") > 0, 100.0 * F.col("n_loop_dropped") / F.col("n_scans")).alias("pct_loop_dropped"))
