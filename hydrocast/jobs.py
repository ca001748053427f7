"""Named jobs: each reads the input tables from a folder and returns a DataFrame.

Every function takes ``(spark, base)`` where ``base`` holds ``hex_lines``,
``calibrations``, ``cruise_configs``, ``station_logs`` and ``profile_bins``
as Parquet.  Jobs that write (stores, CSV files, streaming progress) put
their output under the session's shared storage folder
(``spark.checkpoint.dir``), in a fresh sub-folder per call.

Jobs on stored profiles answer for all stations of all cruises unless a choice
is passed by name: ``cruise_id``, ``station_id``, the pressure range ``lo`` to
``hi``, ``filter_qc=True`` (good flags only) and ``show_soak=True``.  Section jobs
take ``cruise_id``, ``lo``, ``hi`` and ``filter_qc``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrocast.functions import seawater
from hydrocast.operators import (binning, checks, comparisons, nearby, oxygen_lag, profiles, recurrence, sections, series,
                                 water_masses)
from hydrocast.operators.stations import coordinate_normalize as _coordinates
from hydrocast.operators.stations import cruise_median_position as _medians
from hydrocast.params import DEFAULTS
from hydrocast.plans import build, cleaning, ingest, refresh
from hydrocast.session import CAST_KEY, materialize, storage_root
from hydrocast.sources import calibration as cal
from hydrocast.sources import config as cfg
from hydrocast.sources import hex as hx
from hydrocast.sources import profile_store as store
from hydrocast.sources.station_log import LOG_COLUMNS, station_log_scan as _log_scan
from hydrocast.streaming import hex_stream
from hydrocast.tables import PROFILE_FIELDS, read_table

SCAN_KEY = [*CAST_KEY, "scan_idx"]


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _raw_tables(spark: SparkSession, base: str) -> list[DataFrame]:
    """Raw lines and the calibration, parameter and log files that go with them."""
    return [_t(spark, base, n) for n in ("hex_lines", "calibrations", "cruise_configs", "station_logs")]


def _workdir(spark: SparkSession, name: str) -> str:
    return f"{storage_root(spark)}/hydrocast/{name}-{uuid.uuid4().hex}"


# ---------------------------------------------------------------- sources

def cast_file_catalog(spark: SparkSession, base: str) -> DataFrame:
    """One row per raw cast file with its cruise, file key and line count."""
    return hx.cast_file_catalog(_t(spark, base, "hex_lines"))


def hex_scan_decode(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines to one row per scan with the seven raw sensor fields."""
    return hx.hex_scan_decode(_t(spark, base, "hex_lines"))


def hex_header_table(spark: SparkSession, base: str) -> DataFrame:
    """Per cast file, the start time and sample interval from its header."""
    return hx.hex_header_table(_t(spark, base, "hex_lines"))


def calibration_table(spark: SparkSession, base: str) -> DataFrame:
    """Calibration XML to one row of sensor coefficient structs per cruise."""
    return cal.calibration_table(_t(spark, base, "calibrations"))


def station_log_scan(spark: SparkSession, base: str) -> DataFrame:
    """Station-log CSV text to one row per logged cast."""
    return _log_scan(_t(spark, base, "station_logs")).select(*LOG_COLUMNS)


def parameter_table(spark: SparkSession, base: str) -> DataFrame:
    """Effective value and source of every processing parameter per cruise."""
    return cfg.parameter_table(_t(spark, base, "cruise_configs")).select("cruise_id", "key", "value", "source")


def profile_table_scan(spark: SparkSession, base: str, cruises: list[str] | None = None) -> DataFrame:
    """Stored profile bins of the chosen cruises (all by default)."""
    return profiles.profile_table_scan(_t(spark, base, "profile_bins"), cruises)


def replace_cruise(spark: SparkSession, base: str) -> DataFrame:
    """Write the profile rows as one build into a partitioned store, replacing
    only the cruises they cover, then its provenance; returns the stored table."""
    root = _workdir(spark, "profiles-build")
    store.store_build(_t(spark, base, "profile_bins"), _t(spark, base, "calibrations"), f"{root}/profiles",
                      f"{root}/provenance", store.utc_now(), None)
    return store.read_store(spark, f"{root}/profiles")


def build_provenance(spark: SparkSession, base: str) -> DataFrame:
    """Store the profile rows as one build, then one provenance row per cruise."""
    root = _workdir(spark, "provenance-build")
    started = store.utc_now()
    rows = _t(spark, base, "profile_bins")
    store.store_build(rows, _t(spark, base, "calibrations"), f"{root}/profiles", f"{root}/provenance",
                      started, None)
    return store.read_provenance(spark, f"{root}/provenance")


def profile_csv_export(spark: SparkSession, base: str, **choice) -> DataFrame:
    """Export the profile selection with derived columns as CSV
    files with a header; returns the exported rows read back."""
    path = _workdir(spark, "csv")
    df = profiles.export_columns(_sel(spark, base, choice))
    store.export_csv(df, path)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    return store.read_csv_export(spark, path, schema)


# ---------------------------------------------------------------- checks

def parameter_violations(spark: SparkSession, base: str) -> DataFrame:
    """Every breach of the numeric parameter rules, per cruise."""
    return cfg.parameter_violations(cfg.parameter_table(_t(spark, base, "cruise_configs")))


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Repeated file keys in station logs and repeated parameters in configs."""
    return checks.duplicate_keys(_t(spark, base, "station_logs"), _t(spark, base, "cruise_configs"))


def missing_sensors(spark: SparkSession, base: str) -> DataFrame:
    """Cruises lacking a sensor, an equation-1 block or a calibration file."""
    return checks.missing_sensors(_t(spark, base, "calibrations"), hx.cast_file_catalog(_t(spark, base, "hex_lines")))


def cast_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Store the decoded scans of every cast that can be built, and return the
    casts that cannot, with the reason."""
    lines, calibrations, configs, _ = _raw_tables(spark, base)
    return build.raw_cast_ingest(lines, calibrations, configs, _workdir(spark, "buildable"))


def upload_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per cast file, whether all lines and announced scans have arrived."""
    return hx.upload_completeness(_t(spark, base, "hex_lines"))


def clock_offset(spark: SparkSession, base: str) -> DataFrame:
    """Per cruise, how far the instrument clock runs from the logged UTC starts."""
    return comparisons.clock_offset(hx.hex_header_table(_t(spark, base, "hex_lines")), _log_scan(_t(spark, base, "station_logs")))


def cast_profile_diff(spark: SparkSession, base: str) -> DataFrame:
    """Newer build minus stored build, per station and pressure bin."""
    return comparisons.cast_profile_diff(_t(spark, base, "profile_bins"), _t(spark, base, "profile_rebuilds"))


def duplicate_casts(spark: SparkSession, base: str, max_s: float = 60.0, max_km: float = 1.0) -> DataFrame:
    """Casts that the archive would hold twice once the newer build is stored."""
    return nearby.duplicate_casts(_t(spark, base, "profile_bins"), _t(spark, base, "profile_rebuilds"), max_s, max_km)


def repeat_cast_drift(spark: SparkSession, base: str, max_km: float = 50.0, min_dbar: float = 200.0) -> DataFrame:
    """Deep water of each cast minus that of the latest earlier cast nearby."""
    return nearby.repeat_cast_drift(_t(spark, base, "profile_bins"), max_km, min_dbar)


def oxygen_lag_fit(spark: SparkSession, base: str, max_shift: int = 40, min_dbar: float = 10.0) -> DataFrame:
    """Per cruise, how well the two legs agree for each oxygen advance in scans."""
    scans = _calibrated(spark, base).where(F.col("pressure").isNotNull())
    return oxygen_lag.oxygen_lag_fit(scans, max_shift, min_dbar)


def cruise_setup_validate(spark: SparkSession, base: str) -> DataFrame:
    """Check every cruise before its casts are read, and store the parameter,
    calibration and station tables of the ready ones."""
    return build.store_setup(_t(spark, base, "hex_lines"), _t(spark, base, "calibrations"),
                             _t(spark, base, "cruise_configs"), _t(spark, base, "station_logs"),
                             _workdir(spark, "setup"))


def build_health_report(spark: SparkSession, base: str) -> DataFrame:
    """Per cruise: readiness, casts quarantined by reason, and loop-edit,
    wild-edit and soak figures of the buildable casts, to review a build."""
    lines, calibrations, configs, logs = _raw_tables(spark, base)
    catalog = materialize(hx.cast_file_catalog(lines))
    return checks.build_health(checks.cruise_setup_validate(catalog, calibrations, configs, logs),
                               checks.cast_quarantine(lines, calibrations, configs, catalog), edit_audit(spark, base))


# ---------------------------------------------------------------- enrichment

def coordinate_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Station-log coordinates as signed decimal degrees with invalid flags."""
    return _coordinates(_log_scan(_t(spark, base, "station_logs"))).select(
        "cruise_id", "log_path", "row_no", "file_key", "lat", "lon", "lat_invalid", "lon_invalid")


def cruise_median_position(spark: SparkSession, base: str) -> DataFrame:
    """Exact median logged latitude and longitude per cruise."""
    return _medians(_coordinates(_log_scan(_t(spark, base, "station_logs"))))


def station_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Station name, cast numbers, position and id of every cast file."""
    return ingest.station_table(_t(spark, base, "hex_lines"), _t(spark, base, "station_logs")).select(
        "cruise_id", "file_key", "station_name", "sb_cast", "wf_cast", "station_id", "lat", "lon", "listed")


def _decoded(spark: SparkSession, base: str) -> DataFrame:
    return hx.decoded_scans(_t(spark, base, "hex_lines"), keep_header=True)


def _calibrated(spark: SparkSession, base: str) -> DataFrame:
    """Decoded scans of cruises with a calibration row, with core physical units."""
    return ingest.calibrate_core(ingest.with_calibration(_decoded(spark, base), _t(spark, base, "calibrations")))


def _with_params(df: DataFrame, spark: SparkSession, base: str, how: str = "left") -> DataFrame:
    """Scans with their cruise's parameters and sample interval.  Per-scan jobs
    keep every scan (a cruise whose config does not parse gets NULL
    parameters); jobs defined only for buildable cruises join inner."""
    return cleaning.with_parameters(df, _t(spark, base, "cruise_configs"), how=how).withColumn(
        "dt", series.effective_interval(F.col("sample_interval_s")))


def _or_default(name: str) -> Column:
    """A parameter of the cruise, or its documented default where the cruise
    has no usable config."""
    return F.coalesce(F.col(name.lower()), F.lit(DEFAULTS[name]))


def calibration_attach(spark: SparkSession, base: str) -> DataFrame:
    """Every decoded scan with its cruise's coefficients and parameters."""
    df = ingest.with_calibration(_decoded(spark, base), _t(spark, base, "calibrations"))
    df = cleaning.with_parameters(df, _t(spark, base, "cruise_configs"))
    return df.select(*SCAN_KEY, "temperature", "conductivity", "pressure", "min_depth_floor", "bin_size_meters")


def scan_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Elapsed seconds and clock time of every scan."""
    lines = _t(spark, base, "hex_lines")
    stations = ingest.station_table(lines, _t(spark, base, "station_logs"))
    df = hx.decoded_scans(lines, keep_header=True).join(stations, CAST_KEY, "left")
    return ingest.with_times(df).select(*SCAN_KEY, "time_elapsed", "time_iso")


def sample_interval_infer(spark: SparkSession, base: str) -> DataFrame:
    """Per cast, the sample interval used by rate-dependent stages."""
    casts = _decoded(spark, base).groupBy(*CAST_KEY).agg(F.first("sample_interval_s").alias("s"))
    return casts.select(*CAST_KEY, series.effective_interval(F.col("s")).alias("dt"))


# ---------------------------------------------------------------- calibration

def calibrate_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Thermistor counts to ITS-90 temperature."""
    return _calibrated(spark, base).where(F.col("temperature").isNotNull()).select(*SCAN_KEY, "temp_raw")


def calibrate_pressure(spark: SparkSession, base: str) -> DataFrame:
    """Strain-gauge counts to pressure in decibars."""
    return _calibrated(spark, base).where(F.col("pressure").isNotNull()).select(*SCAN_KEY, "pres_raw")


def calibrate_conductivity(spark: SparkSession, base: str) -> DataFrame:
    """Cell frequency with temperature and pressure to conductivity (S/m)."""
    df = _calibrated(spark, base)
    ok = F.col("conductivity").isNotNull() & F.col("temperature").isNotNull() & F.col("pressure").isNotNull()
    return df.where(ok).select(*SCAN_KEY, "cond_raw")


def calibrate_ph(spark: SparkSession, base: str) -> DataFrame:
    """pH electrode volts and temperature to pH."""
    df = _calibrated(spark, base)
    return df.where(F.col("ph").isNotNull() & F.col("temperature").isNotNull()).select(*SCAN_KEY, "ph_raw")


def calibrate_chlorophyll(spark: SparkSession, base: str) -> DataFrame:
    """Fluorometer volts to chlorophyll."""
    return _calibrated(spark, base).where(F.col("chlorophyll").isNotNull()).select(*SCAN_KEY, "chl_raw")


def oxygen_voltage_slope(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares dV/dt of the raw oxygen volts per scan."""
    df = _decoded(spark, base).withColumn("_w", F.lit(ingest.OXYGEN_WINDOW_S))
    spec = recurrence.Series("dvdt", "slope", ["o2_v"], ["sample_interval_s", "_w"])
    return recurrence.cast_series_stage(df.select(*SCAN_KEY, "o2_v", "sample_interval_s", "_w"),
                                        "scan_idx", [spec]).select(*SCAN_KEY, "dvdt")


def oxygen_hysteresis(spark: SparkSession, base: str) -> DataFrame:
    """Oxygen volts with the pressure-history memory removed."""
    df = _calibrated(spark, base).select(*SCAN_KEY, "o2_v", "pres_raw", "sample_interval_s", "oxygen")
    spec = recurrence.Series("o2_v_hyst", "hysteresis", ["o2_v", "pres_raw"],
                             ["sample_interval_s", "_off", "_h1", "_h2", "_h3"])
    df = df.select(*SCAN_KEY, "o2_v", "pres_raw", "sample_interval_s", F.col("oxygen.v_offset").alias("_off"),
                   F.col("oxygen.h1").alias("_h1"), F.col("oxygen.h2").alias("_h2"), F.col("oxygen.h3").alias("_h3"))
    return recurrence.cast_series_stage(df, "scan_idx", [spec]).select(*SCAN_KEY, "o2_v_hyst")


def calibrate_oxygen(spark: SparkSession, base: str) -> DataFrame:
    """Oxygen volts to dissolved oxygen (umol/L) with lag and hysteresis corrections."""
    calibration = ingest.calibration_dimension(_t(spark, base, "calibrations"))
    df = ingest.calibrate_core(_decoded(spark, base).join(calibration, "cruise_id"))
    df = df.select(*SCAN_KEY, "temp_raw", "cond_raw", "pres_raw", "o2_v", "sample_interval_s", "oxygen")
    return ingest.with_oxygen(df, calibration).select(*SCAN_KEY, "o2_umol_l")


def cast_ingest_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per decoded cast: scans, mean temperature, deepest pressure, interval."""
    return _calibrated(spark, base).groupBy(*CAST_KEY).agg(
        F.count(F.lit(1)).alias("n_scans"), F.avg("temp_raw").alias("mean_temp"),
        F.max("pres_raw").alias("max_pres"), F.first("sample_interval_s").alias("sample_interval_s"))


def scan_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The calibrated scan table with position, names, cast numbers and time."""
    return ingest.scan_ingest(_t(spark, base, "hex_lines"), _t(spark, base, "calibrations"),
                              _t(spark, base, "station_logs"))


# ---------------------------------------------------------------- series

def soak_flag(spark: SparkSession, base: str) -> DataFrame:
    """Surface-soak flag of every scan."""
    df = _with_params(_calibrated(spark, base), spark, base)
    return series.soak_flag(df).select(*SCAN_KEY, "is_soak")


def velocity_qc(spark: SparkSession, base: str) -> DataFrame:
    """Flag 3 where the pressure rate reaches the QC velocity, else 1."""
    df = _with_params(_calibrated(spark, base), spark, base)
    return series.velocity_qc(df).select(*SCAN_KEY, "qc_flag")


def downcast_extract(spark: SparkSession, base: str) -> DataFrame:
    """Scans up to and including the first at maximum pressure."""
    df = _calibrated(spark, base).where(F.col("pressure").isNotNull())
    return series.downcast(df).select(*SCAN_KEY, "pres_raw")


def channel_align(spark: SparkSession, base: str) -> DataFrame:
    """Oxygen volts advanced by the cruise's whole-scan shift."""
    params = cleaning.parameter_dimension(_t(spark, base, "cruise_configs"))
    df = _decoded(spark, base).join(params, "cruise_id", "left")
    longest, _ = cleaning.longest_shifts(params)
    return series.channel_align(df, "o2_v", "align_oxy_shift", longest, out="o2_aligned").select(*SCAN_KEY, "o2_aligned")


def _loop_input(spark: SparkSession, base: str) -> DataFrame:
    lines = _t(spark, base, "hex_lines")
    stations = ingest.station_table(lines, _t(spark, base, "station_logs")).select(*CAST_KEY, "lat")
    # a hash join leaves the scans in line order; a merge join would have them sorted again
    df = _with_params(_calibrated(spark, base), spark, base, how="inner").join(
        stations.hint("shuffle_hash"), CAST_KEY, "left")
    return df.withColumn("_depth", seawater.depth_from_pressure(
        "pres_raw", F.coalesce(F.col("lat"), F.lit(cleaning.DEFAULT_LATITUDE))))


def _loop_edited(spark: SparkSession, base: str) -> DataFrame:
    """Scans kept by loop edit, taken in line order, which is that of
    ``scan_idx``, so that the sort of the raw lines serves every step."""
    return series.loop_edit(_loop_input(spark, base), depth="_depth", order="line_no")


def loop_edit(spark: SparkSession, base: str) -> DataFrame:
    """Scans kept by loop edit, renumbered."""
    return _loop_edited(spark, base).select(*SCAN_KEY, "seq")


def _loop_edited_smooth(spark: SparkSession, base: str, column, out: str) -> DataFrame:
    df = _loop_edited(spark, base).withColumn("_x", column)
    spec = recurrence.Series(out, "smooth", ["_x"], ["lpf_time_constant", "dt"])
    # a whole cast is held in Python at a time: pass it only what the filter reads
    df = df.select(*CAST_KEY, "seq", "_x", "lpf_time_constant", "dt")
    return recurrence.cast_series_stage(df, "seq", [spec]).select(*CAST_KEY, "seq", out)


def smooth_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Loop-edited temperature, gap-filled by position and low-passed."""
    return _loop_edited_smooth(spark, base, F.col("temp_raw"), "in_situ_temp")


def chlorophyll_adjust(spark: SparkSession, base: str) -> DataFrame:
    """Loop-edited chlorophyll after slope and offset, gap-filled and low-passed."""
    x = F.col("chl_raw") * F.col("chl_slope") + F.col("chl_offset")
    return _loop_edited_smooth(spark, base, x, "chl_final")


def low_pass(spark: SparkSession, base: str) -> DataFrame:
    """Zero-phase low-pass of each cast's temperature."""
    df = _with_params(_calibrated(spark, base), spark, base)
    spec = recurrence.Series("temp_lp", "low_pass", ["temp_raw"], ["lpf_time_constant", "dt"])
    return recurrence.cast_series_stage(df.select(*SCAN_KEY, "temp_raw", "lpf_time_constant", "dt"),
                                        "scan_idx", [spec]).select(*SCAN_KEY, "temp_lp")


def thermal_mass_correct(spark: SparkSession, base: str) -> DataFrame:
    """Conductivity corrected for the cell's thermal mass."""
    df = _with_params(_calibrated(spark, base), spark, base)
    spec = recurrence.Series("cond_final", "thermal_mass", ["cond_raw", "temp_raw"],
                             ["dt", "ctm_alpha", "ctm_tau", "lpf_time_constant"])
    cols = [*SCAN_KEY, "cond_raw", "temp_raw", "dt", "ctm_alpha", "ctm_tau", "lpf_time_constant"]
    return recurrence.cast_series_stage(df.select(*cols), "scan_idx", [spec]).select(*SCAN_KEY, "cond_final")


def wild_edit(spark: SparkSession, base: str) -> DataFrame:
    """Wild values blanked per block with the two-pass test."""
    df = _with_params(_calibrated(spark, base), spark, base)
    measures = ["temp_raw", "cond_raw", "ph_raw", "chl_raw"]
    return series.wild_edit(df, measures).select(*SCAN_KEY, *measures)


# ---------------------------------------------------------------- physics

def _physics(spark: SparkSession, base: str) -> DataFrame:
    df = _with_params(_calibrated(spark, base), spark, base)
    df = seawater.with_practical_salinity(df, "cond_raw", "temp_raw", "pres_raw", out="SP",
                                          offset=F.col("sal_offset"))
    return df.withColumn("t68", F.col("temp_raw") * _or_default("T68_CONVERSION"))


def practical_salinity(spark: SparkSession, base: str) -> DataFrame:
    """PSS-78 salinity of every scan plus the cruise's offset."""
    return _physics(spark, base).select(*SCAN_KEY, "SP")


def potential_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Potential temperature (IPTS-68) of every scan at the surface.  A cruise
    without a usable config has no salinity, hence no potential temperature."""
    return seawater.with_potential_temperature(_physics(spark, base), "SP", "t68", "pres_raw").select(
        *SCAN_KEY, "t68", "theta")


def insitu_density(spark: SparkSession, base: str) -> DataFrame:
    """EOS-80 in-situ density of every scan."""
    return seawater.with_density(_physics(spark, base), "SP", "t68", "pres_raw").select(*SCAN_KEY, "rho")


def ph_drift_correct(spark: SparkSession, base: str) -> DataFrame:
    """pH plus the cruise's drift offset (0 without a usable config)."""
    df = _with_params(_calibrated(spark, base).where(F.col("ph").isNotNull() & F.col("temperature").isNotNull()),
                      spark, base)
    return df.select(*SCAN_KEY, (F.col("ph_raw") + _or_default("PH_DRIFT")).alias("ph_final"))


def depth_from_pressure(spark: SparkSession, base: str) -> DataFrame:
    """Depth of each scan's pressure-bin centre at the cast's latitude."""
    lines = _t(spark, base, "hex_lines")
    stations = ingest.station_table(lines, _t(spark, base, "station_logs")).select(*CAST_KEY, "lat")
    df = _with_params(_calibrated(spark, base).where(F.col("pressure").isNotNull()), spark, base)
    df = df.join(stations, CAST_KEY, "left").withColumn(
        "dbar_bin", binning.pressure_bin("pres_raw", "bin_size_meters"))
    return df.select(*SCAN_KEY, "dbar_bin", seawater.depth_from_pressure("dbar_bin", "lat").alias("depth_m"))


def bin_average(spark: SparkSession, base: str) -> DataFrame:
    """Downcast scans averaged into pressure bins per cast and soak state."""
    return cleaning.binned_scans(*_raw_tables(spark, base))


def _cleaned(spark: SparkSession, base: str) -> DataFrame:
    lines = _t(spark, base, "hex_lines")
    stations = ingest.station_table(lines, _t(spark, base, "station_logs"))
    params = cleaning.parameter_dimension(_t(spark, base, "cruise_configs"))
    scans = ingest.calibrated_scans(hx.decoded_scans(lines, keep_header=True), stations,
                                    _t(spark, base, "calibrations"), station_columns=False, params=params)
    return cleaning.scan_cleaning(scans, stations=stations, params=params)


def scan_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """Calibrated scans through the whole cleaning chain (downcast, cleaned)."""
    return _cleaned(spark, base).select(
        *CAST_KEY, "scan_idx", "seq", "pres_raw", "is_soak", "qc_flag", "time_iso", "station_id", "lat", "lon",
        "cond_final", "in_situ_temp", "SP", "theta", "rho", "o2_final", "ph_final", "chl_final")


def oxygen_per_mass(spark: SparkSession, base: str) -> DataFrame:
    """Aligned oxygen per unit mass, gap-filled and smoothed (cleaned downcast)."""
    lines, calibrations, configs, logs = _raw_tables(spark, base)
    params = cleaning.parameter_dimension(configs)
    scans = ingest.calibrated_scans(hx.decoded_scans(lines, keep_header=True), ingest.station_table(lines, logs),
                                    calibrations, params=params, columns=ingest.OXYGEN_COLUMNS)
    return cleaning.oxygen_scans(scans, params, *cleaning.longest_shifts(params)).select(*CAST_KEY, "seq", "o2_final")


def edit_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per cast: scans dropped by loop edit, values blanked by wild edit, all-soak."""
    return series.edit_audit(_loop_input(spark, base), {
        "spikes_temp": "temp_raw", "spikes_cond": "cond_raw", "spikes_ph": "ph_raw", "spikes_chl": "chl_raw"}, depth="_depth")


# ---------------------------------------------------------------- builds

def raw_cast_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Store decoded scans of buildable casts by cruise; return the stored scans."""
    root = _workdir(spark, "raw-ingest")
    build.raw_cast_ingest(_t(spark, base, "hex_lines"), _t(spark, base, "calibrations"),
                          _t(spark, base, "cruise_configs"), root)
    return build.read_decoded(spark, root).select(*hx.DECODED_COLUMNS)


def _build(spark: SparkSession, base: str, restart: bool) -> DataFrame:
    root = _workdir(spark, "build")
    started = store.utc_now()
    tables = _raw_tables(spark, base)
    run = build.build_restart if restart else build.cruise_build
    run(*tables, root, started, None, build_id="run")
    if restart:
        build.build_restart(*tables, root, started, None, build_id="run")
    return store.read_store(spark, build.layout(root)["profiles"])


def cruise_build(spark: SparkSession, base: str) -> DataFrame:
    """Whole build from raw lines to stored binned profiles and provenance."""
    return _build(spark, base, restart=False)


def build_restart(spark: SparkSession, base: str) -> DataFrame:
    """Build by restart semantics: finished cruises are kept, the rest rebuilt."""
    return _build(spark, base, restart=True)


def late_upload_refresh(spark: SparkSession, base: str, since: str | None = None) -> DataFrame:
    """Store bins built from the lines received before ``since`` (default: 7 days
    before the last arrival), then rebuild only the cruises that gained lines
    after it; returns the stored rows and whether each was rebuilt."""
    lines, *sidecars = _raw_tables(spark, base)
    root = _workdir(spark, "refresh")
    if since is None:
        since = lines.agg((F.max("received_ts") - F.expr("interval 7 days")).cast("string")).first()[0]
    moment = F.lit(since).cast("timestamp_ntz")
    early = lines.where(F.col("received_ts") < moment)
    refresh.store_bins(early, *sidecars, materialize(hx.cast_file_catalog(early).select("cruise_id").distinct()), root)
    rebuilt = refresh.refresh(lines, *sidecars, root, moment).withColumn("rebuilt", F.lit(True))
    return refresh.read_bins(spark, root).join(rebuilt, "cruise_id", "left").fillna(False, ["rebuilt"])


def hex_stream_decode(spark: SparkSession, base: str) -> DataFrame:
    """Decode raw lines as a stream; returns the decoded scan table once all arrived."""
    root = _workdir(spark, "stream")
    return hex_stream.run_until_caught_up(spark, f"{base.rstrip('/')}/hex_lines*.parquet", root, files_per_batch=1000)


# ---------------------------------------------------------------- read side

def _bins(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "profile_bins")


def _sel(spark: SparkSession, base: str, choice: dict) -> DataFrame:
    return profiles.select_bins(_bins(spark, base), **choice)


def profile_select(spark: SparkSession, base: str, **choice) -> DataFrame:
    """Profile selection with each row's rank within its station."""
    return profiles.profile_select(_bins(spark, base), **choice).select(*PROFILE_FIELDS, "row_rank")


def ts_diagram(spark: SparkSession, base: str, **choice) -> DataFrame:
    """Temperature-salinity diagram points."""
    return profiles.ts_diagram(_sel(spark, base, choice))


def oxygen_utilization(spark: SparkSession, base: str, **choice) -> DataFrame:
    """Oxygen saturation and apparent oxygen utilization per bin."""
    return profiles.oxygen_utilization(_sel(spark, base, choice))


def metabolic_index(spark: SparkSession, base: str, **choice) -> DataFrame:
    """Metabolic index per bin, read against 1."""
    return profiles.metabolic(_sel(spark, base, choice))


def chlorophyll_clip(spark: SparkSession, base: str, **choice) -> DataFrame:
    """Profile chlorophyll with negatives set to zero."""
    return profiles.chlorophyll_clip(_sel(spark, base, choice))


def mixed_layer_depth(spark: SparkSession, base: str, **choice) -> DataFrame:
    """Mixed-layer depth per station by the 0.03 sigma criterion."""
    return profiles.mixed_layer_depth(_sel(spark, base, choice))


def profile_series(spark: SparkSession, base: str, **choice) -> DataFrame:
    """Long-form depth series of six variables per station."""
    return profiles.profile_series(_sel(spark, base, choice))


def profile_page(spark: SparkSession, base: str, page: int | None = None, **choice) -> DataFrame:
    """The ranked selection in pages of fifteen rows; all pages unless one is named."""
    return profiles.profile_page(_bins(spark, base), page, **choice)


def cruise_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per cruise and station cast: position, start, depth and health."""
    return profiles.cruise_summary(_bins(spark, base))


def variable_ranges(spark: SparkSession, base: str, **choice) -> DataFrame:
    """Padded display ranges of five measures and the depth range per station."""
    return profiles.variable_ranges(_sel(spark, base, choice))


def isopycnal_properties(spark: SparkSession, base: str, step: float = 0.5) -> DataFrame:
    """Properties of every cast on surfaces of equal potential density."""
    return water_masses.isopycnal_properties(_bins(spark, base), step)


def regional_climatology(spark: SparkSession, base: str, cell: float = 5.0, layer: float = 10.0) -> DataFrame:
    """Mean state by region, calendar month and pressure layer over all cruises."""
    return water_masses.regional_climatology(_bins(spark, base), cell, layer)


def cruise_list(spark: SparkSession, base: str) -> DataFrame:
    """Distinct cruises in the stored profiles."""
    return profiles.cruise_list(_bins(spark, base))


def station_list(spark: SparkSession, base: str) -> DataFrame:
    """Distinct stations with their numeric sort key."""
    return profiles.station_list(_bins(spark, base))


def station_positions(spark: SparkSession, base: str, selected: str | None = None) -> DataFrame:
    """Distinct station positions for a map, those of station ``selected`` marked."""
    return profiles.station_positions(_bins(spark, base), selected)


def _section_inputs(spark: SparkSession, base: str, choice: dict):
    sel = sections.section_selection(_bins(spark, base), **choice)
    track = sections.track_distance(sel)
    return sel, track, sections.section_points(sel, track)


def track_distance(spark: SparkSession, base: str, **choice) -> DataFrame:
    """Along-track distance of each station of a cruise."""
    return sections.track_distance(sections.section_selection(_bins(spark, base), **choice))


def section_points(spark: SparkSession, base: str, **choice) -> DataFrame:
    """Section points (distance, depth, value) for seven variables."""
    return _section_inputs(spark, base, choice)[2]


def robust_range(spark: SparkSession, base: str, **choice) -> DataFrame:
    """Exact 2nd and 98th percentiles of section observations."""
    return sections.robust_range(_section_inputs(spark, base, choice)[2])


def robust_range_approx(spark: SparkSession, base: str, **choice) -> DataFrame:
    """Sketch-based 2nd and 98th percentiles of section observations."""
    return sections.robust_range_approx(_section_inputs(spark, base, choice)[2])


def section_grid(spark: SparkSession, base: str, **choice) -> DataFrame:
    """Section points of every variable on a 300 x 200 grid."""
    return sections.section_grid(_section_inputs(spark, base, choice)[2])


def section_grid_nodes(spark: SparkSession, base: str, variable: str = "theta", **choice) -> DataFrame:
    """One variable's section of every cruise on numbered grid nodes."""
    points = _section_inputs(spark, base, choice)[2].where(F.col("variable") == variable)
    return sections.section_grid(points).select(
        "cruise_id", F.col("ix").cast("bigint").alias("ix"), F.col("iy").cast("bigint").alias("iy"),
        F.col("x").alias("dist_km"), F.col("y").alias("depth_m"), "value")


def _sigma_grid(spark: SparkSession, base: str, choice: dict) -> DataFrame:
    """Gridded sigma of every cruise, checkpointed (a bounded 300 x 200 grid per
    cruise) because levels and segments both read it."""
    points = _section_inputs(spark, base, choice)[2]
    return materialize(sections.section_grid(points.where(F.col("variable") == "sigma")))


def isopycnal_levels(spark: SparkSession, base: str, **choice) -> DataFrame:
    """Density contour levels of each cruise's gridded sigma."""
    return sections.isopycnal_levels(_sigma_grid(spark, base, choice))


def isopycnal_segments(spark: SparkSession, base: str, **choice) -> DataFrame:
    """Density contour segments over each cruise's gridded sigma."""
    return sections.isopycnal_segments(_sigma_grid(spark, base, choice))


def section_markers(spark: SparkSession, base: str, variable: str = "theta", **choice) -> DataFrame:
    """Station markers along each cruise's section of one variable."""
    sel, track, points = _section_inputs(spark, base, choice)
    return sections.section_markers(sel, track, points, variable)


def cruise_sections(spark: SparkSession, base: str, variable: str = "theta", **choice) -> DataFrame:
    """Gridded section of one variable, sigma contours and station markers per cruise."""
    return sections.cruise_sections(sections.section_selection(_bins(spark, base), **choice), variable)


__all__ = [n for n in dir() if not n.startswith("_") and n not in {
    "Column", "DataFrame", "DEFAULTS", "SparkSession", "F", "dt", "uuid", "annotations"}]
