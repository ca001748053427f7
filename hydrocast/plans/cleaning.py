"""Calibrated scans through the cleaning chain to binned profiles.

Order (it is part of the semantics): soak flag, thermal-mass correction,
oxygen alignment, loop edit, physics (filtered temperature, salinity,
potential temperature, density, oxygen per mass, pH drift, chlorophyll),
wild edit, velocity flag, downcast cut, bad-value removal, binning.  After
loop edit the surviving scans are renumbered (``seq``) and every later
series stage treats them as evenly sampled.

Plan shape: all window stages are partitioned by the cast key; the
recurrences run in grouped Arrow stages on the same key.  Per-cruise
parameters are joined once as columns (broadcast behind a row bound).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrocast.functions import seawater
from hydrocast.operators import binning, recurrence, series
from hydrocast.operators.joins import bounded_broadcast
from hydrocast.plans import ingest
from hydrocast.session import CAST_KEY, materialize
from hydrocast.sources import config as cfg
from hydrocast.sources import hex as hx
from hydrocast.tables import PROFILE_FIELDS

WILD_MEASURES = ["SP", "theta", "rho", "o2_final", "ph_final", "chl_final", "in_situ_temp"]
# Constant within a cast; kept out of the series stages and joined back per cast.
PER_CAST = ingest.STATION_COLUMNS
DEFAULT_LATITUDE = 23.0  # latitude assumed for loop-edit depths when a cast has none


def parameter_dimension(configs: DataFrame, bin_size: float | None = None) -> DataFrame:
    """One row per cruise with a usable config: its effective parameters as
    lower-case columns, marked for broadcast behind the size bound."""
    params = materialize(cfg.parameter_columns(cfg.parameter_table(configs, bin_size)))
    return bounded_broadcast(params, configs)


def with_parameters(scans: DataFrame, configs: DataFrame, bin_size: float | None = None,
                    how: str = "inner") -> DataFrame:
    """Attach each cruise's effective parameters as lower-case columns.  With
    the default inner join, cruises without a usable config give no rows;
    ``how="left"`` keeps their scans with NULL parameters."""
    return scans.join(parameter_dimension(configs, bin_size), "cruise_id", how)


def longest_shifts(params: DataFrame) -> tuple[int, int]:
    """The largest whole-scan oxygen and temperature shift of any cruise."""
    row = params.agg(F.max("align_oxy_shift"), F.max("align_temp_shift")).first()
    return tuple(int(min(max(v or 0, 0), series.MAX_SHIFT)) for v in row)


def _use(df: DataFrame, params: DataFrame, *names: str) -> DataFrame:
    """Attach the named per-cruise parameters (broadcast join, map-side)."""
    return df.join(params.select("cruise_id", *names), "cruise_id")


def oxygen_scans(scans: DataFrame, params: DataFrame, oxy_shift: int, temp_shift: int) -> DataFrame:
    """The cleaned downcast scans of ``clean_scans`` with their oxygen alone.

    The steps that oxygen depends on are the same; what belongs to the other
    measures is left out before each grouped stage, which would pass it on."""
    df = _edited_scans(scans, params, oxy_shift)
    df = _smoothed(df.select(*CAST_KEY, "seq", "pres_raw", "temp_raw", "cond_final", "o2_aligned", "dt"), params, ["in_situ_temp"])
    df = _with_physics(df, params, temp_shift).select(*CAST_KEY, "seq", "pres_raw", "dt", "_o2_mass", "lpf_time_constant")
    return _finished(df, params, ["o2_final"])


def clean_scans(scans: DataFrame, params: DataFrame, oxy_shift: int, temp_shift: int) -> DataFrame:
    """Calibrated scans -> cleaned downcast scans.

    ``params`` is the per-cruise parameter table (``parameter_dimension``), with
    the largest oxygen and temperature shift in it (``longest_shifts``).
    Adds is_soak, cond_final, o2_aligned, seq, in_situ_temp, SP, t68, theta,
    rho, o2_final, ph_final, chl_final and qc_flag; drops loop-edited scans
    and everything after the first deepest scan.  Scans that already carry
    ``cond_final`` (computed with the oxygen stage of ingest) skip the
    thermal-mass stage.

    Each grouped stage is followed by a shuffle of the scan table on the cast
    key, so the rows are kept narrow: a parameter is attached just before the
    step that reads it and dropped after, and per-cast text columns (names,
    cast numbers, station id, longitude) are left to ``bin_profiles``."""
    df = _smoothed(_edited_scans(scans, params, oxy_shift), params, ["in_situ_temp", "chl_final"])
    return _finished(_with_physics(df, params, temp_shift), params, WILD_MEASURES)


def _edited_scans(scans: DataFrame, params: DataFrame, oxy_shift: int) -> DataFrame:
    """Soak flag, thermal mass, oxygen alignment and loop edit."""
    df = scans.drop(*[c for c in PER_CAST if c in scans.columns])
    df = df.withColumn("dt", series.effective_interval(F.col("sample_interval_s")))
    soak = ("min_depth_floor", "loop_min_velocity", "soak_window_size")
    df = series.soak_flag(_use(df, params, *soak)).drop(*soak)
    if "cond_final" not in df.columns:
        ctm = ("ctm_alpha", "ctm_tau", "lpf_time_constant")
        df = recurrence.cast_series_stage(_use(df, params, *ctm), "scan_idx", [
            recurrence.Series("cond_final", "thermal_mass", ["cond_raw", "temp_raw"], ["dt", *ctm])]).drop(*ctm)
    df = series.channel_align(_use(df, params, "align_oxy_shift"), "o2_umol_l", "align_oxy_shift", oxy_shift,
                              out="o2_aligned").drop("align_oxy_shift")
    df = series.edge_fill(df, "o2_aligned")
    df = df.withColumn("_depth", seawater.depth_from_pressure(
        "pres_raw", F.coalesce(F.col("lat"), F.lit(DEFAULT_LATITUDE))))
    return series.loop_edit(_use(df, params, "loop_min_velocity"), depth="_depth").drop("_depth", "loop_min_velocity")


def _smoothed(df: DataFrame, params: DataFrame, outs: list[str]) -> DataFrame:
    """Gap-filled and filtered temperature and, if asked for, chlorophyll."""
    df = _use(df, params, "chl_slope", "chl_offset", "lpf_time_constant")
    if "chl_final" in outs:
        df = df.withColumn("_chl_adj", F.col("chl_raw") * F.col("chl_slope") + F.col("chl_offset"))
    source = {"in_situ_temp": "temp_raw", "chl_final": "_chl_adj"}
    return recurrence.cast_series_stage(df.drop("chl_slope", "chl_offset"), "seq", [
        recurrence.Series(out, "smooth", [source[out]], ["lpf_time_constant", "dt"]) for out in outs
    ]).drop("_chl_adj", "lpf_time_constant")


def _with_physics(df: DataFrame, params: DataFrame, temp_shift: int) -> DataFrame:
    """Salinity, potential temperature, density, oxygen per mass before its
    filter (``_o2_mass``) and, where the scans have pH, its drift correction."""
    df = series.channel_align(_use(df, params, "align_temp_shift"), "in_situ_temp", "align_temp_shift",
                              temp_shift, order="seq", out="_t_adv")
    # The advanced temperature has no value for the last k scans; those stay NULL.
    df = df.withColumn("_t_adv", F.when(F.col("seq") + F.greatest(F.floor(F.coalesce(
        F.col("align_temp_shift"), F.lit(0.0))), F.lit(0)) <= F.max("seq").over(series.whole_cast()),
        F.col("_t_adv"))).drop("align_temp_shift")
    physics = ("sal_offset", "t68_conversion", "o2_boost_ratio", "ph_drift", "lpf_time_constant")
    df = seawater.with_practical_salinity(_use(df, params, *physics), "cond_final", "_t_adv", "pres_raw",
                                          out="SP", offset=F.col("sal_offset"))
    df = df.withColumn("t68", F.col("temp_raw") * F.col("t68_conversion"))
    df = seawater.with_potential_temperature(df, "SP", "t68", "pres_raw")
    df = seawater.with_density(df, "SP", "t68", "pres_raw")
    df = df.withColumn("_o2_mass", F.try_divide(F.col("o2_aligned") * F.col("o2_boost_ratio"), F.col("rho") / 1000.0))
    if "ph_raw" in df.columns:
        df = df.withColumn("ph_final", F.col("ph_raw") + F.col("ph_drift"))
    return df.drop("sal_offset", "t68_conversion", "o2_boost_ratio", "ph_drift", "_t_adv")


def _finished(df: DataFrame, params: DataFrame, measures: list[str]) -> DataFrame:
    """Filtered oxygen, then wild edit, velocity flag, downcast cut and removal
    of bad values."""
    df = recurrence.cast_series_stage(df, "seq", [
        recurrence.Series("o2_final", "smooth", ["_o2_mass"], ["lpf_time_constant", "dt"])]).drop(
        "_o2_mass", "lpf_time_constant")
    wild = ("wild_std_pass1", "wild_std_pass2", "wild_scans_per_block", "wild_distance_to_mean")
    df = series.wild_edit(_use(df, params, *wild, "qc_velocity"), measures, order="seq").drop(*wild)
    df = series.velocity_qc(df, order="seq").drop("qc_velocity")
    df = series.downcast(df, order="seq")
    return df.withColumns({m: binning.sentinel_to_null(F.col(m)) for m in measures})


def bin_profiles(cleaned: DataFrame, stations: DataFrame, params: DataFrame) -> DataFrame:
    """Cleaned scans -> stored profile rows (one per cast, bin and soak state).
    Binning groups within the cast partitioning; the per-cast columns of the
    station table join the much smaller binned table afterwards."""
    if "bin_size_meters" not in cleaned.columns:
        cleaned = _use(cleaned, params, "bin_size_meters")
    binned = binning.with_bin_depth(binning.bin_scans(cleaned, binning.PROFILE_MEASURES))
    binned = binned.drop("lon").join(stations.select(*CAST_KEY, *PER_CAST), CAST_KEY, "left")
    binned = binned.withColumn("filename", F.concat(F.col("file_key"), F.lit(".hex")))
    return binned.select(*PROFILE_FIELDS, "file_key")


def scan_cleaning(scans: DataFrame, configs: DataFrame | None = None, stations: DataFrame | None = None,
                  params: DataFrame | None = None) -> DataFrame:
    """Calibrated scans of every cruise with a usable config through the whole
    cleaning chain (see module docstring).  With ``stations`` (the per-cast
    station table) the per-cast columns are joined back to the cleaned scans.
    ``params`` may be given instead of ``configs`` when already built."""
    params = parameter_dimension(configs) if params is None else params
    cleaned = clean_scans(scans, params, *longest_shifts(params))
    if stations is None:
        return cleaned
    return cleaned.join(stations.select(*CAST_KEY, *PER_CAST), CAST_KEY, "left")


__all__ = ["CAST_KEY", "bin_profiles", "clean_scans", "longest_shifts", "parameter_dimension",
           "scan_cleaning", "with_parameters"]


def binned_scans(lines: DataFrame, calibrations: DataFrame, configs: DataFrame, logs: DataFrame) -> DataFrame:
    """Raw lines to calibrated downcast scans averaged into pressure bins, per
    cast and soak state, before any cleaning."""
    scans = ingest.calibrate_core(ingest.with_calibration(hx.decoded_scans(lines, keep_header=True), calibrations))
    df = with_parameters(scans, configs, how="inner").withColumn("dt", series.effective_interval(F.col("sample_interval_s")))
    df = ingest.with_times(df.join(ingest.station_table(lines, logs), CAST_KEY, "left"))
    df = series.downcast(series.velocity_qc(series.soak_flag(df)))
    measures = ["temp_raw", "cond_raw", "pres_raw", "ph_raw", "chl_raw"]
    return binning.bin_scans(df, measures, extra_keys=("station_id",)).select(
        "cruise_id", "file_key", "station_id", "dbar_bin", "is_soak", "time_iso", *measures, "lat", "lon", "qc_flag")
