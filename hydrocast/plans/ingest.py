"""Raw lines to the calibrated scan table.

Plan shape: the line table is shuffled once on the cast key (in
``sources.hex``); the per-cruise calibration row is broadcast behind a row-count
bound; per-cast tables (header fields, station enrichment) are joined on the
cast key, which the scan side is already partitioned by, so only the small
side moves.  The oxygen hysteresis recurrence is one grouped Arrow stage on
that same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrocast.functions import seawater, sensors
from hydrocast.operators import recurrence, series
from hydrocast.operators.joins import bounded_broadcast
from hydrocast.operators.stations import coordinate_normalize, station_enrich
from hydrocast.session import CAST_KEY, materialize
from hydrocast.sources import calibration as cal
from hydrocast.sources import hex as hx
from hydrocast.sources.station_log import station_log_scan

DEFAULT_START = "2025-01-01 00:00:00"
OXYGEN_WINDOW_S = 1.0

# Per-cast text and position columns of the scan table besides lat.
STATION_COLUMNS = ["station_name", "sb_cast", "wf_cast", "station_id", "lon"]

SCAN_COLUMNS = [
    "cruise_id", "file_key", "scan_idx", "temp_raw", "cond_raw", "pres_raw", "o2_umol_l", "ph_raw",
    "chl_raw", "time_elapsed", "time_iso", "lat", "lon", "station_name", "sb_cast", "wf_cast",
    "station_id", "sample_interval_s",
]

# What the oxygen of a scan and its cleaning depend on.
OXYGEN_COLUMNS = ["cruise_id", "file_key", "scan_idx", "temp_raw", "cond_raw", "pres_raw", "o2_umol_l", "lat", "sample_interval_s"]


def with_calibration(scans: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Inner join of scans with their cruise's coefficient structs (broadcast
    when the calibration table is within the size bound)."""
    return scans.join(calibration_dimension(calibrations), "cruise_id")


def calibration_dimension(calibrations: DataFrame) -> DataFrame:
    """The per-cruise coefficient table, marked for broadcast behind the size bound."""
    return bounded_broadcast(materialize(cal.calibration_table(calibrations)), calibrations)


def calibrate_core(df: DataFrame) -> DataFrame:
    """temp_raw, pres_raw, cond_raw, ph_raw and chl_raw from raw fields and structs."""
    df = df.withColumns({
        "temp_raw": sensors.temperature_its90("temp_counts", "temperature"),
        "pres_raw": sensors.pressure_dbar("pres_counts", "pres_temp_v", "pressure"),
    })
    return df.withColumns({
        "cond_raw": sensors.conductivity_s_m("cond_hz", "temp_raw", "pres_raw", "conductivity"),
        "ph_raw": sensors.ph_units("ph_v", "temp_raw", "ph"),
        "chl_raw": sensors.chlorophyll_ug_l("chl_v", "chlorophyll"),
    })


_OXYGEN_STAGE = ["_ox_offset", "_ox_h1", "_ox_h2", "_ox_h3", "_ox_window"]


def with_oxygen_corrections(df: DataFrame, window_s: float = OXYGEN_WINDOW_S,
                            extra: list[recurrence.Series] | None = None) -> DataFrame:
    """One grouped Arrow stage per cast adding ``dvdt`` (least-squares slope of
    the raw oxygen volts over +-floor(window_s/2/dt) scans, 0 at the edges) and
    ``o2_v_hyst`` (offset volts with the pressure-history memory removed).

    Only scalar columns cross into Python: the coefficient structs are dropped
    before the stage (the four hysteresis coefficients travel as columns), so
    callers re-attach a struct they still need with a broadcast join.  ``extra``
    adds further recurrences over the same raw scan order to the same stage."""
    df = df.withColumns({
        "_ox_offset": F.col("oxygen.v_offset"), "_ox_h1": F.col("oxygen.h1"),
        "_ox_h2": F.col("oxygen.h2"), "_ox_h3": F.col("oxygen.h3"), "_ox_window": F.lit(float(window_s)),
    })
    df = df.drop(*[c for c in cal.SENSORS if c in df.columns])
    specs = [
        recurrence.Series("dvdt", "slope", ["o2_v"], ["sample_interval_s", "_ox_window"]),
        recurrence.Series("o2_v_hyst", "hysteresis", ["o2_v", "pres_raw"],
                          ["sample_interval_s", "_ox_offset", "_ox_h1", "_ox_h2", "_ox_h3"]),
    ]
    return recurrence.cast_series_stage(df, "scan_idx", specs + list(extra or [])).drop(*_OXYGEN_STAGE)


def with_oxygen(df: DataFrame, calibration: DataFrame, extra: list[recurrence.Series] | None = None) -> DataFrame:
    """o2_umol_l: membrane-oxygen equation with hysteresis and lag corrections;
    the solubility term uses salinity from the uncorrected conductivity,
    temperature and pressure.  ``calibration`` is the per-cruise coefficient
    table (``calibration_dimension``), joined back for the oxygen struct."""
    df = with_oxygen_corrections(df, extra=extra).join(calibration.select("cruise_id", "oxygen"), "cruise_id")
    df = seawater.with_practical_salinity(df, "cond_raw", "temp_raw", "pres_raw", out="_sp_raw")
    df = df.withColumn("_sol_ml", seawater.oxygen_solubility_ml_l("_sp_raw", "temp_raw"))
    ml = sensors.oxygen_ml_l("o2_v_hyst", "dvdt", "temp_raw", "pres_raw", "_sol_ml", "oxygen")
    return df.withColumn("o2_umol_l", ml * sensors.OXYGEN_ML_TO_UMOL).drop("_sp_raw", "_sol_ml", "oxygen")


def cast_stations(casts: DataFrame, logs: DataFrame) -> DataFrame:
    """Per-cast station enrichment (``station_enrich``) of the given cast keys."""
    coords = coordinate_normalize(station_log_scan(logs))
    return materialize(station_enrich(casts.select(*CAST_KEY).distinct(), coords))


def station_table(lines: DataFrame, logs: DataFrame) -> DataFrame:
    """Per-cast station enrichment of every cast file in the raw lines."""
    return cast_stations(hx.cast_file_catalog(lines), logs)


def with_times(df: DataFrame) -> DataFrame:
    """time_elapsed = scan_idx x stamped interval; time_iso from the header
    start, else the logged start, else a fixed default for unlisted casts."""
    start = F.coalesce(F.col("start_time"),
                       F.when(~F.col("listed"), F.lit(DEFAULT_START).cast("timestamp_ntz")),
                       F.col("start_utc"))
    elapsed = F.col("scan_idx") * F.col("sample_interval_s")
    micros = F.round(elapsed * 1_000_000).cast("long")
    return df.withColumns({
        "time_elapsed": elapsed,
        "time_iso": F.timestamp_add("MICROSECOND", micros, start),
    })


_CTM_INPUTS = {"_ctm_dt": None, "_ctm_alpha": "ctm_alpha", "_ctm_tau": "ctm_tau", "_ctm_tc": "lpf_time_constant"}


def calibrated_scans(scans: DataFrame, stations: DataFrame, calibrations: DataFrame,
                     station_columns: bool = True, params: DataFrame | None = None,
                     columns: list[str] | None = None) -> DataFrame:
    """Decoded scans (with the header's start_time and sample_interval_s) to the
    calibrated scan table.  ``stations`` is the per-cast station table
    (``cast_stations``).  Without ``station_columns`` the per-cast text
    columns are left out (a build joins them to the binned rows instead);
    ``columns`` names the only ones to return, at least ``OXYGEN_COLUMNS``.

    The per-cast station table is joined while the scans still carry the
    line table's cast partitioning, so only the station side moves; the
    per-cruise coefficients are broadcast.  Only then does the oxygen stage
    run in Python, on scalar columns.

    With ``params`` (the per-cruise parameter table) the conductivity
    thermal-mass correction, which runs over the same raw scan order, is
    computed in the same grouped stage and returned as ``cond_final``; the
    cleaning chain then skips its own stage for it."""
    calibration = calibration_dimension(calibrations)
    df = calibrate_core(scans.join(calibration, "cruise_id"))
    df = with_times(df.join(stations, CAST_KEY, "left"))
    columns = columns or [c for c in SCAN_COLUMNS if station_columns or c not in STATION_COLUMNS]
    df = df.select(*[c for c in columns if c != "o2_umol_l"], "o2_v", "oxygen")
    if params is None:
        return with_oxygen(df, calibration).select(*columns)
    ctm = params.select("cruise_id", *[F.col(src).alias(name) for name, src in _CTM_INPUTS.items() if src])
    df = df.join(ctm, "cruise_id").withColumn("_ctm_dt", series.effective_interval(F.col("sample_interval_s")))
    extra = [recurrence.Series("cond_final", "thermal_mass", ["cond_raw", "temp_raw"], list(_CTM_INPUTS))]
    return with_oxygen(df, calibration, extra).select(*columns, "cond_final")


def scan_ingest(lines: DataFrame, calibrations: DataFrame, logs: DataFrame) -> DataFrame:
    """The calibrated scan table: every scan of every well-formed cast of a
    cruise with a calibration, in physical units, with position, names, cast
    numbers and time."""
    scans = hx.decoded_scans(lines, keep_header=True)
    return calibrated_scans(scans, station_table(lines, logs), calibrations)
