"""Read-side analytics over stored binned profiles (``profile_bins``).

Every function takes the profile table (or a selection of it) and returns a
DataFrame; station filters are optional, so one plan answers the question for
all stations of all cruises at once.  Per-station reductions are hash
aggregates (``min_by`` over an ordering struct) rather than windows, so a
station id shared by many casts (``Unknown_Cast0``) is reduced map-side and
never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrocast.functions.seawater import T68_FACTOR, metabolic_index, oxygen_solubility_umol_kg
from hydrocast.operators.ranking import group_rank, rank_in_slices, slice_offsets
from hydrocast.tables import PROFILE_FIELDS

STATION = ["cruise_id", "station_id"]
# Bin order within a station; the remaining columns only make ties deterministic.
BIN_ORDER = ["dbar_bin", "time_iso", "filename", "is_soak", "depth_m", "qc_flag", "rho", "SP", "theta",
             "o2_final", "ph_final", "chl_final", "in_situ_temp", "lat", "lon", "station_name",
             "sb_cast", "wf_cast"]
SERIES_VARIABLES = ["theta", "in_situ_temp", "SP", "o2_final", "ph_final", "chl_final"]
RANGE_VARIABLES = ["ph_final", "o2_final", "SP", "in_situ_temp", "chl_final"]
PAGE_SIZE = 15
MLD_THRESHOLD = 0.03  # sigma increase over the shallowest bin that marks the mixed-layer base


BIN_KEYS = ["dbar_bin", "time_iso", "filename"]


def bin_order(*values: str) -> Column:
    """Ordering struct for "first row of a station by bin": bin, time, file
    name, then the given value columns as final tie-breakers, so a reduction
    reads only the columns it returns (``min_by(x, bin_order(x))``)."""
    return F.struct(*[F.col(c) for c in [*BIN_KEYS, *values]])


def profile_table_scan(bins: DataFrame, cruises: list[str] | None = None) -> DataFrame:
    """Stored bins of the chosen cruises only (all when ``cruises`` is None).
    The filter is on the partition column, so a partitioned store reads only
    those cruises' directories."""
    df = bins.select(*PROFILE_FIELDS)
    return df if cruises is None else df.where(F.col("cruise_id").isin(list(cruises)))


def select_bins(bins: DataFrame, cruise_id: str | None = None, station_id: str | None = None,
                lo: float = 0.0, hi: float = 600.0, filter_qc: bool = False,
                show_soak: bool = False) -> DataFrame:
    """Bins of the chosen stations within an inclusive dbar range; optionally
    only good flags (qc_flag < 3); soak bins hidden unless ``show_soak``."""
    cond = F.col("dbar_bin").between(F.lit(float(lo)), F.lit(float(hi)))
    if cruise_id is not None:
        cond = cond & (F.col("cruise_id") == cruise_id)
    if station_id is not None:
        cond = cond & (F.col("station_id") == station_id)
    if filter_qc:
        cond = cond & (F.col("qc_flag") < 3)
    if not show_soak:
        cond = cond & ~F.col("is_soak")
    return bins.select(*PROFILE_FIELDS).where(cond)


def _ranked(sel: DataFrame, pages: tuple[int, int] | None = None) -> DataFrame:
    """row_rank of the selection by bin, then time, then file name; of pages
    ``(first, last)`` only, if given.

    A station id that unlisted casts share can hold a large part of the table.
    Its rows are numbered by pressure bin and day, whose counts say where each
    slice starts; slices that no wanted page touches are not sorted."""
    sel = sel.withColumn("_day", F.to_date("time_iso"))
    slices = ["dbar_bin", "_day"]
    offsets = slice_offsets(sel, STATION, slices)
    if pages is not None:
        first, last = pages
        offsets = offsets.where((F.col("_before") < last * PAGE_SIZE) & (F.col("_before") + F.col("_n") > (first - 1) * PAGE_SIZE))
    return rank_in_slices(sel, offsets, STATION, slices, BIN_ORDER).drop("_day")


def profile_select(bins: DataFrame, **params) -> DataFrame:
    """``select_bins`` plus row_rank: position within its station by bin, then
    time, then file name."""
    return _ranked(select_bins(bins, **params))


def clip_chlorophyll(c: Column) -> Column:
    """Negative chlorophyll becomes 0; NULL stays NULL."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def chlorophyll_clip(sel: DataFrame) -> DataFrame:
    return sel.select("cruise_id", "station_id", "filename", "dbar_bin", "time_iso",
                      clip_chlorophyll(F.col("chl_final")).alias("chl_final"))


def ts_diagram(sel: DataFrame) -> DataFrame:
    """Density anomaly (in-situ rho - 1000), salinity, potential temperature, depth."""
    return sel.select("cruise_id", "station_id", "filename", "dbar_bin", "time_iso",
                      (F.col("rho") - 1000.0).alias("sigma"), "SP", "theta", "depth_m")


def saturation_o2(sal: Column, theta68: Column) -> Column:
    """Oxygen solubility at salinity and potential temperature (umol/kg)."""
    pt = theta68 / T68_FACTOR
    return oxygen_solubility_umol_kg(sal, T68_FACTOR * pt)


def oxygen_utilization(sel: DataFrame) -> DataFrame:
    """Oxygen saturation and apparent oxygen utilization (sat - observed)."""
    sat = saturation_o2(F.col("SP"), F.col("theta"))
    return (sel.withColumn("sat_o2", sat)
            .select("cruise_id", "station_id", "filename", "dbar_bin", "time_iso", "depth_m", "sat_o2",
                    "o2_final", (F.col("sat_o2") - F.col("o2_final")).alias("AOU")))


def metabolic(sel: DataFrame) -> DataFrame:
    """Metabolic index phi and whether it falls below 1."""
    phi = metabolic_index(F.col("o2_final"), F.col("theta"))
    return (sel.withColumn("phi", phi)
            .select("cruise_id", "station_id", "filename", "dbar_bin", "time_iso", "depth_m", "phi",
                    (F.col("phi") < 1).alias("below_one")))


def mixed_layer_depth(sel: DataFrame) -> DataFrame:
    """Per station, depth of the first selected bin whose sigma exceeds the
    shallowest selected bin's sigma by more than the threshold."""
    df = sel.withColumns({"_sigma": F.col("rho") - 1000.0, "_ord": bin_order("rho", "depth_m")})
    first = df.groupBy(*STATION).agg(F.min_by("_sigma", "_ord").alias("_s0"))
    crossed = (df.join(first, STATION)
               .where(F.col("_sigma") - F.col("_s0") > MLD_THRESHOLD)
               .groupBy(*STATION).agg(F.min_by("depth_m", "_ord").alias("mld_m")))
    return first.join(crossed, STATION, "left").select(*STATION, "mld_m")


def profile_series(sel: DataFrame) -> DataFrame:
    """Long form: one row per selected bin and variable (chlorophyll clipped)."""
    df = sel.withColumn("chl_final", clip_chlorophyll(F.col("chl_final")))
    return df.unpivot(["cruise_id", "station_id", "filename", "dbar_bin", "depth_m", "time_iso"],
                      SERIES_VARIABLES, "variable", "value")


def profile_page(bins: DataFrame, page: int | None = None, **params) -> DataFrame:
    """The selection of each station in pages of fifteen rows: all pages, or
    page ``page`` (from 1) of each station, for which only the rows around that
    page are sorted.  ``params`` as in ``select_bins``."""
    ranked = _ranked(select_bins(bins, **params), None if page is None else (page, page))
    pages = ranked.select("cruise_id", "station_id", "filename", "dbar_bin", "time_iso", "depth_m", "SP",
                         "theta", "rho", "o2_final", "ph_final", "chl_final", "in_situ_temp", "qc_flag",
                         "row_rank", (F.floor((F.col("row_rank") - 1) / PAGE_SIZE) + 1).cast("bigint").alias("page"))
    return pages if page is None else pages.where(F.col("page") == page)


def variable_ranges(sel: DataFrame) -> DataFrame:
    """Display range per station and variable: padded by 5 % of the span
    (+-1 when constant, 0..1 when empty) for five measures; depth unpadded."""
    df = sel.withColumn("chl_final", clip_chlorophyll(F.col("chl_final")))
    long = df.unpivot(STATION, [*RANGE_VARIABLES, "depth_m"], "variable", "value")
    agg = long.groupBy(*STATION, "variable").agg(F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    m, big_m, is_depth = F.col("vmin"), F.col("vmax"), F.col("variable") == "depth_m"
    span = big_m - m
    lo = (F.when(is_depth, m).when(m.isNull(), F.lit(0.0)).when(span == 0, m - 1.0).otherwise(m - 0.05 * span))
    hi = (F.when(is_depth, big_m).when(m.isNull(), F.lit(1.0)).when(span == 0, m + 1.0)
          .otherwise(big_m + 0.05 * span))
    return agg.select(*STATION, "variable", lo.alias("lo"), hi.alias("hi"))


def cruise_summary(bins: DataFrame) -> DataFrame:
    """Per cruise and station cast, over all bins (soak included): smallest
    position, first time, deepest bin (1 decimal) and percent of good bins;
    start_rank orders the casts of a cruise by start time."""
    keys = ["cruise_id", "station_id", "wf_cast", "sb_cast"]
    agg = bins.groupBy(*keys).agg(
        F.min("lat").alias("lat"), F.min("lon").alias("lon"), F.min("time_iso").alias("start_time"),
        F.max("depth_m").alias("_maxd"),
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("qc_flag") == 1).alias("_good"))
    summary = agg.select(
        *keys, "lat", "lon", "start_time",
        F.round("_maxd", 1).cast("decimal(10,1)").alias("max_depth_m"),
        F.round(100.0 * F.col("_good") / F.col("_n"), 1).alias("health_pct"))
    # A cruise can hold very many station casts, so the rank is distributed.
    return group_rank(summary, ["cruise_id"], ["start_time", "station_id", "wf_cast", "sb_cast"], "start_rank")


def cruise_list(bins: DataFrame) -> DataFrame:
    return bins.select("cruise_id").distinct()


def station_list(bins: DataFrame) -> DataFrame:
    """Distinct stations with the integer of the last run of digits in the id
    (0 when there is none), the key stations are shown by."""
    digits = F.regexp_extract("station_id", r"([0-9]+)[^0-9]*$", 1)
    key = F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("bigint")).cast("bigint")
    return bins.select(*STATION).distinct().withColumn("sort_key", key)


def station_positions(bins: DataFrame, selected: str | None = None) -> DataFrame:
    """Distinct station positions, the chosen station marked."""
    mark = F.lit(False) if selected is None else F.coalesce(F.col("station_id") == selected, F.lit(False))
    return bins.select("cruise_id", "station_id", "lat", "lon").distinct().withColumn("is_selected", mark)


def export_columns(sel: DataFrame) -> DataFrame:
    """Profile columns plus sigma, oxygen saturation, AOU and metabolic index,
    chlorophyll clipped, as exported for download."""
    df = sel.select(*PROFILE_FIELDS).withColumn("chl_final", clip_chlorophyll(F.col("chl_final")))
    df = df.withColumns({"sigma": F.col("rho") - 1000.0, "sat_o2": saturation_o2(F.col("SP"), F.col("theta"))})
    return df.withColumns({"AOU": F.col("sat_o2") - F.col("o2_final"),
                           "phi": metabolic_index(F.col("o2_final"), F.col("theta"))})
