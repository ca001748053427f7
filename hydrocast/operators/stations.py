"""Station-log operators: coordinates, fallback positions, per-cast enrichment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrocast.operators.quantiles import exact_quantiles
from hydrocast.session import CAST_KEY

PLAIN_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
# Degrees, '-', minutes with optional decimals, hemisphere letter; text after it is ignored.
DEGREE_MINUTE = r"^([0-9]+)-([0-9]+(\.[0-9]+)?)([NSEW])"


def _coordinate(text: Column, numeric_column: Column) -> tuple[Column, Column]:
    """(value, invalid) of one coordinate text, given whether its column of
    its log file holds only plain numbers."""
    t = F.trim(text)
    empty = t.isNull() | (t == "")
    deg = F.regexp_extract(t, DEGREE_MINUTE, 1).try_cast("double")
    minutes = F.regexp_extract(t, DEGREE_MINUTE, 2).try_cast("double")
    sign = F.when(F.regexp_extract(t, DEGREE_MINUTE, 4).isin("S", "W"), -1.0).otherwise(1.0)
    dm_ok = t.rlike(DEGREE_MINUTE)
    value = (F.when(empty, F.lit(None).cast("double"))
             .when(numeric_column, t.try_cast("double"))
             .when(dm_ok, sign * (deg + minutes / 60.0)))
    invalid = ~empty & ~numeric_column & ~dm_ok
    return value, invalid


def coordinate_normalize(log_rows: DataFrame) -> DataFrame:
    """Station-log rows (``station_log_scan``) with lat/lon as signed decimal
    degrees.  A column of one log file that holds only plain numbers is read
    as numbers; otherwise each value must be degree-minute text such as
    ``10-30.00N``.  Junk is NULL and flagged invalid; empty is NULL, not invalid."""
    w = Window.partitionBy("log_path")

    def numeric(c: str) -> Column:
        t = F.trim(F.col(c))
        return F.bool_and(t.isNull() | (t == "") | t.rlike(PLAIN_NUMBER)).over(w)

    lat, lat_bad = _coordinate(F.col("lat_text"), F.col("_lat_num"))
    lon, lon_bad = _coordinate(F.col("lon_text"), F.col("_lon_num"))
    return (log_rows.withColumns({"_lat_num": numeric("lat_text"), "_lon_num": numeric("lon_text")})
            .select("cruise_id", "log_path", "row_no", "file_key", lat.alias("lat"), lon.alias("lon"),
                    lat_bad.alias("lat_invalid"), lon_bad.alias("lon_invalid"),
                    "station_name", "sb_cast", "wf_cast", "start_utc"))


def cruise_median_position(coords: DataFrame) -> DataFrame:
    """Per cruise, the exact median of valid latitudes and, separately, of valid
    longitudes (NULL where a cruise has none); repeated log rows count.  No
    task gathers the values of a whole cruise."""
    names = ["median_lat", "median_lon"]
    cruises = coords.select("cruise_id").distinct()
    long = coords.select("cruise_id", F.col("lat").alias(names[0]), F.col("lon").alias(names[1])).unpivot(
        "cruise_id", names, "coord", "v")
    medians = exact_quantiles(long, ["cruise_id", "coord"], "v", {"m": 0.5})
    wide = medians.groupBy("cruise_id").pivot("coord", names).agg(F.first("m"))
    return cruises.join(wide, "cruise_id", "left").select("cruise_id", *names)


def station_enrich(catalog: DataFrame, coords: DataFrame) -> DataFrame:
    """Per cast file: station name, cast numbers, position and station id.

    A cast matches the log row of its cruise with the same file_key (the first
    such row if a key is repeated).  Unlisted casts get 'Unknown', cast
    numbers 0 and the cruise's median position; a logged but invalid
    coordinate is replaced by the median, an empty one stays NULL.  A blank
    name or number in the log counts as 'Unknown' or 0."""
    first = Window.partitionBy("cruise_id", "file_key").orderBy("log_path", "row_no")
    log = (coords.where(F.col("file_key").isNotNull())
           .withColumn("_rk", F.row_number().over(first)).where("_rk = 1").drop("_rk"))
    medians = cruise_median_position(coords)
    df = (catalog.select(*CAST_KEY).join(log, CAST_KEY, "left")
          .join(medians, "cruise_id", "left")
          .withColumn("listed", F.col("log_path").isNotNull()))
    listed = F.col("listed")
    name = F.coalesce("station_name", F.lit("Unknown"))
    wf = F.coalesce("wf_cast", F.lit(0).cast("bigint"))

    def position(c: str) -> Column:
        return (F.when(~listed | F.col(f"{c}_invalid"), F.col(f"median_{c}"))
                .otherwise(F.col(c)))

    return df.select(
        *CAST_KEY, name.alias("station_name"),
        F.coalesce("sb_cast", F.lit(0).cast("bigint")).alias("sb_cast"),
        wf.alias("wf_cast"),
        F.concat(name, F.lit("_Cast"), wf.cast("string")).alias("station_id"),
        position("lat").alias("lat"), position("lon").alias("lon"), "listed",
        F.when(listed, F.col("start_utc")).alias("start_utc"))
