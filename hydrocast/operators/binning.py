"""Pressure binning of cleaned scans.

A bin is ``rint(p / size) * size`` (round half to even).  Binning is a
grouped aggregate on (cast, bin, soak state) whose grouping keys include the
cast key, so it runs as partial + final hash aggregation on the scan table's
existing cast partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrocast.functions.seawater import depth_from_pressure
from hydrocast.session import CAST_KEY

PROFILE_MEASURES = ["rho", "SP", "theta", "o2_final", "ph_final", "chl_final", "in_situ_temp"]
SENTINEL = -9.99e-29  # the instrument software's bad-value marker


def pressure_bin(p: Column | str, size: Column | str) -> Column:
    p = F.col(p) if isinstance(p, str) else p
    size = F.col(size) if isinstance(size, str) else size
    return F.rint(F.try_divide(p, size)) * size


def sentinel_to_null(c: Column) -> Column:
    """NULL where the value is the bad-value marker or NaN; else unchanged."""
    return F.when(F.isnan(c) | (c == F.lit(SENTINEL)), F.lit(None).cast("double")).otherwise(c)


def bin_scans(df: DataFrame, measures: list[str], size: str = "bin_size_meters",
              p: str = "pres_raw", extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per cast, bin, soak state (and ``extra_keys``) that has a scan:
    the mean of each measure over its non-NULL values, the earliest time, the
    cast's position (``lat``/``lon`` where the scans carry them), the worst
    flag.  Scans with NULL pressure are left out."""
    position = [F.first(c, ignorenulls=True).alias(c) for c in ("lat", "lon") if c in df.columns]
    binned = (df.where(F.col(p).isNotNull())
              .withColumn("dbar_bin", pressure_bin(p, size))
              .groupBy(*CAST_KEY, *extra_keys, "dbar_bin", "is_soak")
              .agg(F.min("time_iso").alias("time_iso"),
                   *[F.avg(m).alias(m) for m in measures],
                   *position,
                   F.max("qc_flag").cast("bigint").alias("qc_flag")))
    return binned


def with_bin_depth(df: DataFrame) -> DataFrame:
    """depth_m of the bin centre at the cast's latitude (UNESCO 1983)."""
    return df.withColumn("depth_m", depth_from_pressure("dbar_bin", "lat"))
