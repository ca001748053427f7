"""Comparisons between builds, clocks and casts, to review data before it is used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrocast.operators.joins import bounded_broadcast
from hydrocast.operators.quantiles import exact_quantiles
from hydrocast.session import CAST_KEY
from hydrocast.tables import PROFILE_FIELDS

MEASURES = ["rho", "SP", "theta", "o2_final", "ph_final", "chl_final", "in_situ_temp"]
BIN_KEY = ["cruise_id", "station_id", "filename", "dbar_bin", "is_soak"]


def _seconds(stamp: str) -> Column:
    """Seconds since 1970 of a zone-free time, whatever the session's zone."""
    t = F.col(stamp)
    return F.unix_date(t.cast("date")) * F.lit(86400.0) + F.hour(t) * 3600 + F.minute(t) * 60 + F.extract(F.lit("SECOND"), t).cast("double")


def clock_offset(headers: DataFrame, log: DataFrame) -> DataFrame:
    """Per cruise, the median of header start time minus logged UTC start in
    seconds, and the largest distance of a cast from it.

    Casts without a header time or a logged start are left out, and so are
    casts that the log lists more than once, since it is unclear which row is
    theirs."""
    logged = (log.where(F.col("file_key").isNotNull()).groupBy(*CAST_KEY)
              .agg(F.count(F.lit(1)).alias("n"), F.min("start_utc").alias("start_utc"))
              .where((F.col("n") == 1) & F.col("start_utc").isNotNull()))
    offsets = (headers.where(F.col("start_time").isNotNull()).join(logged, CAST_KEY)
               .select("cruise_id", (_seconds("start_time") - _seconds("start_utc")).alias("offset")))
    ends = offsets.groupBy("cruise_id").agg(F.count(F.lit(1)).alias("n_casts"), F.min("offset").alias("lo"),
                                            F.max("offset").alias("hi"))
    median = F.col("median_offset_s")
    return ends.join(exact_quantiles(offsets, ["cruise_id"], "offset", {"median_offset_s": 0.5}), "cruise_id").select(
        "cruise_id", "n_casts", median, F.greatest(F.col("hi") - median, median - F.col("lo")).alias("spread_s"))


def cast_profile_diff(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Per station and pressure bin, the new build's values minus the stored ones.

    Only cruises of the new build are compared.  Rows repeated in full count
    once; other rows of one bin are averaged, with the worst quality flag.
    NaN counts as missing.  Both builds are shuffled together once, by bin."""
    cruises = new.select("cruise_id").distinct()
    stored = stored.join(bounded_broadcast(cruises, cruises), "cruise_id", "left_semi")
    rows = (stored.select(*PROFILE_FIELDS, F.lit(False).alias("is_new"))
            .unionByName(new.select(*PROFILE_FIELDS, F.lit(True).alias("is_new")))
            .withColumns({m: F.when(~F.isnan(m), F.col(m)) for m in MEASURES})
            .withColumn("dbar_bin", F.when(F.col("dbar_bin") == 0, 0.0).otherwise(F.col("dbar_bin"))))  # -0 is 0

    def of(is_new: bool, value: str) -> Column:
        return F.when(F.col("is_new") == is_new, F.col(value))

    both = rows.repartition(*BIN_KEY).distinct().groupBy(*BIN_KEY).agg(
        F.bool_or("is_new").alias("in_new"), F.bool_or(~F.col("is_new")).alias("in_stored"),
        *[F.avg(of(False, m)).alias(f"old_{m}") for m in MEASURES], *[F.avg(of(True, m)).alias(f"new_{m}") for m in MEASURES],
        F.max(of(False, "qc_flag")).alias("qc_stored"), F.max(of(True, "qc_flag")).alias("qc_new"))

    def only(have: str, lack: str) -> Column:
        """Number of measures with a value in one build only."""
        return sum((F.col(f"{have}_{m}").isNotNull() & F.col(f"{lack}_{m}").isNull()).cast("bigint") for m in MEASURES)

    presence = F.when(~F.col("in_stored"), "added").when(~F.col("in_new"), "removed").otherwise("both")
    return both.select(*BIN_KEY, presence.alias("presence"),
                       *[(F.col(f"new_{m}") - F.col(f"old_{m}")).alias(f"d_{m}") for m in MEASURES],
                       only("new", "old").alias("n_gained"), only("old", "new").alias("n_lost"), "qc_stored", "qc_new")
