"""The archive by water mass, and its mean state by region, month and depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrocast.functions.seawater import with_density
from hydrocast.operators.nearby import number

CAST = ["cruise_id", "station_id", "filename"]
CLIMATE_VARIABLES = ["theta", "SP", "o2_final", "ph_final"]


def isopycnal_properties(bins: DataFrame, step: float = 0.5) -> DataFrame:
    """Pressure, depth, temperature, salinity and oxygen of every cast where its
    potential density passes multiples of ``step``.

    Soak bins do not count, and rows of one pressure bin are averaged first.  A
    level is crossed between neighbouring bins if the upper is at or below it
    and the lower above; values are linear in density between the two.  Where
    water overturns a level can be crossed several times: ``n_crossings`` tells,
    and the shallowest one is described."""
    measures = ["depth_m", "theta", "SP", "o2_final"]
    merged = (bins.where(~F.col("is_soak")).groupBy(*CAST, "dbar_bin").agg(*[F.avg(number(m)).alias(m) for m in measures])
              .where(F.col("theta").isNotNull() & (F.col("SP") >= 0)).withColumn("_surface", F.lit(0.0)))
    dense = with_density(merged, "SP", "theta", "_surface", "_rho").withColumn("sigma", F.col("_rho") - 1000.0)
    values = F.struct("sigma", F.col("dbar_bin").alias("dbar"), *measures)
    pairs = dense.select(*CAST, "dbar_bin", values.alias("up")).withColumn(
        "down", F.lead("up").over(Window.partitionBy(*CAST).orderBy("dbar_bin")))
    low, high = F.col("up.sigma"), F.col("down.sigma")
    numbers = F.sequence(F.floor(low / step), F.ceil(high / step))
    crossed = (pairs.where(low < high).withColumn("level", F.explode(F.transform(numbers, lambda n: n * F.lit(float(step)))))
               .where((low <= F.col("level")) & (F.col("level") < high)))
    share = (F.col("level") - low) / (high - low)
    names = ["dbar", *measures]
    at = F.struct(*[(F.col(f"up.{m}") + share * (F.col(f"down.{m}") - F.col(f"up.{m}"))).alias(m) for m in names])
    found = crossed.groupBy(*CAST, "level").agg(F.count(F.lit(1)).alias("n_crossings"), F.min_by(at, "dbar_bin").alias("at"))
    return found.select(*CAST, "level", "n_crossings", *[f"at.{m}" for m in names])


def regional_climatology(bins: DataFrame, cell: float = 5.0, layer: float = 10.0) -> DataFrame:
    """Mean and spread of four measures over all cruises by ``cell`` degrees of
    latitude and longitude, calendar month and pressure layer.

    Good, non-soak bins count.  Each cast is averaged within a layer first, so
    that finely binned casts weigh no more than others."""
    lon = F.col("lon") - 360.0 * F.floor((F.col("lon") + 180.0) / 360.0)
    places = bins.groupBy(*CAST).agg(F.month(F.min("time_iso")).cast("bigint").alias("month"), F.min("lat").alias("lat"), F.min("lon").alias("lon"))
    places = places.select(*CAST, "month", (F.floor(F.col("lat") / cell) * cell).alias("lat_from"), (F.floor(lon / cell) * cell).alias("lon_from"))
    layers = (bins.where(~F.col("is_soak") & (F.col("qc_flag") < 3))
              .withColumn("dbar_from", F.floor(F.col("dbar_bin") / layer) * F.lit(float(layer)))
              .groupBy(*CAST, "dbar_from").agg(*[F.avg(number(v)).alias(v) for v in CLIMATE_VARIABLES]))
    long = layers.join(places, CAST).unpivot(["cruise_id", "lat_from", "lon_from", "month", "dbar_from"], CLIMATE_VARIABLES, "variable", "value")
    key = ["lat_from", "lon_from", "month", "dbar_from", "variable"]
    return long.where("value is not null").groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_casts"), F.count_distinct("cruise_id").alias("n_cruises"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
