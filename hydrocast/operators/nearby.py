"""Casts compared with other casts near them in space and time.

Positions are points on a sphere, and space is cut into cubes, so there is no
seam at the date line or the poles.  Time is cut into slots.  Casts are joined
by cube and slot, never all with all.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrocast.operators.sections import EARTH_RADIUS_KM, haversine_km

CUBE = ["cx", "cy", "cz"]
DRIFT_VARIABLES = ["SP", "theta", "o2_final", "ph_final"]
SLOT_S = 10 * 86_400  # casts within reach and this many seconds are compared one by one
INSIDE = 0.577  # side of a cube over the reach: any two points of one cube are within reach


def seconds(stamp: Column) -> Column:
    """Seconds since 1970 of a zone-free time."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), stamp) / 1e6


def number(measure: str) -> Column:
    """The measure, NULL where it is not a number."""
    return F.when(~F.isnan(measure), F.col(measure))


def cast_positions(bins: DataFrame, key: list[str]) -> DataFrame:
    """Each cast's first time in seconds (``t``) and smallest position."""
    return bins.groupBy(*key).agg(seconds(F.min("time_iso")).alias("t"), F.min("lat").alias("lat"), F.min("lon").alias("lon"))


def chord_km(km: float) -> float:
    """Straight-line distance between two points ``km`` apart on the sphere."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(km / (2 * EARTH_RADIUS_KM), math.pi / 2))


def with_cube(casts: DataFrame, side_km: float) -> DataFrame:
    """Add the cube (``cx``, ``cy``, ``cz``) that holds each cast's position."""
    lat, lon = F.radians("lat"), F.radians("lon")
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return casts.withColumns({c: F.floor(EARTH_RADIUS_KM * x / side_km) for c, x in zip(CUBE, point, strict=True)})


def around(df: DataFrame, reach: int) -> DataFrame:
    """Each row once per cube up to ``reach`` cubes away, in the cube columns."""
    steps = itertools.product(range(-reach, reach + 1), repeat=3)
    offsets = F.array(*[F.struct(*[F.lit(s).alias(c) for s, c in zip(step, CUBE, strict=True)]) for step in steps])
    return df.withColumn("_step", F.explode(offsets)).withColumns({c: F.col(c) + F.col(f"_step.{c}") for c in CUBE}).drop("_step")


def renamed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select([F.col(c).alias(prefix + c) for c in df.columns])


def predecessors(casts: DataFrame, key: list[str], max_km: float) -> DataFrame:
    """For each cast the latest other one that starts strictly earlier, at most
    ``max_km`` away; ties take the smallest key.  Columns: ``key``, the same
    with ``prev_`` before it, and ``distance_km``.

    A cube is small enough that all its casts are within reach of each other.
    So an earlier cast in a cast's own cube bounds how far back the search must
    go: to the same time slot, but for the first casts of a slot, which go back
    to the slot used before in that cube.  At a mooring with a large part of
    all casts this leaves a few days to look through, however long it has been
    there.  Nothing within reach is left out."""
    chord = max(chord_km(max_km), 1e-3)
    casts = with_cube(casts.where("t is not null and lat is not null and lon is not null"), INSIDE * chord)
    casts = casts.withColumn("slot", F.floor(F.col("t") / SLOT_S))
    cells = casts.groupBy(*CUBE, "slot").agg(F.min("t").alias("first"))
    cells = cells.withColumn("back", F.lag("slot").over(Window.partitionBy(*CUBE).orderBy("slot")))
    other = renamed(cells.select(*CUBE, "slot"), "o_")
    # visited cubes and their visited neighbours, bounded by the size of the sea
    near = renamed(cells.select(*CUBE).distinct(), "c_")
    near = around(near.withColumns({c: F.col(f"c_{c}") for c in CUBE}), math.ceil(1 / INSIDE))
    near = near.join(cells.select(*CUBE).distinct(), CUBE).select(*[F.col(c).alias(f"o_{c}") for c in CUBE], *[F.col(f"c_{c}").alias(c) for c in CUBE])
    reachable = (cells.join(near, CUBE).join(other, [f"o_{c}" for c in CUBE])
                 .where((F.col("o_slot") <= F.col("slot")) & (F.col("back").isNull() | (F.col("o_slot") >= F.col("back")))))
    search = (casts.join(reachable, [*CUBE, "slot"])
              .where((F.col("o_slot") == F.col("slot")) | (F.col("t") == F.col("first"))))
    far = haversine_km(F.col("lat"), F.col("lon"), F.col("o_lat"), F.col("o_lon"))
    found = (search.join(renamed(casts, "o_"), [*[f"o_{c}" for c in CUBE], "o_slot"])
             .where(F.col("o_t") < F.col("t")).withColumn("distance_km", far).where(F.col("distance_km") <= max_km))
    names = [F.col(f"o_{k}").alias(f"prev_{k}") for k in key]
    latest = F.min_by(F.struct(*names, "distance_km"), F.struct(-F.col("o_t"), *[f"o_{k}" for k in key]))
    return found.groupBy(*key).agg(latest.alias("p")).select(*key, "p.*")


def repeat_cast_drift(bins: DataFrame, max_km: float = 50.0, min_dbar: float = 200.0) -> DataFrame:
    """Each cast's deep water against that of the latest earlier cast nearby, of
    any cruise: the mean difference of four measures over shared pressure bins.

    Deep water hardly changes, so a steady difference shows sensor drift, which
    the cruise's offsets should correct.  Only good, non-soak bins from
    ``min_dbar`` on count, and casts without any are left out."""
    key = ["cruise_id", "filename"]
    deep = (bins.where(~F.col("is_soak") & (F.col("qc_flag") < 3) & (F.col("dbar_bin") >= min_dbar))
            .groupBy(*key, "dbar_bin").agg(*[F.avg(number(v)).alias(v) for v in DRIFT_VARIABLES]))
    casts = cast_positions(bins, key).join(deep.select(*key).distinct(), key, "left_semi")
    pairs = predecessors(casts, key, max_km)
    before = renamed(deep, "prev_").withColumnRenamed("prev_dbar_bin", "dbar_bin")
    shared = pairs.join(deep, key).join(before, ["prev_cruise_id", "prev_filename", "dbar_bin"], "left")
    difference = {v: F.col(v) - F.col(f"prev_{v}") for v in DRIFT_VARIABLES}
    means = shared.groupBy(*key, "prev_cruise_id", "prev_filename", "distance_km").agg(
        *[F.struct(F.count(d).alias("n"), F.avg(d).alias("mean")).alias(f"d_{v}") for v, d in difference.items()])
    rows = F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(f"d_{v}").alias("d")) for v in DRIFT_VARIABLES]))
    return means.withColumn("r", rows).select(*key, "r.variable", "prev_cruise_id", "prev_filename", "distance_km",
                                              F.col("r.d.n").alias("n_bins"), F.col("r.d.mean").alias("mean_diff"))


def duplicate_casts(stored: DataFrame, new: DataFrame, max_s: float = 60.0, max_km: float = 1.0) -> DataFrame:
    """Pairs of casts that start within ``max_s`` seconds and ``max_km`` of each
    other once the new build has replaced its cruises in the stored one, with
    how much their temperatures differ.

    A renamed cruise directory or a copied raw file leaves such pairs, with a
    difference near 0.  Each pair is named once, in order of its keys."""
    key = ["cruise_id", "station_id", "filename"]
    rows = stored.join(new.select("cruise_id").distinct(), "cruise_id", "left_anti").unionByName(new)
    side, span = max(chord_km(max_km) * 1.001, 1e-3), max(max_s, 1.0)
    casts = with_cube(cast_positions(rows, key), side).withColumn("slot", F.floor(F.col("t") / span))
    probes = around(casts, 1).withColumn("slot", F.explode(F.array(*[F.col("slot") + i for i in (-1, 0, 1)])))
    later = F.struct(*[F.col(f"dup_{k}").alias(k) for k in key]) > F.struct(*key)
    others = renamed(casts, "dup_").withColumnsRenamed({f"dup_{c}": c for c in [*CUBE, "slot"]})
    pairs = probes.join(others, [*CUBE, "slot"]).where(
        later & (F.abs(F.col("t") - F.col("dup_t")) <= max_s)
        & (haversine_km(F.col("lat"), F.col("lon"), F.col("dup_lat"), F.col("dup_lon")) <= max_km))
    pairs = pairs.select(*key, *[f"dup_{k}" for k in key])
    theta = rows.where(~F.col("is_soak")).groupBy(*key, "dbar_bin").agg(F.avg(number("theta")).alias("theta")).where("theta is not null")
    copy = renamed(theta, "dup_").withColumnRenamed("dup_dbar_bin", "dbar_bin")
    shared = pairs.join(theta, key).join(copy, [*[f"dup_{k}" for k in key], "dbar_bin"])
    apart = F.abs(F.col("theta") - F.col("dup_theta"))
    counted = shared.groupBy(*pairs.columns).agg(F.count(F.lit(1)).alias("n_bins"), F.avg(apart).alias("mean_abs_dtheta"))
    return pairs.join(counted, pairs.columns, "left").fillna(0, ["n_bins"])
