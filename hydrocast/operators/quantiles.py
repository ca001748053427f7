"""Exact and approximate quantiles per group without gathering a group.

``percentile`` in Spark is exact but buffers every value of a group in one
task; a hot cruise would then sit in one executor.  ``exact_quantiles``
instead:

1. builds mergeable ``percentile_approx`` sketches per group (map-side
   partial aggregation) and reads a bracket of values around each target
   rank, wide enough that the sketch's rank-error bound guarantees the
   target order statistics lie inside it;
2. counts, in one distributed pass, the values below the bracket and checks
   the guarantee (a group whose bracket misses falls back to its full range,
   so the answer stays exact);
3. collapses the values inside the bracket to (value, multiplicity) and
   ranks only those, so the ordered work is about ``6 n / accuracy`` values
   per group rather than ``n``.

Quantiles interpolate linearly at 0-based position ``(n - 1) * q``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 20_000


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Quantiles within a rank error of ``n / accuracy``, one mergeable sketch per group."""
    v = F.col(value)
    clean = df.where(v.isNotNull() & ~F.isnan(v))
    names = list(probs)
    agg = F.percentile_approx(v, [float(probs[n]) for n in names], accuracy).alias("_q")
    return clean.groupBy(*keys).agg(agg).select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                    accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact linearly interpolated quantiles per group: ``keys`` plus one
    column per entry of ``probs``.  NULL and NaN values are skipped; groups
    without values are absent."""
    eps = 3.0 / accuracy
    names = list(probs)
    v = F.col("_v")
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(v.isNotNull() & ~F.isnan(v))
    lows = [max(0.0, probs[n] - eps) for n in names]
    highs = [min(1.0, probs[n] + eps) for n in names]
    stats = vals.groupBy(*keys).agg(
        F.count("*").alias("_n"), F.min(v).alias("_min"), F.max(v).alias("_max"),
        F.percentile_approx(v, lows + highs, accuracy).alias("_br"))
    n = F.col("_n")
    specs = []
    for i, name in enumerate(names):
        q = float(probs[name])
        pos = (n - 1) * q
        j0 = F.floor(pos)
        lo = F.col("_min") if lows[i] == 0.0 else F.col("_br")[i]
        hi = F.col("_max") if highs[i] == 1.0 else F.col("_br")[len(names) + i]
        specs.append(F.struct(F.lit(name).alias("name"), j0.alias("j0"),
                              F.least(j0 + 1, n - 1).alias("j1"), (pos - j0).alias("frac"),
                              lo.alias("lo"), hi.alias("hi")))
    bands = stats.select(*keys, "_min", "_max", F.explode(F.array(*specs)).alias("b")).select(
        *keys, "_min", "_max", "b.*")
    gk = [*keys, "name"]
    inside = vals.join(bands, keys)
    counts = inside.groupBy(*gk).agg(
        F.sum(F.when(v < F.col("lo"), 1).otherwise(0)).alias("below"),
        F.sum(F.when(v <= F.col("hi"), 1).otherwise(0)).alias("le_hi"))
    ok = (F.col("below") <= F.col("j0")) & (F.col("le_hi") >= F.col("j1") + 1)
    bands = (bands.join(counts, gk)
             .select(*gk, "j0", "j1", "frac",
                     F.when(ok, F.col("lo")).otherwise(F.col("_min")).alias("lo"),
                     F.when(ok, F.col("hi")).otherwise(F.col("_max")).alias("hi"),
                     F.when(ok, F.col("below")).otherwise(F.lit(0)).alias("below")))
    distinct = (vals.join(bands, keys).where(v.between(F.col("lo"), F.col("hi")))
                .groupBy(*gk, "_v", "j0", "j1", "frac", "below").agg(F.count("*").alias("mult")))
    w = Window.partitionBy(*gk).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = distinct.withColumn("last", F.col("below") + F.sum("mult").over(w) - 1)
    first = F.col("last") - F.col("mult") + 1

    def covers(j: str):
        return (first <= F.col(j)) & (F.col(j) <= F.col("last"))

    picked = (ranked.groupBy(*gk)
              .agg(F.max(F.when(covers("j0"), v)).alias("v0"), F.max(F.when(covers("j1"), v)).alias("v1"),
                   F.first("frac").alias("frac"))
              .select(*gk, (F.col("v0") + F.col("frac") * (F.col("v1") - F.col("v0"))).alias("q")))
    return picked.groupBy(*keys).pivot("name", names).agg(F.first("q"))
