"""Ordered per-cast operators expressed with Spark window functions.

Every window is partitioned by the cast key and ordered by a contiguous scan
ordinal (``scan_idx`` from 0, or ``seq`` after loop edit), so the windows
reuse the scan table's cast partitioning and run inside one sort per stage.
Per-cruise parameters arrive as ordinary columns (constant within a cast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hydrocast.session import CAST_KEY

DEFAULT_DT = 0.25
MAX_SHIFT = 2**30 - 1  # scans, beyond any cast


def cast_window(order: str = "scan_idx"):
    return Window.partitionBy(*CAST_KEY).orderBy(order)


def whole_cast():
    return Window.partitionBy(*CAST_KEY)


def effective_interval(stamped: Column) -> Column:
    """Sample interval used by rate-dependent stages.

    The stamped interval if positive; otherwise the median step of the scan
    clock, which is built from that same stamped interval (``scan_idx * dt``)
    and is therefore never positive either; otherwise a quarter second."""
    return F.when(stamped > 0, stamped).otherwise(F.lit(DEFAULT_DT))


def soak_flag(df: DataFrame, p: str = "pres_raw", dt: str = "dt", floor: str = "min_depth_floor",
              vmin: str = "loop_min_velocity", window: str = "soak_window_size",
              order: str = "scan_idx", out: str = "is_soak") -> DataFrame:
    """Flag scans before the first run of N consecutive scans that are below
    the floor and descending faster than vmin (N = window truncated).  The
    first scan never passes; with no such run every scan is soak."""
    w = cast_window(order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    idx = F.col(order)
    rate = (F.col(p) - F.lag(p).over(w)) / F.col(dt)
    passes = F.coalesce((F.col(p) > F.col(floor)) & (rate > F.col(vmin)), F.lit(False))
    n = F.col(window).cast("double")
    n_int = F.when(n >= 0, F.floor(n)).otherwise(F.ceil(n))
    df = df.withColumn("_pass", passes)
    df = df.withColumn("_run", idx - F.max(F.when(~F.col("_pass"), idx)).over(running))
    end = F.min(F.when(F.col("_run") >= n_int, idx - n_int + 1)).over(whole_cast())
    df = df.withColumn("_soak_end", end)
    return (df.withColumn(out, F.col("_soak_end").isNull() | (idx < F.col("_soak_end")))
            .drop("_pass", "_run", "_soak_end"))


def velocity_qc(df: DataFrame, p: str = "pres_raw", dt: str = "dt", threshold: str = "qc_velocity",
                order: str = "scan_idx", out: str = "qc_flag") -> DataFrame:
    """3 where |dp|/dt reaches the threshold, else 1; the first scan and any
    step touching a NULL pressure are 1."""
    rate = F.abs(F.col(p) - F.lag(p).over(cast_window(order))) / F.col(dt)
    return df.withColumn(out, F.when(rate >= F.col(threshold), F.lit(3)).otherwise(F.lit(1)).cast("bigint"))


def downcast(df: DataFrame, p: str = "pres_raw", order: str = "scan_idx") -> DataFrame:
    """Keep scans up to and including the first scan at the cast's maximum
    pressure; casts whose pressures are all NULL give no rows."""
    wall = whole_cast()
    df = df.withColumn("_pmax", F.max(p).over(wall))
    df = df.withColumn("_m", F.min(F.when(F.col(p) == F.col("_pmax"), F.col(order))).over(wall))
    return df.where(F.col(order) <= F.col("_m")).drop("_pmax", "_m")


def channel_align(df: DataFrame, x: str, shift: str, longest: int, order: str = "scan_idx",
                  out: str | None = None) -> DataFrame:
    """Advance ``x`` by the cast's whole-scan shift (negative counts as 0): the
    value k scans later; the last k scans take the cast's last value.

    ``longest`` is the largest shift of any cast.  Offsets of ``lead`` are
    literals, so a shift is made digit by digit, in base 8: seven offsets a
    digit serve all shifts, however many different ones there are."""
    out = out or x
    w, idx = cast_window(order), F.col(order)
    k = F.floor(F.greatest(F.coalesce(F.col(shift).cast("double"), F.lit(0.0)), F.lit(0.0)))
    df = df.withColumns({"_k": F.least(k, F.lit(MAX_SHIFT)).cast("long"), "_last_idx": F.max(idx).over(whole_cast()),
                         "_last_x": F.max_by(F.col(x), idx).over(whole_cast()), "_led": F.col(x)})
    power = 1
    while power <= min(longest, MAX_SHIFT):
        digit, led = F.floor(F.col("_k") / power) % 8, F.col("_led")
        for d in range(1, 8):
            led = F.when(digit == d, F.lead("_led", d * power).over(w)).otherwise(led)
        df = df.withColumn("_led", led)
        power *= 8
    value = F.when(idx + F.col("_k") > F.col("_last_idx"), F.col("_last_x")).otherwise(F.col("_led"))
    return df.withColumn(out, value).drop("_k", "_last_idx", "_last_x", "_led")


def edge_fill(df: DataFrame, x: str, order: str = "scan_idx", out: str | None = None) -> DataFrame:
    """Forward fill, then fill a leading gap from the first later value.
    The backward fill runs as a forward fill over the reversed order, which
    keeps both frames running (linear) instead of ending at the partition end."""
    out = out or x
    fwd = Window.partitionBy(*CAST_KEY).orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, 0)
    back = Window.partitionBy(*CAST_KEY).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_ff", F.last(x, ignorenulls=True).over(fwd))
    df = df.withColumn("_bf", F.last(x, ignorenulls=True).over(back))
    return df.withColumn(out, F.coalesce("_ff", "_bf")).drop("_ff", "_bf")


def gap_interpolate(df: DataFrame, x: str, order: str = "scan_idx", out: str | None = None) -> DataFrame:
    """Linear fill of NULLs by position between the previous and next non-NULL
    values; nearest value beyond the ends; all-NULL stays NULL."""
    out = out or x
    fwd = Window.partitionBy(*CAST_KEY).orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, 0)
    back = Window.partitionBy(*CAST_KEY).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    point = F.when(F.col(x).isNotNull(), F.struct(F.col(order).alias("i"), F.col(x).alias("v")))
    df = df.withColumn("_pt", point)
    df = df.withColumn("_prev", F.last("_pt", ignorenulls=True).over(fwd))
    df = df.withColumn("_next", F.last("_pt", ignorenulls=True).over(back))
    i0, v0, i1, v1 = F.col("_prev.i"), F.col("_prev.v"), F.col("_next.i"), F.col("_next.v")
    interp = v0 + (v1 - v0) * (F.col(order) - i0) / (i1 - i0)
    value = (F.when(F.col(x).isNotNull(), F.col(x))
             .when(F.col("_prev").isNotNull() & F.col("_next").isNotNull(), interp)
             .otherwise(F.coalesce(v0, v1)))
    return df.withColumn(out, value).drop("_pt", "_prev", "_next")


def loop_flag(df: DataFrame, depth: str = "depth", dt: str = "dt", vmin: str = "loop_min_velocity",
              order: str = "scan_idx", out: str = "loop_kept") -> DataFrame:
    """Mark the scans that are neither slow nor a depth reversal, on both legs.

    The down leg runs to the first scan of greatest depth.  A down-leg scan
    passes the speed test when its descent rate reaches vmin and is kept when
    it is also deeper than every earlier down-leg scan that passed; the up leg
    mirrors this.  The first scan has no rate and is always dropped."""
    w = cast_window(order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    idx, d = F.col(order), F.col(depth)
    wall = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)  # in order too, to share a pass with lag
    df = df.withColumns({"_dmax": F.max(d).over(wall), "_above": F.lag(d).over(w)})
    df = df.withColumn("_split", F.min(F.when(d == F.col("_dmax"), idx)).over(wall))
    rate = (d - F.col("_above")) / F.col(dt)
    down = F.col("_split").isNull() | (idx <= F.col("_split"))
    df = df.withColumns({
        "_down_pass": F.coalesce(down & (rate >= F.col(vmin)), F.lit(False)),
        "_up_pass": F.coalesce(~down & (rate <= -F.col(vmin)), F.lit(False)),
    })
    df = df.withColumns({
        "_deepest": F.max(F.when(F.col("_down_pass"), d)).over(before),
        "_shallowest": F.min(F.when(F.col("_up_pass"), d)).over(before),
    })
    keep = ((F.col("_down_pass") & (F.col("_deepest").isNull() | (d > F.col("_deepest"))))
            | (F.col("_up_pass") & (F.col("_shallowest").isNull() | (d < F.col("_shallowest")))))
    return df.withColumn(out, keep).drop("_dmax", "_above", "_split", "_down_pass", "_up_pass", "_deepest", "_shallowest")


def loop_edit(df: DataFrame, depth: str = "depth", dt: str = "dt", vmin: str = "loop_min_velocity",
              order: str = "scan_idx", seq: str = "seq") -> DataFrame:
    """Drop slow scans and depth reversals (``loop_flag``), then number the kept
    scans from 0 in ``seq``."""
    kept = loop_flag(df, depth, dt, vmin, order, "_kept").where("_kept").drop("_kept")
    return kept.withColumn(seq, (F.row_number().over(cast_window(order)) - 1).cast("bigint"))


def _block_mean(x: Column, w: WindowSpec) -> Column:
    """Mean over the block; equal values give exactly that value, which a
    rounded sum would miss."""
    low = F.min(x).over(w)
    return F.when(low == F.max(x).over(w), low).otherwise(F.avg(x).over(w))


def wild_edit(df: DataFrame, measures: list[str], order: str = "scan_idx",
              std1: str = "wild_std_pass1", std2: str = "wild_std_pass2",
              block: str = "wild_scans_per_block", distance: str = "wild_distance_to_mean") -> DataFrame:
    """Blank wild values per block of N scans with a two-pass test.

    Pass 1 sets aside values farther than std1 deviations from the block mean;
    mean and population deviation are recomputed from the rest; a value is
    blanked when it is farther than std2 new deviations and than ``distance``.
    A short last block takes its statistics from the cast's last N scans; a
    cast shorter than N is one block.  A scan of the last N that precedes the
    short block also feeds that block's statistics, so those rows are
    duplicated into a second statistics group and dropped again after."""
    idx = F.col(order)
    n_blk = F.col(block).cast("double")
    n_blk = F.greatest(F.when(n_blk >= 0, F.floor(n_blk)).otherwise(F.ceil(n_blk)), F.lit(1)).cast("long")
    df = df.withColumns({"_nb": n_blk, "_n": F.count(F.lit(1)).over(whole_cast())})
    nb, n = F.col("_nb"), F.col("_n")
    full = F.floor(n / nb) * nb
    tail_id = F.floor(n / nb)
    short = n < nb
    own = F.when(short, F.lit(0)).when(idx < full, F.floor(idx / nb)).otherwise(tail_id)
    also_tail = ~short & (n % nb != 0) & (idx >= n - nb) & (idx < full)
    groups = F.when(also_tail, F.array(own, tail_id)).otherwise(F.array(own))
    df = df.withColumn("_own", own).withColumn("_grp", F.explode(groups))
    wg = Window.partitionBy(*CAST_KEY, "_grp")
    firsts, seconds = {}, {}
    for m in measures:
        x = F.col(m)
        firsts[f"_m1_{m}"] = _block_mean(x, wg)
        firsts[f"_s1_{m}"] = F.stddev_pop(x).over(wg)
    df = df.withColumns(firsts)
    for m in measures:
        x = F.col(m)
        kept = F.when(F.abs(x - F.col(f"_m1_{m}")) <= F.col(std1) * F.col(f"_s1_{m}"), x)
        seconds[f"_m2_{m}"] = _block_mean(kept, wg)
        seconds[f"_s2_{m}"] = F.stddev_pop(kept).over(wg)
    df = df.withColumns(seconds).where(F.col("_grp") == F.col("_own"))
    outs = {}
    for m in measures:
        x = F.col(m)
        dev = F.abs(x - F.col(f"_m2_{m}"))
        blank = (dev > F.col(std2) * F.col(f"_s2_{m}")) & (dev > F.col(distance))
        outs[m] = F.when(F.coalesce(blank, F.lit(False)), F.lit(None).cast("double")).otherwise(x)
    tmp = [c for c in df.columns if c.startswith(("_m1_", "_s1_", "_m2_", "_s2_"))]
    return df.withColumns(outs).drop("_nb", "_n", "_own", "_grp", *tmp)


def edit_audit(df: DataFrame, spikes: dict[str, str], depth: str = "depth") -> DataFrame:
    """Per cast, what each cleaning step would remove: scans dropped by loop
    edit, values blanked by wild edit (``spikes`` maps an output column to the
    measure it counts), and whether every scan is soak.

    The steps only mark scans here, so the scans are read once and counted in
    one aggregate on the cast partitioning."""
    measures = list(spikes.values())
    df = loop_flag(soak_flag(df), depth)
    df = df.withColumns({f"_had_{m}": F.col(m).isNotNull() for m in measures})
    dropped = F.count_if(~F.col("loop_kept"))
    return wild_edit(df, measures).groupBy(*CAST_KEY).agg(
        F.count(F.lit(1)).alias("n_scans"), dropped.alias("n_loop_dropped"),
        (100.0 * dropped / F.count(F.lit(1))).alias("pct_loop_dropped"),
        *[F.count_if(F.col(f"_had_{m}") & F.col(m).isNull()).alias(name) for name, m in spikes.items()],
        F.bool_and("is_soak").alias("all_soak"))
