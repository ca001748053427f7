"""The oxygen advance that makes the way down and the way up agree.

The oxygen sensor answers late, so at one pressure it shows older water on
both ways, and the two differ.  Advancing its series by the right number of
scans brings them together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrocast.session import CAST_KEY


def leg_differences(p: np.ndarray, v: np.ndarray, max_shift: int, min_dbar: float) -> tuple[int, np.ndarray]:
    """(number of pressure bins on both legs, sum over them of the squared
    difference of mean volts, for each shift from 0 to ``max_shift``).

    Every shift uses the same scans: those that have a value ``max_shift`` later."""
    n = len(p) - max_shift
    if n <= 0 or np.isnan(p).all():
        return 0, np.zeros(max_shift + 1)
    deepest = int(np.nanargmax(p))
    scans = np.flatnonzero(p[:n] >= min_dbar)
    bins, place = np.unique(np.rint(p[scans]), return_inverse=True)
    place = place + len(bins) * (scans > deepest)
    count = np.bincount(place, minlength=2 * len(bins)).reshape(2, -1)
    both = (count > 0).all(axis=0)
    total = np.empty(max_shift + 1)
    for k in range(max_shift + 1):
        down, up = (np.bincount(place, v[scans + k], 2 * len(bins)).reshape(2, -1)[:, both] / count[:, both])
        total[k] = ((down - up) ** 2).sum()
    return int(both.sum()), total


def oxygen_lag_fit(scans: DataFrame, max_shift: int = 40, min_dbar: float = 10.0) -> DataFrame:
    """Per cruise and shift, the root mean square difference in volts between
    the legs over the pressure bins of all its casts, and which shift is best.

    ``scans`` holds the cast key, ``scan_idx``, ``pres_raw`` and ``o2_v``.  One
    cast is one group; only sums per cast and shift leave its task."""
    def fit(cast: pa.Table) -> pa.Table:
        cast = cast.sort_by("scan_idx")
        p, v = (cast.column(c).to_numpy().astype(float) for c in ("pres_raw", "o2_v"))
        n, total = leg_differences(p, v, max_shift, min_dbar)
        shifts = np.arange(max_shift + 1 if n else 0)
        return pa.table({"cruise_id": pa.array([cast.column("cruise_id")[0].as_py()] * len(shifts), pa.string()),
                         "shift": pa.array(shifts, pa.int64()), "n": pa.array([n] * len(shifts), pa.int64()), "total": total[:len(shifts)]})

    sums = (scans.select(*CAST_KEY, "scan_idx", "pres_raw", "o2_v").groupBy(*CAST_KEY)
            .applyInArrow(fit, "cruise_id string, shift long, n long, total double")
            .groupBy("cruise_id", "shift").agg(F.sum("n").alias("n_bins"), F.sum("total").alias("total"))
            .withColumn("mismatch_v", F.sqrt(F.col("total") / F.col("n_bins"))))
    best = sums.groupBy("cruise_id").agg(F.min_by("shift", F.struct("mismatch_v", "shift")).alias("_best"))
    return sums.join(best, "cruise_id").select("cruise_id", "shift", "n_bins", "mismatch_v", (F.col("shift") == F.col("_best")).alias("best"))
