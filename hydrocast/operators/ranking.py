"""Row numbering and running sums within groups that stay distributed for hot groups.

``row_number().over(Window.partitionBy(g).orderBy(o))`` sorts a whole group
in one task.  Stored profiles merge every unlisted cast of a cruise into one
station id, so one group can hold a large share of a table.  ``group_rank``
instead range-partitions on (group, order), numbers rows inside each
(partition, group) piece, and adds the count of the group's rows in earlier
partitions: the same numbering, with no piece larger than a partition.

Where two columns cut every group into small slices that follow the order,
``slice_offsets`` and ``rank_in_slices`` number rows by counts alone: nothing is
sampled or stored on the way, and rows of unwanted slices are never sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrocast.session import materialize


def _range_pieces(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows range-partitioned on ``keys`` with their partition number in
    ``_pid``, checkpointed: the range bounds come from sampling, so a second
    evaluation could split the rows differently; the pieces and their offsets
    must both see the same split."""
    return materialize(df.repartitionByRange(*keys).withColumn("_pid", F.spark_partition_id()))


def group_rank(df: DataFrame, group: list[str], order: list[str], out: str = "row_rank") -> DataFrame:
    """Add ``out`` = 1-based position of each row within its group, ordered by
    ``order`` (ascending, NULLs first)."""
    keys = [*group, *order]
    parts = _range_pieces(df, keys)
    piece = Window.partitionBy("_pid", *group)
    local = parts.withColumns({
        "_local": F.row_number().over(piece.orderBy(*order)),
        "_piece_n": F.count(F.lit(1)).over(piece),
    })
    sizes = local.groupBy("_pid", *group).agg(F.first("_piece_n").alias("_piece_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", *group, F.coalesce(F.sum("_piece_n").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, ["_pid", *group], "left")
    return (joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local", "_piece_n", "_offset"))


def slice_offsets(df: DataFrame, group: list[str], slices: list[str]) -> DataFrame:
    """For every slice of every group, ``_before``: how many of the group's
    rows lie in earlier slices, and ``_n``: how many in this one.

    ``slices`` names two columns, coarse then fine, that follow the order of the
    rows.  Only counts are ordered: those of a group's coarse slices, and those
    of the fine slices within one coarse slice."""
    coarse, fine = slices
    counts = df.groupBy(*group, *slices).agg(F.count(F.lit(1)).alias("_n"))
    within = Window.partitionBy(*group, coarse)
    earlier = within.orderBy(fine).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_fine", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    sums = df.groupBy(*group, coarse).agg(F.count(F.lit(1)).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy(coarse).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_coarse", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    return counts.join(sums, [*group, coarse]).withColumn("_before", F.col("_fine") + F.col("_coarse")).drop("_fine", "_coarse")


def rank_in_slices(df: DataFrame, offsets: DataFrame, group: list[str], slices: list[str], order: list[str],
                   out: str = "row_rank") -> DataFrame:
    """Rows of the slices in ``offsets`` (``slice_offsets``, or part of it) with
    their position in the whole group: only rows of one slice are sorted
    together.  Group and slice columns must not be NULL."""
    rows = df.join(offsets, [*group, *slices])
    local = F.row_number().over(Window.partitionBy(*group, *slices).orderBy(*order))
    return rows.withColumn(out, (F.col("_before") + local).cast("bigint")).drop("_before", "_n")


def group_cumsum(df: DataFrame, group: list[str], order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out`` = running sum of ``value`` within each group in ``order``
    (ascending; the order must be unique within a group).

    Like ``group_rank``: rows are range-partitioned on (group, order), summed
    within each (partition, group) piece, and each piece adds the totals of the
    group's pieces in earlier partitions, so no group is gathered in one task."""
    keys = [*group, *order]
    parts = _range_pieces(df, keys)
    piece = Window.partitionBy("_pid", *group)
    running = piece.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = parts.withColumns({
        "_local": F.sum(F.coalesce(F.col(value), F.lit(0.0))).over(running),
        "_piece_sum": F.sum(F.coalesce(F.col(value), F.lit(0.0))).over(piece),
    })
    sums = local.groupBy("_pid", *group).agg(F.first("_piece_sum").alias("_piece_sum"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_pid", *group, F.coalesce(F.sum("_piece_sum").over(before), F.lit(0.0)).alias("_offset"))
    joined = local.join(offsets, ["_pid", *group], "left")
    return (joined.withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_local", "_piece_sum", "_offset"))
