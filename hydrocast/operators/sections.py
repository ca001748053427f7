"""Vertical sections along a cruise track.

Stations are placed by along-track distance; each station's bins become
(distance, depth, value) points for seven variables; the points are
interpolated onto a 300 x 200 node grid per cruise and variable; density
contours are traced over the gridded sigma as line segments.

Gridding uses two one-dimensional linear passes (each station's profile onto
the grid depths, then each grid depth across neighbouring stations), which
is exact for fields linear in each direction and never extrapolates beyond
the stations' depth ranges.  Both passes are ``lead`` windows over small
ordered sets (one station's distinct depths; one depth's stations) followed
by ``explode(sequence)`` over the nodes each interval covers.  Rows are dealt
by (cruise, variable, grid column) for the first pass and by (cruise,
variable, grid depth) for the second, into ``spark.sql.shuffle.partitions``
tasks each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrocast.operators.profiles import BIN_ORDER, bin_order, select_bins
from hydrocast.operators.quantiles import approx_quantiles, exact_quantiles
from hydrocast.operators.ranking import group_cumsum, group_rank
from hydrocast.session import materialize

EARTH_RADIUS_KM = 6371.0
SECTION_VARIABLES = ["theta", "in_situ_temp", "SP", "sigma", "o2_final", "ph_final", "chl_final"]
MIN_POINTS = 10
GRID_NX, GRID_NY = 300, 200
LEVEL_STEP = 0.5
MARKER_FRACTION = 0.02


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(a))


def section_selection(bins: DataFrame, cruise_id: str | None = None, lo: float = 0.0, hi: float = 600.0,
                      filter_qc: bool = False) -> DataFrame:
    """Non-soak bins in the dbar range, of one cruise or all (good flags only
    on request)."""
    return select_bins(bins, cruise_id, lo=lo, hi=hi, filter_qc=filter_qc, show_soak=False)


def track_distance(sel: DataFrame) -> DataFrame:
    """Stations of each cruise in order of first time (ties by id), positioned
    at their first bin, with great-circle legs summed from 0 km.

    A cruise can hold very many stations (a mooring's casts), so ordering,
    predecessor lookup and the running sum are all distributed: stations are
    ranked by range partitioning, each joins its predecessor on (cruise,
    order - 1), and the legs are summed per partition plus offsets."""
    stations = sel.groupBy("cruise_id", "station_id").agg(
        F.min("time_iso").alias("_t0"),
        F.min_by(F.struct("lat", "lon"), bin_order("lat", "lon")).alias("_pos"))
    stations = stations.select("cruise_id", "station_id", "_t0", F.col("_pos.lat").alias("lat"),
                               F.col("_pos.lon").alias("lon"))
    ranked = group_rank(stations, ["cruise_id"], ["_t0", "station_id"], "station_order")
    prev = ranked.select("cruise_id", (F.col("station_order") + 1).alias("station_order"),
                         F.col("lat").alias("_plat"), F.col("lon").alias("_plon"))
    legs = ranked.join(prev, ["cruise_id", "station_order"], "left").withColumn(
        "_leg", F.coalesce(haversine_km(F.col("_plat"), F.col("_plon"), F.col("lat"), F.col("lon")), F.lit(0.0)))
    summed = group_cumsum(legs, ["cruise_id"], ["station_order"], "_leg", "dist_km")
    return summed.select("cruise_id", "station_id", "station_order", "lat", "lon", "dist_km")


def section_points(sel: DataFrame, track: DataFrame) -> DataFrame:
    """Selected bins as (dist_km, depth_m, value) points per variable, for
    (cruise, variable) pairs with at least ten complete points."""
    df = sel.join(track.select("cruise_id", "station_id", "dist_km"), ["cruise_id", "station_id"])
    df = df.withColumn("sigma", F.col("rho") - 1000.0)
    long = df.unpivot(["cruise_id", "station_id", "filename", "dbar_bin", "time_iso", "dist_km", "depth_m"],
                      SECTION_VARIABLES, "variable", "value")
    long = long.where(F.col("dist_km").isNotNull() & F.col("depth_m").isNotNull() & F.col("value").isNotNull())
    enough = (long.groupBy("cruise_id", "variable").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") >= MIN_POINTS).select("cruise_id", "variable"))
    return long.join(enough, ["cruise_id", "variable"], "left_semi").select(
        "cruise_id", "variable", "station_id", "filename", "dbar_bin", "time_iso", "dist_km", "depth_m", "value")


def robust_range(points: DataFrame) -> DataFrame:
    """Exact 2nd and 98th percentiles of each cruise's section values."""
    return exact_quantiles(points, ["cruise_id", "variable"], "value", {"p02": 0.02, "p98": 0.98})


def robust_range_approx(points: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """The same percentiles from mergeable sketches, rank error <= n / accuracy."""
    return approx_quantiles(points, ["cruise_id", "variable"], "value", {"p02": 0.02, "p98": 0.98}, accuracy)


def section_extent(points: DataFrame) -> DataFrame:
    return points.groupBy("cruise_id", "variable").agg(
        F.min("dist_km").alias("xmin"), F.max("dist_km").alias("xmax"),
        F.min("depth_m").alias("ymin"), F.max("depth_m").alias("ymax"))


def _node(i: Column, lo: Column, hi: Column, n: int) -> Column:
    """Position of grid node ``i`` of ``n`` evenly spaced ones; both ends are exact."""
    return F.when(i == n - 1, hi).otherwise(lo + i * ((hi - lo) / (n - 1)))


def _first_node(pos: Column, lo: Column, hi: Column, n: int) -> Column:
    """Index of the first grid node at or after ``pos``; ``n`` if there is none."""
    near = F.least(F.greatest(F.ceil((pos - lo) / ((hi - lo) / (n - 1))), F.lit(0)), F.lit(n)).cast("int")
    # the division can round across a node
    return (F.when((near > 0) & (_node(near - 1, lo, hi, n) >= pos), near - 1)
            .when((near < n) & (_node(near, lo, hi, n) < pos), near + 1).otherwise(near))


def _interpolate_axis(df: DataFrame, group: list[str], pos: str, lo: str, hi: str, n: int, out_idx: str) -> DataFrame:
    """Linear interpolation of ``v`` along ``pos`` onto grid nodes, per group.

    Only the first and the last point between two nodes can be a node's
    neighbour, so those two are kept (a hash aggregate) and the ordered window
    of a group holds at most ``2 n`` points, however many it had.  Plain numbers
    are aggregated, as structs would have all rows sorted first."""
    lo_, hi_ = F.col(lo), F.col(hi)
    ends = (df.withColumn("_next", _first_node(F.col(pos), lo_, hi_, n)).groupBy(*group, "_next")
            .agg(F.min(pos).alias("_pa"), F.min_by("v", pos).alias("_va"), F.max(pos).alias("_pb"), F.max_by("v", pos).alias("_vb")))
    both = F.array(F.struct(F.col("_pa").alias(pos), F.col("_va").alias("v")), F.struct(F.col("_pb").alias(pos), F.col("_vb").alias("v")))
    df = ends.select(*group, "_next", F.explode(F.array_distinct(both)).alias("_p")).select(
        *group, "_next", f"_p.{pos}", "_p.v")
    w = Window.partitionBy(*group).orderBy(pos)
    df = df.withColumns({"_p1": F.lead(pos).over(w), "_v1": F.lead("v").over(w), "_next1": F.lead("_next").over(w)})
    # nodes from this point up to the next one; after the last point only a node right on it
    on_node = (F.col("_next") < n) & (_node(F.col("_next"), lo_, hi_, n) == F.col(pos))
    end = F.coalesce("_next1", F.col("_next") + on_node.cast("int"))
    covered = F.when(end > F.col("_next"), F.sequence(F.col("_next"), end - 1))
    df = df.withColumn(out_idx, F.explode(covered))
    part = (_node(F.col(out_idx), lo_, hi_, n) - F.col(pos)) / (F.col("_p1") - F.col(pos))
    return df.select(*group, out_idx, (F.col("v") + F.coalesce((F.col("_v1") - F.col("v")) * part, F.lit(0.0))).alias("v"))


def section_grid(points: DataFrame, extent: DataFrame | None = None, nx: int = GRID_NX,
                 ny: int = GRID_NY) -> DataFrame:
    """Linear interpolation of section points onto nx x ny evenly spaced
    (distance, depth) nodes spanning ``extent`` (default: the points' own
    extent), with no extrapolation.  Points at one place are averaged.  At a
    node's depth a distance has a value from its shallowest to its deepest
    point; a node between two distances takes the nearest on each side that
    has one, and without both there is no row.  A cruise with a single station
    position or a single depth gives no grid.  Columns: cruise_id, variable,
    ix, iy, x, y, value."""
    extent = section_extent(points) if extent is None else extent
    ext = extent.where((F.col("xmax") > F.col("xmin")) & (F.col("ymax") > F.col("ymin")))
    key, bounds = ["cruise_id", "variable"], ["xmin", "xmax", "ymin", "ymax"]
    # A number of partitions is named because points compress so well that tasks
    # sized by shuffled bytes would hold millions of them.
    n = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pts = (points.select(*key, F.col("dist_km").alias("x"), F.col("depth_m").alias("y"), "value").join(ext, key)
           .withColumn("column", _first_node(F.col("x"), F.col("xmin"), F.col("xmax"), nx)).repartition(n, *key, "column")
           .groupBy(*key, *bounds, "column", "x", "y").agg(F.avg("value").alias("v")))
    columns = _interpolate_axis(pts, [*key, *bounds, "column", "x"], "y", "ymin", "ymax", ny, "iy").repartition(n, *key, "iy")
    nodes = _interpolate_axis(columns, [*key, *bounds, "iy"], "x", "xmin", "xmax", nx, "ix")
    return nodes.select(*key, "ix", "iy", _node(F.col("ix"), F.col("xmin"), F.col("xmax"), nx).alias("x"),
                        _node(F.col("iy"), F.col("ymin"), F.col("ymax"), ny).alias("y"), F.col("v").alias("value"))


def isopycnal_levels(sigma_grid: DataFrame) -> DataFrame:
    """Multiples of 0.5 from ceil(2 min)/2 to floor(2 max)/2 of the gridded sigma."""
    agg = sigma_grid.groupBy("cruise_id", "variable").agg(F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    lo, hi = F.ceil(F.col("vmin") / LEVEL_STEP), F.floor(F.col("vmax") / LEVEL_STEP)
    return (agg.where(lo <= hi).select("cruise_id", "variable", F.explode(F.sequence(lo, hi)).alias("k"))
            .select("cruise_id", "variable", (F.col("k") * LEVEL_STEP).alias("level")))


def isopycnal_segments(sigma_grid: DataFrame) -> DataFrame:
    """Marching squares over gridded sigma: one row per line segment
    (cruise_id, variable, level, x1, y1, x2, y2).  Cells with a NULL corner are
    skipped; a corner counts as high when value >= level; saddles are resolved
    by the mean of the four corners."""
    key = ["cruise_id", "variable"]
    corner = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                                 for dx in (0, 1) for dy in (0, 1)])).alias("c")
    parts = sigma_grid.select(*key, "ix", "iy", "x", "y", "value", corner)
    parts = parts.withColumns({"cx": F.col("ix") - F.col("c.dx"), "cy": F.col("iy") - F.col("c.dy")})
    parts = parts.where((F.col("cx") >= 0) & (F.col("cy") >= 0))

    def pick(dx: int, dy: int, c: str) -> Column:
        return F.max(F.when((F.col("c.dx") == dx) & (F.col("c.dy") == dy), F.col(c)))

    cells = parts.groupBy(*key, "cx", "cy").agg(
        F.count(F.lit(1)).alias("n"),
        pick(0, 0, "value").alias("v0"), pick(1, 0, "value").alias("v1"),
        pick(1, 1, "value").alias("v2"), pick(0, 1, "value").alias("v3"),
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
    v = [F.col(f"v{i}") for i in range(4)]
    cells = cells.where((F.col("n") == 4) & v[0].isNotNull() & v[1].isNotNull() & v[2].isNotNull() & v[3].isNotNull())
    levels = isopycnal_levels(sigma_grid).groupBy(*key).agg(F.min("level").alias("lmin"), F.max("level").alias("lmax"))
    cells = cells.join(levels, key)
    cmin, cmax = F.least(*v), F.greatest(*v)
    lo = F.greatest(F.ceil(cmin / LEVEL_STEP), F.ceil(F.col("lmin") / LEVEL_STEP))
    hi = F.least(F.floor(cmax / LEVEL_STEP), F.floor(F.col("lmax") / LEVEL_STEP))
    cells = (cells.where(lo <= hi).withColumn("_k", F.explode(F.sequence(lo, hi)))
             .withColumn("level", F.col("_k") * LEVEL_STEP))
    lev = F.col("level")
    x0, x1, y0, y1 = F.col("x0"), F.col("x1"), F.col("y0"), F.col("y1")
    # corners: 0 = (x0, y0), 1 = (x1, y0), 2 = (x1, y1), 3 = (x0, y1)
    high = [vi >= lev for vi in v]

    def cross(a: Column, b: Column) -> Column:
        return (lev - a) / (b - a)

    edges = {
        "b": F.struct((x0 + cross(v[0], v[1]) * (x1 - x0)).alias("x"), y0.alias("y")),
        "r": F.struct(x1.alias("x"), (y0 + cross(v[1], v[2]) * (y1 - y0)).alias("y")),
        "t": F.struct((x0 + cross(v[3], v[2]) * (x1 - x0)).alias("x"), y1.alias("y")),
        "l": F.struct(x0.alias("x"), (y0 + cross(v[0], v[3]) * (y1 - y0)).alias("y")),
    }
    crosses = {"b": high[0] != high[1], "r": high[1] != high[2], "t": high[2] != high[3], "l": high[3] != high[0]}
    around = {0: ("b", "l"), 1: ("b", "r"), 2: ("r", "t"), 3: ("t", "l")}

    def seg(e1: str, e2: str) -> Column:
        return F.struct(edges[e1].alias("p"), edges[e2].alias("q"))

    n_cross = sum(F.when(c, 1).otherwise(0) for c in crosses.values())
    # Non-saddle cells cross exactly two edges; connect them.
    order = ["b", "r", "t", "l"]
    single = None
    for i, e1 in enumerate(order):
        for e2 in order[i + 1:]:
            cond = crosses[e1] & crosses[e2]
            single = F.when(cond, F.array(seg(e1, e2))) if single is None else single.when(cond, F.array(seg(e1, e2)))
    center_high = (v[0] + v[1] + v[2] + v[3]) / 4 >= lev
    # Saddle: isolate the low corners when the centre is high, else the high corners.
    iso_02 = F.array(seg(*around[0]), seg(*around[2]))
    iso_13 = F.array(seg(*around[1]), seg(*around[3]))
    saddle = F.when(center_high == high[0], iso_13).otherwise(iso_02)
    segs = F.when(n_cross == 4, saddle).when(n_cross == 2, single)
    return (cells.select(*key, "level", F.explode(segs).alias("s"))
            .select(*key, "level", F.col("s.p.x").alias("x1"), F.col("s.p.y").alias("y1"),
                    F.col("s.q.x").alias("x2"), F.col("s.q.y").alias("y2")))


def section_markers(sel: DataFrame, track: DataFrame, points: DataFrame, variable: str = "theta") -> DataFrame:
    """Per station of a cruise with section points for ``variable``: its
    distance, its name (first non-NULL by bin order) and a marker depth 2 %
    down the points' depth range."""
    ext = (points.where(F.col("variable") == variable).groupBy("cruise_id")
           .agg(F.min("depth_m").alias("ymin"), F.max("depth_m").alias("ymax")))
    names = (sel.where(F.col("station_name").isNotNull()).groupBy("cruise_id", "station_id")
             .agg(F.min_by("station_name", bin_order("station_name")).alias("station_name")))
    return (track.join(ext, "cruise_id").join(names, ["cruise_id", "station_id"], "left")
            .select("cruise_id", "station_id", "dist_km", "station_name",
                    (F.col("ymin") + MARKER_FRACTION * (F.col("ymax") - F.col("ymin"))).alias("marker_depth")))


def cruise_sections(sel: DataFrame, variable: str = "theta") -> DataFrame:
    """For every cruise: the gridded section of ``variable`` with the sigma
    field gridded on the same nodes, its density contour segments and the
    station markers, as one long table of layers
    ('grid' | 'contour' | 'marker')."""
    track = track_distance(sel)
    points = section_points(sel, track)
    var_points = points.where(F.col("variable") == variable)
    extent = section_extent(var_points)
    grid = section_grid(var_points, extent)
    sigma_pts = points.where(F.col("variable") == "sigma").withColumn("variable", F.lit(variable))
    # Read by the grid layer and by the contours: checkpoint the bounded grid once.
    sigma_grid = materialize(section_grid(sigma_pts, extent))
    cells = (grid.join(sigma_grid.select("cruise_id", "variable", "ix", "iy", F.col("value").alias("sigma")),
                       ["cruise_id", "variable", "ix", "iy"], "left")
             .select("cruise_id", "variable", F.lit("grid").alias("layer"), "x", "y",
                     F.lit(None).cast("double").alias("x2"), F.lit(None).cast("double").alias("y2"),
                     "value", "sigma", F.lit(None).cast("string").alias("label")))
    contours = isopycnal_segments(sigma_grid).select(
        "cruise_id", "variable", F.lit("contour").alias("layer"), F.col("x1").alias("x"), F.col("y1").alias("y"),
        "x2", "y2", F.lit(None).cast("double").alias("value"), F.col("level").alias("sigma"),
        F.lit(None).cast("string").alias("label"))
    markers = section_markers(sel, track, points, variable).select(
        "cruise_id", F.lit(variable).alias("variable"), F.lit("marker").alias("layer"),
        F.col("dist_km").alias("x"), F.col("marker_depth").alias("y"), F.lit(None).cast("double").alias("x2"),
        F.lit(None).cast("double").alias("y2"), F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("double").alias("sigma"), F.col("station_name").alias("label"))
    return cells.unionByName(contours).unionByName(markers)


__all__ = ["BIN_ORDER", "cruise_sections", "haversine_km", "isopycnal_levels", "isopycnal_segments",
           "robust_range", "robust_range_approx", "section_grid", "section_markers", "section_points",
           "section_selection", "track_distance"]
