"""Planar geometry joins on integer microdegrees.

* ``near_pairs``: which routes pass within a distance of which roads.  Both
  sides are cut into straight segments and each segment is keyed by the grid
  cells it crosses (the road side widened by the distance), so the join is an
  equi-join on the cell; an exact segment-distance test runs on the candidates.
* ``inside_polygons``: strictly-inside test by ray crossing, joined on
  horizontal bands so each point meets only the edges that span its latitude.
* ``nearest``: nearest node by cell search that widens until the answer is
  provably exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timecover.operators.common import checked_broadcast, evaluate_once, materialize

# Cell side in microdegrees (about 2 km): a typical route segment touches one
# to four cells and a road segment one or two.
CELL_U = 20000
REACH_U = 20


def consecutive_pairs(arr: Column) -> Column:
    """``[p1, p2, ..., pn]`` -> ``[{a: p1, b: p2}, ..., {a: pn-1, b: pn}]``.

    Built from two slices and a zip, with no lambda: a lambda that referred
    back to ``arr`` could make Spark re-evaluate the whole array expression
    once per element.
    """
    n = F.size(arr)
    return F.arrays_zip(F.slice(arr, 1, n - 1).alias("a"), F.slice(arr, 2, n - 1).alias("b"))


def segments(df: DataFrame, id_cols: list[str], pts: str = "pts") -> DataFrame:
    """One row per consecutive point pair: id_cols, seq, x1_u, y1_u, x2_u, y2_u."""
    arr = F.col(pts)
    return (evaluate_once(df.select(*id_cols, pts), pts).where(F.size(arr) >= 2).select(*id_cols, F.posexplode(consecutive_pairs(arr)).alias("p0", "s"))
            .select(*id_cols, (F.col("p0") + 1).cast("int").alias("seq"),
                    F.col("s.a.x_u").alias("x1_u"), F.col("s.a.y_u").alias("y1_u"),
                    F.col("s.b.x_u").alias("x2_u"), F.col("s.b.y_u").alias("y2_u")))


def with_box(segs: DataFrame) -> DataFrame:
    return segs.select("*",
                       F.least("x1_u", "x2_u").alias("xmin"), F.least("y1_u", "y2_u").alias("ymin"),
                       F.greatest("x1_u", "x2_u").alias("xmax"), F.greatest("y1_u", "y2_u").alias("ymax"))


def _cells(df: DataFrame, pad: int, cell: int) -> DataFrame:
    """Each segment once per cell that has a point within ``pad`` of it in both directions.

    Within a column of cells only the rows are taken that the segment passes
    there, so a long diagonal gives cells along its length, not a square of them.
    """
    c = F.lit(cell)
    x1, y1, x2, y2 = (F.col(k) for k in ("x1_u", "y1_u", "x2_u", "y2_u"))
    y_at = lambda x: y1 + (x - x1) * ((y2 - y1) / F.nullif(x2 - x1, F.lit(0)))
    left = y_at(F.greatest(F.col("xmin"), F.col("cx") * c - pad))
    right = y_at(F.least(F.col("xmax"), (F.col("cx") + 1) * c + pad))
    # One microdegree more than the distance makes up for rounding.
    low = F.greatest(F.col("ymin"), F.coalesce(F.least(left, right) - 1, F.col("ymin")))
    high = F.least(F.col("ymax"), F.coalesce(F.greatest(left, right) + 1, F.col("ymax")))
    return (df.withColumn("cx", F.explode(F.sequence(F.floor((F.col("xmin") - pad) / c).cast("long"),
                                                      F.floor((F.col("xmax") + pad) / c).cast("long"))))
              .withColumn("cy", F.explode(F.sequence(F.floor((low - pad) / c).cast("long"),
                                                      F.floor((high + pad) / c).cast("long")))))


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _point_near_segment(px, py, ax, ay, bx, by, reach: int) -> Column:
    """Squared distance from P to segment AB at most reach², in exact integer steps."""
    vx, vy, wx, wy = bx - ax, by - ay, px - ax, py - ay
    length2 = vx * vx + vy * vy
    t = wx * vx + wy * vy
    da = wx * wx + wy * wy
    db = (px - bx) * (px - bx) + (py - by) * (py - by)
    cross = (vx * wy - vy * wx).cast("double")
    r2 = reach * reach
    return (F.when((length2 == 0) | (t <= 0), da <= r2)
            .when(t >= length2, db <= r2)
            .otherwise(cross * cross <= F.lit(float(r2)) * length2.cast("double")))


def segments_within(a: tuple, b: tuple, reach: int) -> Column:
    """Segments a=(x1,y1,x2,y2) and b are at most ``reach`` apart (touching counts)."""
    ax1, ay1, ax2, ay2 = a
    bx1, by1, bx2, by2 = b
    d1, d2 = _orient(ax1, ay1, ax2, ay2, bx1, by1), _orient(ax1, ay1, ax2, ay2, bx2, by2)
    d3, d4 = _orient(bx1, by1, bx2, by2, ax1, ay1), _orient(bx1, by1, bx2, by2, ax2, ay2)
    crossing = (((d1 > 0) & (d2 < 0)) | ((d1 < 0) & (d2 > 0))) & (((d3 > 0) & (d4 < 0)) | ((d3 < 0) & (d4 > 0)))
    return (crossing
            | _point_near_segment(ax1, ay1, bx1, by1, bx2, by2, reach)
            | _point_near_segment(ax2, ay2, bx1, by1, bx2, by2, reach)
            | _point_near_segment(bx1, by1, ax1, ay1, ax2, ay2, reach)
            | _point_near_segment(bx2, by2, ax1, ay1, ax2, ay2, reach))


def _beside_line(a: tuple, b: tuple, reach: int) -> Column:
    """Segment b comes within ``reach`` of the straight line through a: true of all near segments and few others."""
    ax1, ay1, ax2, ay2 = a
    bx1, by1, bx2, by2 = b
    d1, d2 = _orient(ax1, ay1, ax2, ay2, bx1, by1), _orient(ax1, ay1, ax2, ay2, bx2, by2)
    margin = F.hypot(ax2 - ax1, ay2 - ay1) * (reach + 1)  # one more makes up for rounding
    return (F.least(d1, d2) <= margin) & (F.greatest(d1, d2) >= -margin)


def route_cells(route_segs: DataFrame, route_id: str = "route_id", cell: int = CELL_U) -> DataFrame:
    """Route segments keyed by every cell they cross (the static side of ``near_pairs``)."""
    return _cells(with_box(route_segs.select(route_id, "x1_u", "y1_u", "x2_u", "y2_u")), 0, cell)


# Cells per side of the tiles a stored cell index is partitioned by.
TILE = 16


def write_cell_index(valid: DataFrame, path: str, cell: int = CELL_U) -> None:
    """Write the segments of usable routes keyed by cell, partitioned by tile.

    Built once per store version, it stands in for a spatial index: near-road
    joins read it instead of cutting every route into segments again, and the
    tile partitions let a scan skip parts of the map with no changed road.
    Rows are gathered by tile before writing, so the number of files follows
    the data; adaptive execution splits a tile that holds a large share of the
    routes over several tasks.
    """
    cells = route_cells(segments(valid, ["route_id"]), cell=cell)
    tiled = cells.withColumn("tx", F.floor(F.col("cx") / F.lit(TILE))).withColumn(
        "ty", F.floor(F.col("cy") / F.lit(TILE)))
    (tiled.hint("rebalance", "tx", "ty").sortWithinPartitions("tx", "ty", "cx", "cy")
     .write.mode("errorifexists").partitionBy("tx", "ty").parquet(path))


def read_cell_index(spark: SparkSession, path: str) -> DataFrame:
    """A cell index written by ``write_cell_index``."""
    return spark.read.parquet(path)


def near_pairs(route_segs: DataFrame | None, road_segs: DataFrame, route_id: str = "route_id",
               road_id: str = "change_id", reach: int = REACH_U, cell: int = CELL_U,
               cells: DataFrame | None = None) -> DataFrame:
    """Distinct (road_id, route_id) whose polylines come within ``reach`` microdegrees.

    ``route_segs`` and ``road_segs`` are outputs of ``segments`` (or pass the
    prepared ``cells`` of ``route_cells`` instead of ``route_segs``).  The road
    side is broadcast when its size check passes; otherwise both sides shuffle
    on the cell and adaptive execution splits a crowded cell.
    """
    r = cells if cells is not None else route_cells(route_segs, route_id, cell)
    q = _cells(with_box(road_segs.select(road_id, "x1_u", "y1_u", "x2_u", "y2_u")), reach, cell)
    q = q.withColumnsRenamed({c: "q_" + c for c in ["x1_u", "y1_u", "x2_u", "y2_u", "xmin", "ymin", "xmax", "ymax"]})
    keys = ["cell"]
    if "tx" in r.columns:
        # A stored index is partitioned by tile: joining on the tile too lets
        # the scan skip tiles that no road touches.
        q = q.withColumn("tx", F.floor(F.col("cx") / F.lit(TILE))).withColumn("ty", F.floor(F.col("cy") / F.lit(TILE)))
        keys = ["tx", "ty", "cell"]
    # Most cells of a long route hold no road; one number is looked up faster than two.
    number = F.shiftleft("cx", 32).bitwiseXOR(F.col("cy"))
    cand = r.withColumn("cell", number).join(checked_broadcast(q.withColumn("cell", number).drop("cx", "cy")), keys)
    # The boxes (the road's widened by reach) must overlap before the exact test is worth its cost.
    overlap = ((F.col("xmin") <= F.col("q_xmax") + reach) & (F.col("q_xmin") - reach <= F.col("xmax"))
               & (F.col("ymin") <= F.col("q_ymax") + reach) & (F.col("q_ymin") - reach <= F.col("ymax")))
    ends = ["x1_u", "y1_u", "x2_u", "y2_u"]
    a, b = tuple(F.col(c) for c in ends), tuple(F.col("q_" + c) for c in ends)
    likely = cand.where(overlap).where(_beside_line(a, b, reach))
    # The exact test is long code, so it is kept apart from the join and runs on the likely pairs alone.
    pair = F.struct(*ends, *("q_" + c for c in ends))
    likely = evaluate_once(likely.select(road_id, route_id, pair.alias("pair")), "pair")
    a, b = tuple(F.col("pair." + c) for c in ends), tuple(F.col("pair.q_" + c) for c in ends)
    return likely.where(segments_within(a, b, reach)).select(road_id, route_id).distinct()


# ---- point in polygon -------------------------------------------------------

BAND_U = 5000


def inside_polygons(points: DataFrame, edges: DataFrame, key: str = "area_id",
                    x: str = "x_u", y: str = "y_u", band: float = BAND_U) -> DataFrame:
    """Points strictly inside their key's polygon by the even-odd rule.

    ``edges`` has key, x1, y1, x2, y2 in the same units as the points.  A point
    on an edge or vertex is outside.  ``points`` must be distinct rows; the
    rows kept are returned.
    """
    e = edges.select(key, F.col("x1").alias("ex1"), F.col("y1").alias("ey1"),
                     F.col("x2").alias("ex2"), F.col("y2").alias("ey2"))
    e = e.withColumn("b", F.explode(F.sequence(
        F.floor(F.least("ey1", "ey2") / F.lit(band)).cast("long"),
        F.floor(F.greatest("ey1", "ey2") / F.lit(band)).cast("long"))))
    p = points.withColumn("b", F.floor(F.col(y) / F.lit(band)).cast("long"))
    j = p.join(checked_broadcast(e), [key, "b"])
    px, py = F.col(x), F.col(y)
    x1, y1, x2, y2 = F.col("ex1"), F.col("ey1"), F.col("ex2"), F.col("ey2")
    spans = (y1 > py) != (y2 > py)
    lhs = (px - x1) * (y2 - y1)
    rhs = (py - y1) * (x2 - x1)
    crosses = spans & F.when(y2 > y1, lhs < rhs).otherwise(lhs > rhs)
    on_edge = ((_orient(x1, y1, x2, y2, px, py) == 0)
               & (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2))
               & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2)))
    cols = points.columns
    agg = j.groupBy(*cols).agg(
        F.sum(F.when(crosses, 1).otherwise(0)).alias("n_cross"),
        F.max(F.when(on_edge, 1).otherwise(0)).alias("on_edge"))
    return agg.where((F.col("n_cross") % 2 == 1) & (F.col("on_edge") == 0)).select(*cols)


# ---- nearest nodes ----------------------------------------------------------

# Wider than the whole map in microdegrees; the square of four times as much fits 64 bits.
WORLD_U = 720_000_000


def nearest(points: DataFrame, nodes: DataFrame, key: str = "station_id", cell: int = 2000, growth: int = 4) -> DataFrame:
    """key, node_id, d2: for each point the node at the least squared distance (ties: smaller node id).

    Round i searches the 3x3 block of cells of side ``cell * growth**i``
    around each unresolved point.  Every node within one cell side of the
    point lies in that block, so an answer with d2 <= side² is exact; points
    with no such answer go to the next, coarser round.  Unresolved points are
    few after the first round, and each round is one distributed join.  The
    last round's cells are wider than the map, so only a missing node table
    leaves points without an answer; they get no row.
    """
    pending = points.select(key, "x_u", "y_u")
    done, size = None, cell
    while True:
        s = F.lit(size)
        at = lambda c: F.floor(F.col(c) / s).cast("long")
        around = lambda c: F.explode(F.sequence(at(c) - 1, at(c) + 1))
        n = nodes.select("node_id", F.col("x_u").alias("nx"), F.col("y_u").alias("ny"), at("x_u").alias("cx"), at("y_u").alias("cy"))
        probe = pending.withColumn("cx", around("x_u")).withColumn("cy", around("y_u"))
        dx, dy = F.col("nx") - F.col("x_u"), F.col("ny") - F.col("y_u")
        best = (n.join(checked_broadcast(probe), ["cx", "cy"]).groupBy(key)
                .agg(F.min(F.struct((dx * dx + dy * dy).alias("d2"), "node_id")).alias("m")).select(key, "m.node_id", "m.d2"))
        exact = materialize(best.where(F.col("d2") <= F.lit(size * size)))
        done = exact if done is None else done.unionByName(exact)
        if size > WORLD_U:
            return done
        pending = materialize(pending.join(exact.select(key), key, "left_anti"))
        if pending.isEmpty():
            return done
        size *= growth


# Cells for several nearest nodes: from 2^30 microdegrees, where four cells hold the map, down to 2^12 (about 450 m).
COARSE_BITS, FINE_BITS, BITS_PER_STEP = 30, 12, 2


def _can_be_among(found: DataFrame, k: int, bits: int) -> DataFrame:
    """Cells with those of their nodes that can be among the ``k`` nearest of some point in the cell.

    ``k`` nodes are no farther from any point of the cell than the k-th smallest
    largest distance; a node whose smallest distance is more than that is out.
    """
    side = F.lit(1 << bits)
    low = lambda c: F.shiftleft(F.col(c), bits)
    outside = lambda c, n: F.greatest(low(c) - F.col(n), F.col(n) - low(c) - side, F.lit(0))
    across = lambda c, n: F.greatest(F.abs(F.col(n) - low(c)), F.abs(F.col(n) - low(c) - side))
    square = lambda f: f("cx", "nx") * f("cx", "nx") + f("cy", "ny") * f("cy", "ny")
    far = found.select("cx", "cy", "node_id", square(across).alias("far"))
    rank = F.row_number().over(Window.partitionBy("cx", "cy").orderBy("far", "node_id"))
    bound = far.withColumn("rank", rank).where(F.col("rank") <= k).groupBy("cx", "cy").agg(F.max("far").alias("bound"))
    return found.join(checked_broadcast(bound), ["cx", "cy"]).where(square(outside) <= F.col("bound")).drop("bound")


def nearest_several(points: DataFrame, nodes: DataFrame, k: int, key: str = "spot") -> DataFrame:
    """key, near: for each point its ``k`` nearest nodes (all if fewer), as structs d2, node_id, x, y in order of distance.

    Ties go to the smaller node id; without nodes there are no rows.  Cells are
    halved twice a step, and each hands down only the nodes that can be among
    the nearest of its points.  So a point far from all nodes meets the few on
    their near edge, and not every node in sight.
    """
    k = min(k, nodes.count())
    at = lambda c, bits: F.shiftright(F.col(c), bits)
    cells = materialize(points.select(at("x_u", FINE_BITS).alias("fx"), at("y_u", FINE_BITS).alias("fy")).distinct())
    halves = F.explode(F.array(F.lit(-1).cast("long"), F.lit(0).cast("long")))
    near = nodes.select("node_id", F.col("x_u").alias("nx"), F.col("y_u").alias("ny")).withColumn("px", halves).withColumn("py", halves)
    for bits in range(COARSE_BITS, FINE_BITS - 1, -BITS_PER_STEP):
        up, step = bits - FINE_BITS, 0 if bits == COARSE_BITS else BITS_PER_STEP
        parts = cells.select(at("fx", up).alias("cx"), at("fy", up).alias("cy")).distinct()
        parts = parts.withColumn("px", at("cx", step)).withColumn("py", at("cy", step))
        found = materialize(near.join(checked_broadcast(parts), ["px", "py"]).drop("px", "py"))
        near = _can_be_among(found, max(k, 1), bits).withColumnsRenamed({"cx": "px", "cy": "py"})
    near = materialize(near)
    dx, dy = F.col("nx") - F.col("x_u"), F.col("ny") - F.col("y_u")
    pairs = points.withColumn("px", at("x_u", FINE_BITS)).withColumn("py", at("y_u", FINE_BITS)).join(
        checked_broadcast(near), ["px", "py"]).withColumn("d2", dx * dx + dy * dy)
    rank = F.row_number().over(Window.partitionBy(key).orderBy("d2", "node_id"))
    node = F.struct("d2", "node_id", F.col("nx").alias("x"), F.col("ny").alias("y"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).groupBy(key).agg(F.array_sort(F.collect_list(node)).alias("near"))
