"""Grid and outline jobs: load, sample, export, clip, build the lattice, project."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from timecover.functions import display as D
from timecover.functions.coords import degrees, fmt6, micro, point_wkt
from timecover.operators import spatial as SP
from timecover.operators.common import checked_broadcast, materialize
from timecover.plans import oracle_parts as O
from timecover.plans.common import out_dir, tables
from timecover.sources import boundaries as B
from timecover.sources.grid import clean_grid, fitted_points, grid_quarantine, regular_points
from timecover.sources.tables import read_text_folders

# Lattice steps: rows every 0.00224578 degrees of latitude; along a row,
# 0.00224579 degrees divided by cos(latitude), with the angle taken as
# lat * 3.14 / 180 (3.14, not pi), giving points about 250 m apart.
LAT_STEP = "0.00224578"
LON_STEP = 0.00224579
PI_APPROX = 3.14


def grid_load(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Raw grid rows into a clean table of distinct points; rows lacking a coordinate are quarantined."""
    (grid,) = tables(spark, data_dir, "grid_points")
    folder = out_dir(spark, "grid-load", dest)
    clean_grid(grid).write.mode("errorifexists").parquet(os.path.join(folder, "grid"))
    grid_quarantine(grid).write.mode("errorifexists").parquet(os.path.join(folder, "quarantine"))
    return spark.read.parquet(os.path.join(folder, "grid"))


GRID_LOAD_SQL = f"""
SELECT DISTINCT area_id, variant, {O.micro_double('lon')} AS x_u, {O.micro_double('lat')} AS y_u
FROM grid_points WHERE lon IS NOT NULL AND lat IS NOT NULL"""


def grid_sample(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The first ``n`` regular points of each area in (x_u, y_u) order."""
    (grid,) = tables(spark, data_dir, "grid_points")
    w = Window.partitionBy("area_id").orderBy("x_u", "y_u")
    return (regular_points(grid).withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n).select("area_id", "rank", "x_u", "y_u"))


GRID_SAMPLE_SQL = O.with_ctes(O.REGULAR) + """
SELECT area_id, CAST(rank AS INTEGER) AS rank, x_u, y_u FROM (
  SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY x_u, y_u) AS rank FROM regular) WHERE rank <= 30"""


def grid_sample_text(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The first ``n`` fitted points of each area as one comma-joined text of ``POINT (lon lat)`` pieces.

    A load test splits the text at its commas and asks for the map of one piece
    after the other.  The ranking keeps ``n`` points an area before any row is
    shuffled, so a text never holds more than that.
    """
    (grid,) = tables(spark, data_dir, "grid_points")
    w = Window.partitionBy("area_id").orderBy("x_u", "y_u")
    sample = fitted_points(grid).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    ordered = F.array_sort(F.collect_list(F.struct("x_u", "y_u")))
    text = F.array_join(F.transform(ordered, lambda p: point_wkt(p["x_u"], p["y_u"])), ",")
    return sample.groupBy("area_id").agg(F.count(F.lit(1)).cast("int").alias("points"), text.alias("text"))


GRID_SAMPLE_TEXT_SQL = O.with_ctes(O.FITTED) + f"""
SELECT area_id, CAST(count(*) AS INTEGER) AS points,
       string_agg('POINT (' || {O.fmt6('x_u')} || ' ' || {O.fmt6('y_u')} || ')', ',' ORDER BY x_u, y_u) AS text
FROM (SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY x_u, y_u) AS rank FROM fitted)
WHERE rank <= 30 GROUP BY 1"""


def grid_export(spark: SparkSession, data_dir: str, dest: str | None = None,
                rows_per_file: int = 1000000) -> DataFrame:
    """Header-less ``lon,lat`` text files, one folder per area and variant, read back.

    A folder gets one file per ``rows_per_file`` rows: each area and variant is
    split into that many hash buckets before the write, so a large area is
    written by several tasks instead of one.
    """
    (grid,) = tables(spark, data_dir, "grid_points")
    folder = out_dir(spark, "grid-export", dest)
    g = clean_grid(grid)
    sizes = g.groupBy("area_id", "variant").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)).cast("long").alias("files"))
    line = F.concat(fmt6(F.col("x_u")), F.lit(","), fmt6(F.col("y_u")))
    bucket = F.pmod(F.xxhash64("x_u", "y_u"), F.col("files"))
    (g.join(checked_broadcast(sizes), ["area_id", "variant"])
     .select("area_id", "variant", bucket.alias("bucket"), line.alias("line"))
     .repartition("area_id", "variant", "bucket").drop("bucket")
     .write.mode("errorifexists").partitionBy("area_id", "variant").text(folder))
    back = read_text_folders(spark, folder, "area_id bigint, variant string")
    return back.select("area_id", "variant", F.col("value").alias("line"))


GRID_EXPORT_SQL = f"""
SELECT DISTINCT area_id, variant, {O.fmt6(O.micro_double('lon'))} || ',' || {O.fmt6(O.micro_double('lat'))} AS line
FROM grid_points WHERE lon IS NOT NULL AND lat IS NOT NULL"""


def boundary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's outline as ordered vertices."""
    (b,) = tables(spark, data_dir, "boundaries")
    return B.outline_vertices(b)


_OUTLINE = f"""
ol AS (SELECT area_id, arg_min(wkt, ring_id) AS wkt FROM boundaries GROUP BY 1),
ring AS (SELECT area_id, string_split_regex(regexp_extract(wkt, '(?i)^\\s*POLYGON\\s*\\(\\s*\\(\\s*([^()]*?)\\s*\\)', 1),
                                            '\\s*,\\s*') AS r FROM ol),
verts AS (SELECT area_id, CAST(seq AS INTEGER) AS seq, v,
                 {O.micro_text("string_split_regex(v, '\\s+')[1]")} AS x_u,
                 {O.micro_text("string_split_regex(v, '\\s+')[2]")} AS y_u,
                 CAST(string_split_regex(v, '\\s+')[1] AS DOUBLE) AS x,
                 CAST(string_split_regex(v, '\\s+')[2] AS DOUBLE) AS y,
                 TRY_CAST(string_split_regex(v, '\\s+')[2] AS DECIMAL(24,16)) AS y_dec, n
          FROM (SELECT area_id, generate_subscripts(r, 1) AS seq, unnest(r) AS v, len(r) AS n FROM ring)),
closed AS (SELECT a.area_id FROM verts a JOIN verts b ON a.area_id = b.area_id AND a.seq = 1 AND b.seq = b.n
           WHERE a.x_u = b.x_u AND a.y_u = b.y_u AND a.n > 1),
ov AS (SELECT v.area_id, v.seq, v.x_u, v.y_u, v.x, v.y, v.y_dec,
              CASE WHEN c.area_id IS NOT NULL THEN v.n - 1 ELSE v.n END AS m
       FROM verts v LEFT JOIN closed c USING (area_id)
       WHERE c.area_id IS NULL OR v.seq < v.n)"""

BOUNDARY_LOAD_SQL = O.with_ctes(_OUTLINE) + " SELECT area_id, seq, x_u, y_u FROM ov"

_EDGES = """
edges AS (SELECT a.area_id, a.seq, a.x_u AS x1_u, a.y_u AS y1_u, b.x_u AS x2_u, b.y_u AS y2_u,
                 a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
          FROM ov a JOIN ov b ON b.area_id = a.area_id AND b.seq = CASE WHEN a.seq = a.m THEN 1 ELSE a.seq + 1 END)"""


def boundary_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of each outline, closing edge included."""
    (b,) = tables(spark, data_dir, "boundaries")
    return B.outline_edges(b)


BOUNDARY_EDGES_SQL = O.with_ctes(_OUTLINE, _EDGES) + " SELECT area_id, seq, x1_u, y1_u, x2_u, y2_u FROM edges"


def grid_in_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid points strictly inside their area's outline (even-odd rule; edges are outside)."""
    (grid, b) = tables(spark, data_dir, "grid_points", "boundaries")
    e = B.outline_edges(b).select("area_id", F.col("x1_u").alias("x1"), F.col("y1_u").alias("y1"),
                                  F.col("x2_u").alias("x2"), F.col("y2_u").alias("y2"))
    return SP.inside_polygons(clean_grid(grid), e)


def _pip_sql(points: str, px: str, py: str, keys: str) -> str:
    outer = ", ".join(k.split(".")[-1] for k in keys.split(", "))
    return f"""
SELECT {outer} FROM (
  SELECT {keys},
         sum(CASE WHEN ((e.y1 > {py}) <> (e.y2 > {py})) AND
                       CASE WHEN e.y2 > e.y1 THEN ({px} - e.x1) * (e.y2 - e.y1) < ({py} - e.y1) * (e.x2 - e.x1)
                            ELSE ({px} - e.x1) * (e.y2 - e.y1) > ({py} - e.y1) * (e.x2 - e.x1) END
                  THEN 1 ELSE 0 END) AS n_cross,
         max(CASE WHEN (e.x2 - e.x1) * ({py} - e.y1) - (e.y2 - e.y1) * ({px} - e.x1) = 0
                   AND {px} BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND {py} BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2) THEN 1 ELSE 0 END) AS on_edge
  FROM {points} p JOIN e ON e.area_id = p.area_id
  GROUP BY {keys})
WHERE n_cross % 2 = 1 AND on_edge = 0"""


GRID_IN_BOUNDARY_SQL = O.with_ctes(_OUTLINE, _EDGES) + f""",
e AS (SELECT area_id, x1_u AS x1, y1_u AS y1, x2_u AS x2, y2_u AS y2 FROM edges),
g AS ({GRID_LOAD_SQL})""" + _pip_sql("g", "p.x_u", "p.y_u", "p.area_id, p.variant, p.x_u, p.y_u")


def lattice_points(b: DataFrame) -> DataFrame:
    """area_id, row, col, lon, lat and exact-decimal lat of the lattice over each outline's envelope."""
    arr = B.outline_arrays(b).where(F.size("v_deg") > 0)
    env = arr.select(
        "area_id",
        F.array_min(F.transform("v_deg", lambda v: v["x"])).alias("xmin"),
        F.array_max(F.transform("v_deg", lambda v: v["x"])).alias("xmax"),
        F.array_min(F.transform("v_deg", lambda v: v["y"])).alias("ymin"),
        F.array_max(F.transform("v_deg", lambda v: v["y"])).alias("ymax"),
        F.array_min(F.transform("v_deg", lambda v: v["y_text"].cast("decimal(24,16)"))).alias("ymin_dec"))
    step = F.lit(LAT_STEP).cast("decimal(24,16)")
    rows = env.withColumn("row", F.explode(F.sequence(
        F.lit(0), F.ceil((F.col("ymax") - F.col("ymin")) / F.lit(float(LAT_STEP))).cast("int") + 1)))
    rows = (rows.withColumn("lat_dec", F.col("ymin_dec") + F.col("row").cast("decimal(10,0)") * step)
            .withColumn("lat", F.col("lat_dec").cast("double"))
            .where(F.col("lat") < F.col("ymax")))
    # One area may hold most of the points: its rows are spread over tasks before they are filled with columns.
    # The number is given so that adaptive execution, which sees only the few row keys, doesn't merge the tasks.
    slots = int(b.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(slots, "area_id", "row")
    lon_step = F.lit(LON_STEP) / F.cos(F.col("lat") * F.lit(PI_APPROX) / F.lit(180.0))
    cols = (rows.withColumn("lon_step", lon_step)
            .withColumn("col", F.explode(F.sequence(
                F.lit(0), F.ceil((F.col("xmax") - F.col("xmin")) / F.col("lon_step")).cast("int") + 1)))
            .withColumn("lon", F.col("xmin") + F.col("col") * F.col("lon_step"))
            .where(F.col("lon") < F.col("xmax")))
    return cols.select("area_id", F.col("row").cast("int"), F.col("col").cast("int"), "lon", "lat", "lat_dec")


def lattice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular ~250 m lattice over each area's outline envelope, before clipping."""
    (b,) = tables(spark, data_dir, "boundaries")
    return lattice_points(b).select("area_id", "row", "col", "lon", "lat")


def grid_build(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Lattice points strictly inside each outline, rounded, written as the regular grid.

    The inside test runs on the unrounded degrees; keys round half up, the
    latitude from its exact decimal value.
    """
    (b,) = tables(spark, data_dir, "boundaries")
    pts = lattice_points(b).select("area_id", "lon", "lat", "lat_dec")
    edges = B.outline_edges_degrees(b)
    inside = SP.inside_polygons(pts, edges, x="lon", y="lat", band=0.005)
    grid = inside.select("area_id", micro(F.col("lon")).alias("x_u"),
                         F.round(F.col("lat_dec") * F.lit(1000000), 0).cast("long").alias("y_u")).distinct()
    folder = out_dir(spark, "grid-build", dest)
    (grid.select("area_id", F.lit("regular").alias("variant"), degrees(F.col("x_u")).alias("lon"),
                 degrees(F.col("y_u")).alias("lat"))
     .write.mode("errorifexists").parquet(folder))
    return grid


def fitted_grid_build(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """The grid fitted to the road network: each regular point inside its outline moved to the nearest node.

    Written as ``fitted`` rows in the layout of the grid table.  ``points`` tells
    how many regular points moved to a position.
    """
    (nodes,) = tables(spark, data_dir, "network_nodes")
    placed = nodes.select("node_id", micro(F.col("lon")).alias("x_u"), micro(F.col("lat")).alias("y_u"))
    inside = materialize(grid_in_boundary(spark, data_dir).where(F.col("variant") == "regular").select("area_id", "x_u", "y_u"))
    spots = inside.select("x_u", "y_u").distinct().withColumn("spot", F.struct("x_u", "y_u"))
    moves = SP.nearest(spots, placed, key="spot").select("spot.*", "node_id")
    moved = inside.join(moves, ["x_u", "y_u"]).select("area_id", "node_id").join(placed, "node_id")
    fitted = materialize(moved.groupBy("area_id", "x_u", "y_u").agg(F.count(F.lit(1)).alias("points")))
    (fitted.select("area_id", F.lit("fitted").alias("variant"), degrees(F.col("x_u")).alias("lon"), degrees(F.col("y_u")).alias("lat"))
     .write.mode("errorifexists").parquet(out_dir(spark, "fitted-grid-build", dest)))
    return fitted


FITTED_GRID_BUILD_SQL = f"""
WITH nd AS (SELECT node_id, {O.micro_double('lon')} AS nx, {O.micro_double('lat')} AS ny FROM network_nodes),
inside AS ({GRID_IN_BOUNDARY_SQL}),
moved AS (SELECT area_id, p.x_u, p.y_u, arg_min({{'x': nx, 'y': ny}},
                 ((nx - p.x_u) * (nx - p.x_u) + (ny - p.y_u) * (ny - p.y_u), node_id)) AS node
          FROM inside p CROSS JOIN nd WHERE variant = 'regular' GROUP BY 1, 2, 3)
SELECT area_id, node.x AS x_u, node.y AS y_u, count(*) AS points FROM moved GROUP BY 1, 2, 3"""


def web_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid points projected to Web Mercator metres."""
    (grid,) = tables(spark, data_dir, "grid_points")
    g = clean_grid(grid).select("x_u", "y_u").distinct()
    return g.select("x_u", "y_u", D.mercator_x(degrees(F.col("x_u"))).alias("mx"),
                    D.mercator_y(degrees(F.col("y_u"))).alias("my"))


WEB_MERCATOR_SQL = f"""
SELECT x_u, y_u, 6378137 * (x_u / 1e6) * pi() / 180 AS mx,
       6378137 * ln(tan(pi() / 4 + (y_u / 1e6) * pi() / 360)) AS my
FROM (SELECT DISTINCT {O.micro_double('lon')} AS x_u, {O.micro_double('lat')} AS y_u
      FROM grid_points WHERE lon IS NOT NULL AND lat IS NOT NULL)"""


def web_mercator_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web Mercator metres mapped back to longitude and latitude."""
    m = web_mercator(spark, data_dir)
    return m.select("x_u", "y_u", D.mercator_lon(F.col("mx")).alias("lon"), D.mercator_lat(F.col("my")).alias("lat"))


WEB_MERCATOR_INVERSE_SQL = "SELECT x_u, y_u, x_u / 1e6 AS lon, y_u / 1e6 AS lat FROM (" + WEB_MERCATOR_SQL + ")"


_LATTICE = f"""
env AS (SELECT area_id, min(x) AS xmin, max(x) AS xmax, min(y) AS ymin, max(y) AS ymax, min(y_dec) AS ymin_dec
        FROM ov GROUP BY 1),
lrows AS (SELECT area_id, xmin, xmax, ymax, r, lat_dec, CAST(lat_dec AS DOUBLE) AS lat
          FROM (SELECT *, ymin_dec + r * CAST('{LAT_STEP}' AS DECIMAL(24,16)) AS lat_dec
                FROM (SELECT *, unnest(range(0, CAST(ceil((ymax - ymin) / {LAT_STEP}) AS BIGINT) + 2)) AS r FROM env))),
lrows2 AS (SELECT *, {LON_STEP} / cos(lat * {PI_APPROX} / 180.0) AS step FROM lrows WHERE lat < ymax),
lat_pts AS (SELECT area_id, CAST(r AS INTEGER) AS row, CAST(c AS INTEGER) AS col, xmin + c * step AS lon, lat, lat_dec
            FROM (SELECT *, unnest(range(0, CAST(ceil((xmax - xmin) / step) AS BIGINT) + 2)) AS c FROM lrows2)
            WHERE xmin + c * step < xmax)"""

LATTICE_SQL = O.with_ctes(_OUTLINE, _LATTICE) + " SELECT area_id, row, col, lon, lat FROM lat_pts"

GRID_BUILD_SQL = (O.with_ctes(_OUTLINE, _EDGES, _LATTICE)
                  + ",\ne AS (SELECT area_id, x1, y1, x2, y2 FROM edges),\nkept AS ("
                  + _pip_sql("lat_pts", "p.lon", "p.lat", "p.area_id, p.lon, p.lat, p.lat_dec") + ")\n"
                  + "SELECT DISTINCT area_id, " + O.micro_double("lon")
                  + " AS x_u, CAST(round(lat_dec * 1000000) AS BIGINT) AS y_u FROM kept")
