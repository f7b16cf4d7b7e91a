"""Area outlines: the POLYGON with the smallest ring_id of each area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecover.functions.wkt import is_polygon, pair_struct, polygon_outer_ring


def outlines(boundaries: DataFrame) -> DataFrame:
    """area_id and the outline's vertex texts, closing repeat dropped."""
    first = (boundaries.groupBy("area_id").agg(F.min_by("wkt", "ring_id").alias("wkt"))
             .where(is_polygon(F.col("wkt"))))
    ring = polygon_outer_ring(F.col("wkt"))
    n = F.size(ring)
    closed = (n > 1) & (pair_struct(F.element_at(ring, 1)) == pair_struct(F.element_at(ring, -1)))
    verts = F.when(closed, F.slice(ring, 1, n - 1)).otherwise(ring)
    return first.select("area_id", verts.alias("verts"))


def outline_vertices(boundaries: DataFrame) -> DataFrame:
    """One row per area and vertex: seq 1..n, x_u, y_u."""
    ex = outlines(boundaries).select("area_id", F.posexplode("verts").alias("p0", "v"))
    pt = pair_struct(F.col("v"))
    return ex.select("area_id", (F.col("p0") + 1).cast("int").alias("seq"),
                     pt["x_u"].alias("x_u"), pt["y_u"].alias("y_u"))


def outline_arrays(boundaries: DataFrame) -> DataFrame:
    """area_id, vertices in microdegrees and in degrees (arrays in ring order)."""
    o = outlines(boundaries)

    def deg(v):
        parts = F.split(v, r"\s+")
        return F.struct(F.get(parts, 0).try_cast("double").alias("x"),
                        F.get(parts, 1).try_cast("double").alias("y"),
                        F.get(parts, 1).alias("y_text"))
    return o.select("area_id", F.transform("verts", pair_struct).alias("v_u"),
                    F.transform("verts", deg).alias("v_deg"))


def _edges(vs: "F.Column") -> "F.Column":
    """Closed ring edges as ``[{a, b}]``: each vertex with the next, the last with the first."""
    n = F.size(vs)
    return F.arrays_zip(vs.alias("a"), F.concat(F.slice(vs, 2, n - 1), F.slice(vs, 1, 1)).alias("b"))


def outline_edges(boundaries: DataFrame) -> DataFrame:
    """One row per area and edge (closing edge included): seq, x1_u, y1_u, x2_u, y2_u."""
    e = outline_arrays(boundaries).where(F.size("v_u") > 0).select(
        "area_id", F.posexplode(_edges(F.col("v_u"))).alias("p0", "e"))
    return e.select("area_id", (F.col("p0") + 1).cast("int").alias("seq"),
                    F.col("e.a.x_u").alias("x1_u"), F.col("e.a.y_u").alias("y1_u"),
                    F.col("e.b.x_u").alias("x2_u"), F.col("e.b.y_u").alias("y2_u"))


def outline_edges_degrees(boundaries: DataFrame) -> DataFrame:
    """Edges in degrees (doubles): area_id, x1, y1, x2, y2."""
    e = outline_arrays(boundaries).where(F.size("v_deg") > 0).select(
        "area_id", F.explode(_edges(F.col("v_deg"))).alias("e"))
    return e.select("area_id", F.col("e.a.x").alias("x1"), F.col("e.a.y").alias("y1"),
                    F.col("e.b.x").alias("x2"), F.col("e.b.y").alias("y2"))
