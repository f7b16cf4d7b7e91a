"""Road changes into network node pairs and speed-update files.

A change's nodes come from the router's trip answer when it succeeded,
otherwise from one nearest-node answer per point of the road; a change with
any point unanswered is rejected.  All steps are per-change joins and
per-change windows, so a change's rows stay together without a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from timecover.functions.coords import line_wkt
from timecover.functions.router import coord_struct


def ok_trips(trips: DataFrame) -> DataFrame:
    """Changes whose trip answer is well formed with code Ok (first trip may be absent)."""
    return trips.where(F.coalesce(F.col("parsed") & (F.col("code") == "Ok"), F.lit(False)))


def trip_nodes(trips: DataFrame) -> DataFrame:
    """change_id, pos, node_id: every leg's nodes of the first trip, end to end."""
    t = ok_trips(trips).where(F.size("trips") >= 1)
    legs = F.get(F.col("trips"), 0)["legs"]
    nodes = F.flatten(F.transform(F.coalesce(legs, F.array()),
                                  lambda leg: F.coalesce(leg["annotation"]["nodes"], F.array().cast("array<bigint>"))))
    return (t.select("change_id", F.posexplode(nodes).alias("p0", "node_id"))
            .select("change_id", (F.col("p0") + 1).cast("int").alias("pos"), "node_id"))


def trip_road(trips: DataFrame) -> DataFrame:
    """change_id, pos, x_u, y_u of the first trip's geometry."""
    t = ok_trips(trips).where(F.size("trips") >= 1)
    coords = F.get(F.col("trips"), 0)["geometry"]["coordinates"]
    return (t.select("change_id", F.posexplode(F.transform(coords, coord_struct)).alias("p0", "c"))
            .select("change_id", (F.col("p0") + 1).cast("int").alias("pos"),
                    F.col("c.x_u").alias("x_u"), F.col("c.y_u").alias("y_u")))


def nearest_reason(nearest: DataFrame) -> DataFrame:
    """Each nearest answer with the first reason it is unusable, or null when usable."""
    reason = (F.when(~F.col("parsed"), F.lit("bad_json"))
              .when(F.coalesce(F.col("code") != "Ok", F.lit(True)), F.lit("not_ok"))
              .when(~F.col("has_waypoint"), F.lit("no_waypoint"))
              .when(F.col("node_id").isNull(), F.lit("no_node"))
              .when(F.col("node_id") < 0, F.lit("negative_node")))
    return nearest.withColumn("reason", reason)


def nearest_nodes(nearest: DataFrame) -> DataFrame:
    return nearest_reason(nearest).where(F.col("reason").isNull()).select("change_id", "pos", "node_id", "x_u", "y_u")


def road_nodes(changes: DataFrame, trips: DataFrame, nearest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, rejected) for valid changes.

    nodes: change_id, pos, node_id, source ('trip' or 'nearest').
    rejected: change_id of changes on the nearest path missing an answer.
    """
    ch = changes.select("change_id", F.size("pts").alias("n"))
    ok = ok_trips(trips).select("change_id")
    by_trip = trip_nodes(trips).join(ch.select("change_id"), "change_id", "left_semi") \
        .withColumn("source", F.lit("trip"))
    other = ch.join(ok, "change_id", "left_anti")
    near = nearest_nodes(nearest)
    got = (other.join(near, "change_id").where((F.col("pos") >= 1) & (F.col("pos") <= F.col("n")))
           .groupBy("change_id", "n").agg(F.countDistinct("pos").alias("have")))
    complete = got.where(F.col("have") == F.col("n")).select("change_id")
    by_near = near.join(complete, "change_id", "left_semi").join(ch, "change_id") \
        .where(F.col("pos") <= F.col("n")).select("change_id", "pos", "node_id").withColumn("source", F.lit("nearest"))
    rejected = other.join(complete, "change_id", "left_anti").select("change_id")
    return by_trip.unionByName(by_near), rejected


def segment_pairs(nodes: DataFrame) -> DataFrame:
    """change_id, seq, from_node, to_node: consecutive nodes, equal neighbours kept."""
    w = Window.partitionBy("change_id").orderBy("pos")
    return (nodes.withColumn("to_node", F.lead("node_id").over(w)).where(F.col("to_node").isNotNull())
            .select("change_id", F.col("pos").cast("int").alias("seq"),
                    F.col("node_id").alias("from_node"), "to_node"))


def road_text(nodes: DataFrame, trips: DataFrame, nearest: DataFrame) -> DataFrame:
    """change_id and the road's canonical line text, from the source its nodes came from."""
    src = nodes.select("change_id", "source").distinct()
    pts = (trip_road(trips).join(src.where(F.col("source") == "trip"), "change_id", "left_semi")
           .unionByName(nearest_nodes(nearest).select("change_id", "pos", "x_u", "y_u")
                        .join(src.where(F.col("source") == "nearest"), "change_id", "left_semi")))
    ordered = F.array_sort(F.collect_list(F.struct("pos", "x_u", "y_u")))
    return pts.groupBy("change_id").agg(line_wkt(ordered).alias("road_wkt"))


def update_lines(pairs: DataFrame, roads: DataFrame, speed: int = 0) -> DataFrame:
    """change_id, seq, line: ``from,to,speed,,`` with the road text after the first line."""
    base = F.concat_ws(",", F.col("from_node").cast("string"), F.col("to_node").cast("string"),
                       F.lit(str(speed)), F.lit(""), F.lit(""))
    j = pairs.join(roads, "change_id", "left")
    line = F.when(F.col("seq") == 1, F.concat(base, F.coalesce(F.col("road_wkt"), F.lit("")))).otherwise(base)
    return j.select("change_id", "seq", line.alias("line"))
