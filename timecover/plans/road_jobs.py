"""Road-change jobs: the changed roads, their network nodes, update files and impact."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecover.functions.coords import micro
from timecover.operators import roads as RD
from timecover.operators import spatial as SP
from timecover.operators.common import materialize
from timecover.plans import oracle_parts as O
from timecover.plans.road_sql import ROUTE_SEGS_SQL, VALID_CHANGES
from timecover.plans.common import out_dir, tables
from timecover.plans.store_jobs import near_route_ids
from timecover.sources.grid import fitted_points
from timecover.sources.responses import nearest_answers, trip_answers
from timecover.sources.roads import road_points, valid_changes
from timecover.sources.tables import read_text_folders
from timecover.functions import wkt as W

HOUR_US = 3600 * 1000000




def _changes(spark, data_dir):
    (rc,) = tables(spark, data_dir, "road_changes")
    return valid_changes(rc)


def parse_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered points of each changed road."""
    return road_points(_changes(spark, data_dir))


PARSE_ROAD_SQL = O.with_ctes(VALID_CHANGES) + " SELECT change_id, pos, x_u, y_u FROM vc_pts"


def routes_near_road(spark: SparkSession, data_dir: str, cell_index: str | None = None) -> DataFrame:
    """For each changed road, the number of distinct usable routes within 0.00002 degrees.

    ``cell_index`` is a stored cell index of the route store
    (``spatial.write_cell_index``), read instead of cutting every route into
    segments again.
    """
    changes = _changes(spark, data_dir)
    hits = near_route_ids(spark, data_dir, changes, cell_index)
    counts = hits.groupBy("change_id").agg(F.count(F.lit(1)).alias("hits"))
    return changes.select("change_id").join(counts, "change_id", "left").select(
        "change_id", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"))


def road_change_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per change with its delivery count; repeated deliveries are identical rows."""
    (rc,) = tables(spark, data_dir, "road_changes")
    return rc.groupBy("change_id").agg(
        F.max("area_id").alias("area_id"), F.max("changed_at").alias("changed_at"),
        F.max("received_at").alias("received_at"), F.max("wkt").alias("wkt"),
        F.count(F.lit(1)).alias("deliveries"))


ROAD_CHANGE_DEDUP_SQL = """
SELECT change_id, max(area_id) AS area_id, max(changed_at) AS changed_at, max(received_at) AS received_at,
       max(wkt) AS wkt, count(*) AS deliveries FROM road_changes GROUP BY 1"""


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that arrived more than an hour after they happened, with the delay."""
    (rc,) = tables(spark, data_dir, "road_changes")
    delay_us = F.unix_micros("received_at") - F.unix_micros("changed_at")
    return (rc.where(delay_us > HOUR_US).dropDuplicates(["change_id"])
            .select("change_id", "area_id", F.floor(delay_us / 1000000).cast("long").alias("delay_seconds")))


LATE_CHANGE_REPORT_SQL = """
SELECT DISTINCT change_id, area_id,
       CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM road_changes WHERE epoch_us(received_at) - epoch_us(changed_at) > 3600000000"""


def changes_in_windows(changes: DataFrame) -> DataFrame:
    """Changes that arrived before the end of their UTC hour of changed_at plus one hour, with that hour's start."""
    start_us = F.floor(F.unix_micros("changed_at") / HOUR_US) * HOUR_US
    return (changes.select("change_id", "area_id", "received_at", start_us.alias("start_us"))
            .where(F.unix_micros("received_at") < F.col("start_us") + 2 * HOUR_US)
            .select("change_id", "area_id", F.timestamp_micros("start_us").alias("window_start")).distinct())


def hourly_counts(in_windows: DataFrame) -> DataFrame:
    """Changes per area and hour; a repeated delivery counts once."""
    return in_windows.groupBy("area_id", "window_start").agg(F.countDistinct("change_id").alias("changes"))


def road_change_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly change counts per area; a change counts only if it arrives within an hour of its hour's end."""
    return hourly_counts(changes_in_windows(_changes(spark, data_dir)))


ROAD_CHANGE_WINDOWS_SQL = f"""
WITH c AS (SELECT DISTINCT change_id, area_id, received_at,
                  (epoch_us(changed_at) // 3600000000) * 3600000000 AS start_us
           FROM road_changes WHERE regexp_full_match(wkt, '{O.LINE_RE}'))
SELECT area_id, make_timestamp(start_us) AS window_start, count(DISTINCT change_id) AS changes
FROM c WHERE epoch_us(received_at) < start_us + 7200000000 GROUP BY 1, 2"""


# ---- router answers for changed roads -------------------------------------

def _answers(spark, data_dir):
    (tr, nr) = tables(spark, data_dir, "trip_responses", "nearest_responses")
    return trip_answers(tr), nearest_answers(nr)


def trip_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat node list of each successful trip answer."""
    trips, _ = _answers(spark, data_dir)
    return RD.trip_nodes(trips)


TRIP_OK = """
t AS (SELECT change_id, any_value(body) AS body FROM trip_responses GROUP BY 1),
tok AS (SELECT change_id, body FROM t
        WHERE json_valid(body) AND json_extract_string(body, '$.code') = 'Ok')"""

TRIP_NODE_CTES = """
legs AS (SELECT change_id, generate_subscripts(l, 1) AS li, unnest(l) AS leg
         FROM (SELECT change_id, CAST(json_extract(body, '$.trips[0].legs') AS JSON[]) AS l FROM tok
               WHERE json_array_length(json_extract(body, '$.trips')) >= 1)),
nodes AS (SELECT change_id, li, generate_subscripts(n, 1) AS ni, unnest(n) AS node_id
          FROM (SELECT change_id, li, CAST(json_extract(leg, '$.annotation.nodes') AS BIGINT[]) AS n FROM legs)),
tn AS (SELECT change_id, CAST(row_number() OVER (PARTITION BY change_id ORDER BY li, ni) AS INTEGER) AS pos,
              node_id FROM nodes)"""

TRIP_NODES_SQL = O.with_ctes(TRIP_OK, TRIP_NODE_CTES) + " SELECT change_id, pos, node_id FROM tn"


def road_from_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road line as the router matched it, from each successful trip answer."""
    trips, _ = _answers(spark, data_dir)
    return RD.trip_road(trips)


ROAD_FROM_TRIP_SQL = O.with_ctes(TRIP_OK) + f""",
c AS (SELECT change_id, generate_subscripts(cs, 1) AS pos, unnest(cs) AS c
      FROM (SELECT change_id, CAST(json_extract(body, '$.trips[0].geometry.coordinates') AS DOUBLE[][]) AS cs
            FROM tok WHERE json_array_length(json_extract(body, '$.trips')) >= 1))
SELECT change_id, CAST(pos AS INTEGER) AS pos, {O.micro_double('c[1]')} AS x_u, {O.micro_double('c[2]')} AS y_u
FROM c"""


def nearest_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest network node and snapped location for each answered road point."""
    _, near = _answers(spark, data_dir)
    return RD.nearest_nodes(near)


NEAREST_SQL = """
n AS (SELECT change_id, pos, any_value(body) AS body FROM nearest_responses GROUP BY 1, 2),
nr AS (SELECT change_id, pos, body,
              CASE WHEN NOT json_valid(body) THEN 'bad_json'
                   WHEN coalesce(json_extract_string(body, '$.code') <> 'Ok', true) THEN 'not_ok'
                   WHEN coalesce(json_type(json_extract(body, '$.waypoints[0]')), 'NULL') = 'NULL' THEN 'no_waypoint'
                   WHEN coalesce(json_type(json_extract(body, '$.waypoints[0].nodes[0]')), 'NULL')
                        NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'no_node'
                   WHEN CAST(json_extract(body, '$.waypoints[0].nodes[0]') AS BIGINT) < 0 THEN 'negative_node'
                   END AS reason
       FROM n)"""

NEAREST_NODE_SQL = O.with_ctes(NEAREST_SQL) + f"""
SELECT change_id, pos, CAST(json_extract(body, '$.waypoints[0].nodes[0]') AS BIGINT) AS node_id,
       {O.micro_double("CAST(json_extract(body, '$.waypoints[0].location[0]') AS DOUBLE)")} AS x_u,
       {O.micro_double("CAST(json_extract(body, '$.waypoints[0].location[1]') AS DOUBLE)")} AS y_u
FROM nr WHERE reason IS NULL"""


def nearest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-node answers that cannot be used, with the first reason."""
    _, near = _answers(spark, data_dir)
    return RD.nearest_reason(near).where(F.col("reason").isNotNull()).select("change_id", "pos", "reason")


NEAREST_REJECTS_SQL = O.with_ctes(NEAREST_SQL) + " SELECT change_id, pos, reason FROM nr WHERE reason IS NOT NULL"


def _road_nodes(spark, data_dir):
    trips, near = _answers(spark, data_dir)
    nodes, rejected = RD.road_nodes(_changes(spark, data_dir), trips, near)
    return nodes, rejected, trips, near


def road_nodes(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Network nodes of each changed road; rejected changes are written to a report apart."""
    nodes, rejected, _, _ = _road_nodes(spark, data_dir)
    rejected.write.mode("errorifexists").parquet(os.path.join(out_dir(spark, "road-nodes", dest), "rejected"))
    return nodes


ROAD_NODES_CTE = """
other AS (SELECT change_id, max(pos) AS n FROM vc_pts WHERE change_id NOT IN (SELECT change_id FROM tok) GROUP BY 1),
good AS (SELECT o.change_id FROM other o JOIN nr ON nr.change_id = o.change_id AND nr.reason IS NULL
         AND nr.pos BETWEEN 1 AND o.n GROUP BY o.change_id, o.n HAVING count(DISTINCT nr.pos) = o.n),
rn AS (
  SELECT change_id, pos, node_id, 'trip' AS source FROM tn WHERE change_id IN (SELECT change_id FROM vc)
  UNION ALL
  SELECT nr.change_id, nr.pos, CAST(json_extract(nr.body, '$.waypoints[0].nodes[0]') AS BIGINT), 'nearest'
  FROM nr JOIN good USING (change_id) JOIN other USING (change_id)
  WHERE nr.reason IS NULL AND nr.pos <= other.n)"""

ROAD_NODES_SQL = O.with_ctes(VALID_CHANGES, TRIP_OK, TRIP_NODE_CTES, NEAREST_SQL, ROAD_NODES_CTE) + \
    " SELECT change_id, pos, node_id, source FROM rn"

SEGMENT_PAIRS_SQL = O.with_ctes(VALID_CHANGES, TRIP_OK, TRIP_NODE_CTES, NEAREST_SQL, ROAD_NODES_CTE) + """
SELECT change_id, seq, from_node, to_node FROM (
  SELECT change_id, pos AS seq, node_id AS from_node,
         lead(node_id) OVER (PARTITION BY change_id ORDER BY pos) AS to_node FROM rn)
WHERE to_node IS NOT NULL"""


def segment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive node pairs along each changed road."""
    nodes, _, _, _ = _road_nodes(spark, data_dir)
    return RD.segment_pairs(nodes)


def segment_update_frame(spark: SparkSession, data_dir: str, speed: int = 0) -> DataFrame:
    nodes, _, trips, near = _road_nodes(spark, data_dir)
    return RD.update_lines(RD.segment_pairs(nodes), RD.road_text(nodes, trips, near), speed)


def write_update_files(lines: DataFrame, folder: str) -> None:
    """One text file per change (folder ``change_id=<id>``), lines in seq order."""
    (lines.repartition("change_id").sortWithinPartitions("change_id", "seq")
     .select("change_id", "line").write.mode("errorifexists").partitionBy("change_id").text(folder))


def segment_update_files(spark: SparkSession, data_dir: str, speed: int = 0, dest: str | None = None) -> DataFrame:
    """Speed-update lines per changed road, written as one text file per change."""
    lines = segment_update_frame(spark, data_dir, speed)
    write_update_files(lines, out_dir(spark, "segment-update-files", dest))
    return lines


def read_modified_roads(spark: SparkSession, folder: str) -> DataFrame:
    """Roads listed by the first line of each update file (``LINESTRING`` to the end).

    A missing folder lists nothing.
    """
    files = read_text_folders(spark, folder, "change_id bigint", whole_files=True)
    first = F.get(F.split(F.col("value"), "\n"), 0)
    road = F.regexp_extract(first, r"(LINESTRING.*)$", 1)
    ok = files.select("change_id", road.alias("wkt")).where(W.is_line(F.col("wkt")))
    ex = ok.select("change_id", F.posexplode(W.line_points(F.col("wkt"))).alias("p0", "pt"))
    return ex.select(F.col("change_id").cast("long"), (F.col("p0") + 1).cast("int").alias("pos"),
                     F.col("pt.x_u").alias("x_u"), F.col("pt.y_u").alias("y_u"))


def modified_roads_list(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Write the update files, then list the modified roads by reading their first lines back."""
    folder = out_dir(spark, "modified-roads", dest)
    write_update_files(segment_update_frame(spark, data_dir), folder)
    return read_modified_roads(spark, folder)


def opening_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: points of the blank map and the number of modified roads."""
    (grid, rc) = tables(spark, data_dir, "grid_points", "road_changes")
    nodes, _, _, _ = _road_nodes(spark, data_dir)
    with_pairs = RD.segment_pairs(nodes).select("change_id").distinct()
    roads = (rc.select("change_id", "area_id").distinct().join(with_pairs, "change_id", "left_semi")
             .groupBy("area_id").agg(F.count(F.lit(1)).alias("roads")))
    points = fitted_points(grid).groupBy("area_id").agg(F.count(F.lit(1)).alias("points"))
    areas = grid.select("area_id").unionByName(rc.select("area_id")).distinct()
    return areas.join(points, "area_id", "left").join(roads, "area_id", "left").select(
        "area_id", F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        F.coalesce("roads", F.lit(0)).cast("long").alias("roads"))


def road_impact(spark: SparkSession, data_dir: str, dest: str | None = None,
                cell_index: str | None = None) -> DataFrame:
    """Per change: node pairs to slow down and stored routes touched.

    Writes the speed-update files and the list of modified changes.  With
    ``cell_index`` the touched routes are found from the stored cell index.
    """
    folder = out_dir(spark, "road-impact", dest)
    changes = _changes(spark, data_dir)
    trips, near = _answers(spark, data_dir)
    nodes, _ = RD.road_nodes(changes, trips, near)
    nodes = materialize(nodes)
    pairs = RD.segment_pairs(nodes)
    write_update_files(RD.update_lines(pairs, RD.road_text(nodes, trips, near)), os.path.join(folder, "updates"))
    changes.select("change_id", "area_id", "changed_at").write.mode("errorifexists").parquet(
        os.path.join(folder, "modified"))
    n_pairs = pairs.groupBy("change_id").agg(F.count(F.lit(1)).alias("pairs"))
    hits = near_route_ids(spark, data_dir, changes, cell_index).groupBy("change_id").agg(
        F.count(F.lit(1)).alias("hits"))
    return changes.select("change_id").join(n_pairs, "change_id", "left").join(hits, "change_id", "left").select(
        "change_id", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
        F.coalesce("hits", F.lit(0)).cast("long").alias("hits"))


# ---- map clicks and stations ---------------------------------------------

def toggle_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net selection per session: points clicked an odd number of times."""
    (ev,) = tables(spark, data_dir, "selection_events")
    c = ev.groupBy("session_id", micro(F.col("lon")).alias("x_u"), micro(F.col("lat")).alias("y_u")).agg(
        F.count(F.lit(1)).alias("clicks"))
    return c.where(F.col("clicks") % 2 == 1)


TOGGLE_SELECTION_SQL = f"""
SELECT session_id, {O.micro_double('lon')} AS x_u, {O.micro_double('lat')} AS y_u, count(*) AS clicks
FROM selection_events GROUP BY 1, 2, 3 HAVING count(*) % 2 = 1"""


def snap_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest road-network node to each station (ties: smaller node id)."""
    (st, nodes) = tables(spark, data_dir, "stations", "network_nodes")
    s = st.select("station_id", micro(F.col("lon")).alias("x_u"), micro(F.col("lat")).alias("y_u"))
    n = nodes.select("node_id", micro(F.col("lon")).alias("x_u"), micro(F.col("lat")).alias("y_u"))
    return SP.nearest(s, n)


SNAP_NEAREST_SQL = O.with_ctes(O.STATIONS) + f""",
nd AS (SELECT node_id, {O.micro_double('lon')} AS x_u, {O.micro_double('lat')} AS y_u FROM network_nodes)
SELECT station_id, arg_min(node_id, (d2, node_id)) AS node_id, min(d2) AS d2 FROM (
  SELECT s.station_id, n.node_id, (n.x_u - s.x_u) * (n.x_u - s.x_u) + (n.y_u - s.y_u) * (n.y_u - s.y_u) AS d2
  FROM st s CROSS JOIN nd n) GROUP BY 1"""


def split_scenarios(scenarios: DataFrame) -> DataFrame:
    """Split scenario texts (area_id, text of lines joined by ';') back into their lines.

    One row per piece: area_id, pos, n_points and the first point.
    """
    pieces = scenarios.select("area_id", F.posexplode(F.split("text", ";")).alias("p0", "wkt"))
    ok = pieces.where(W.is_line(F.col("wkt")))
    sx, sy = W.line_start(F.col("wkt"))
    return ok.select("area_id", (F.col("p0") + 1).cast("int").alias("pos"),
                     W.line_size(F.col("wkt")).cast("int").alias("n_points"), sx.alias("x_u"), sy.alias("y_u"))


ROUTES_NEAR_ROAD_SQL = O.with_ctes(VALID_CHANGES, ROUTE_SEGS_SQL) + """
SELECT v.change_id, count(h.route_id) AS hits FROM vc v LEFT JOIN hits h USING (change_id) GROUP BY 1"""

SUBTRACT_ROUTES_SQL = O.with_ctes(VALID_CHANGES, ROUTE_SEGS_SQL, O.VALID_ROUTES) + """
SELECT route_id, sx_u, sy_u, ex_u, ey_u, seconds FROM valid_routes
WHERE route_id NOT IN (SELECT route_id FROM hits)"""

ROAD_IMPACT_SQL = O.with_ctes(VALID_CHANGES, ROUTE_SEGS_SQL, TRIP_OK, TRIP_NODE_CTES, NEAREST_SQL,
                              ROAD_NODES_CTE) + """,
np AS (SELECT change_id, count(*) - 1 AS pairs FROM rn GROUP BY 1)
SELECT v.change_id, coalesce(max(np.pairs), 0) AS pairs, count(DISTINCT h.route_id) AS hits
FROM vc v LEFT JOIN np USING (change_id) LEFT JOIN hits h USING (change_id) GROUP BY 1"""

OPENING_MAP_SQL = O.with_ctes(VALID_CHANGES, TRIP_OK, TRIP_NODE_CTES, NEAREST_SQL, ROAD_NODES_CTE, O.FITTED) + """,
areas AS (SELECT area_id FROM grid_points UNION SELECT area_id FROM road_changes),
pc AS (SELECT area_id, count(*) AS points FROM fitted GROUP BY 1),
rc AS (SELECT c.area_id, count(*) AS roads FROM (SELECT DISTINCT change_id, area_id FROM road_changes) c
       WHERE c.change_id IN (SELECT change_id FROM rn GROUP BY 1 HAVING count(*) >= 2) GROUP BY 1)
SELECT a.area_id, coalesce(points, 0) AS points, coalesce(roads, 0) AS roads
FROM areas a LEFT JOIN pc USING (area_id) LEFT JOIN rc USING (area_id)"""


ROAD_TEXT_CTE = f"""
trip_pts AS (SELECT change_id, CAST(pos AS INTEGER) AS pos, {O.micro_double('c[1]')} AS x_u,
                    {O.micro_double('c[2]')} AS y_u
             FROM (SELECT change_id, generate_subscripts(cs, 1) AS pos, unnest(cs) AS c
                   FROM (SELECT change_id, CAST(json_extract(body, '$.trips[0].geometry.coordinates') AS DOUBLE[][]) AS cs
                         FROM tok WHERE json_array_length(json_extract(body, '$.trips')) >= 1))),
near_pts AS (SELECT change_id, pos,
                    {O.micro_double("CAST(json_extract(body, '$.waypoints[0].location[0]') AS DOUBLE)")} AS x_u,
                    {O.micro_double("CAST(json_extract(body, '$.waypoints[0].location[1]') AS DOUBLE)")} AS y_u
             FROM nr WHERE reason IS NULL),
src AS (SELECT DISTINCT change_id, source FROM rn),
road_pts AS (SELECT t.* FROM trip_pts t JOIN src ON src.change_id = t.change_id AND src.source = 'trip'
             UNION ALL
             SELECT n.* FROM near_pts n JOIN src ON src.change_id = n.change_id AND src.source = 'nearest'),
road_text AS (SELECT change_id, 'LINESTRING (' || string_agg({O.fmt6('x_u')} || ' ' || {O.fmt6('y_u')}, ', ' ORDER BY pos)
                     || ')' AS road_wkt, count(*) AS n FROM road_pts GROUP BY 1),
seg AS (SELECT change_id, seq, from_node, to_node FROM (
          SELECT change_id, pos AS seq, node_id AS from_node,
                 lead(node_id) OVER (PARTITION BY change_id ORDER BY pos) AS to_node FROM rn)
        WHERE to_node IS NOT NULL)"""

_ROAD_BASE = O.with_ctes(VALID_CHANGES, TRIP_OK, TRIP_NODE_CTES, NEAREST_SQL, ROAD_NODES_CTE, ROAD_TEXT_CTE)

SEGMENT_UPDATE_FILES_SQL = _ROAD_BASE + """
SELECT s.change_id, s.seq,
       CAST(s.from_node AS VARCHAR) || ',' || CAST(s.to_node AS VARCHAR) || ',0,,' ||
       CASE WHEN s.seq = 1 THEN coalesce(t.road_wkt, '') ELSE '' END AS line
FROM seg s LEFT JOIN road_text t USING (change_id)"""

MODIFIED_ROADS_LIST_SQL = _ROAD_BASE + """
SELECT p.change_id, CAST(row_number() OVER (PARTITION BY p.change_id ORDER BY p.pos) AS INTEGER) AS pos, p.x_u, p.y_u
FROM road_pts p JOIN road_text t USING (change_id)
WHERE t.n >= 2 AND p.change_id IN (SELECT change_id FROM seg)"""
