"""Route store jobs: load, check, compact, export, append, remove, replace."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from timecover.functions.coords import line_wkt
from timecover.operators import spatial as SP
from timecover.operators.common import evaluate_once, materialize
from timecover.operators.model import planar_length
from timecover.operators import store as ST
from timecover.plans import oracle_parts as O
from timecover.plans.common import map_routes, out_dir, tables, usable_routes
from timecover.sources.responses import route_answers, usable_answers
from timecover.sources.roads import valid_changes
from timecover.sources.tables import spread_partitions
from timecover.sources.routes import (TYPED_COLUMNS, read_route_text, read_typed_store, route_reason, valid_routes,
                                     write_typed_store)


def route_store_load(spark: SparkSession, data_dir: str, dest: str | None = None,
                     cell_index: bool = False) -> DataFrame:
    """Raw route text into a typed table; unusable rows go to a quarantine with their reason.

    Writes ``routes`` (the typed table) and ``quarantine`` under the folder,
    and with ``cell_index`` also ``cells``, the segment index the near-road
    jobs read, so one load prepares a whole store version.
    """
    (routes,) = tables(spark, data_dir, "routes")
    folder = out_dir(spark, "route-store-load", dest)
    write_typed_store(routes, os.path.join(folder, "routes"))
    route_reason(routes).where(F.col("reason") != "ok").write.mode("errorifexists").parquet(
        os.path.join(folder, "quarantine"))
    if cell_index:
        SP.write_cell_index(valid_routes(spread_partitions(routes, "route_id")), os.path.join(folder, "cells"))
    return read_typed_store(spark, os.path.join(folder, "routes"))


ROUTE_STORE_LOAD_SQL = O.with_ctes(O.VALID_ROUTES) + """
SELECT route_id, sx_u, sy_u, ex_u, ey_u, CAST(n_points AS INTEGER) AS n_points, seconds, loaded_at
FROM valid_routes"""


def route_store_layout(spark: SparkSession, data_dir: str, rows_per_file: int = 1_000_000, dest: str | None = None) -> DataFrame:
    """The typed route table laid out so that the map of one station, or of one area, reads few of its files.

    Rows are ordered along a curve through cells of end points and by start
    within a cell.  An area's ends lie in few cells, and so do the ends of all
    stations but a regional base, whose rows lie together in each cell; a filter
    on either skips the other files by their statistics.  Returns what each file
    holds: its rows and the bounds of their starts and ends.
    """
    store = usable_routes(spark, data_dir).select(*TYPED_COLUMNS)
    folder = os.path.join(out_dir(spark, "route-store-layout", dest), "routes")
    files = max(1, -(-store.count() // rows_per_file))
    order = ["place", "sx_u", "sy_u", "ex_u", "ey_u"]
    (store.withColumn("place", ST.curve_place("ex_u", "ey_u"))
     .repartitionByRange(files, *order).sortWithinPartitions(*order).drop("place")
     .write.mode("errorifexists").parquet(folder))
    ends = ["sx_u", "sy_u", "ex_u", "ey_u"]
    return read_typed_store(spark, folder).groupBy(F.input_file_name().alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), *(f(c).alias(f"{c}_{f.__name__}") for c in ends for f in (F.min, F.max)))


def route_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts by the first reason each store row is unusable (``ok`` if usable)."""
    (routes,) = tables(spark, data_dir, "routes")
    return route_reason(routes).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


ROUTE_QUALITY_REPORT_SQL = f"""
SELECT CASE WHEN wkt IS NULL OR NOT regexp_full_match(wkt, '{O.LINE_RE}') THEN 'bad_text'
            WHEN seconds IS NULL THEN 'null_seconds'
            WHEN isnan(seconds) THEN 'nan_seconds'
            WHEN seconds < 0 THEN 'negative_seconds' ELSE 'ok' END AS reason,
       count(*) AS rows
FROM routes GROUP BY 1"""


def route_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end and seconds of every usable stored route, repeats kept."""
    return usable_routes(spark, data_dir).select("route_id", "sx_u", "sy_u", "ex_u", "ey_u", "seconds")


ROUTE_ENDPOINTS_SQL = O.with_ctes(O.VALID_ROUTES) + \
    " SELECT route_id, sx_u, sy_u, ex_u, ey_u, seconds FROM valid_routes"


def route_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable route cut into straight segments with bounding boxes.

    Copies of a route share its id.  Gathered by it while they are still text,
    they are cut and compared in one place, and no segment is shuffled.
    """
    (routes,) = tables(spark, data_dir, "routes")
    return SP.with_box(SP.segments(valid_routes(routes.repartition("route_id")), ["route_id"]).distinct())


ROUTE_SEGMENTS_SQL = O.with_ctes(O.ROUTE_POINTS) + f""",
pts AS (SELECT rid, route_id, seq,
               {O.micro_text("string_split_regex(part, '\\s+')[1]")} AS x_u,
               {O.micro_text("string_split_regex(part, '\\s+')[2]")} AS y_u FROM route_pts)
SELECT DISTINCT a.route_id, CAST(a.seq AS INTEGER) AS seq, a.x_u AS x1_u, a.y_u AS y1_u,
       b.x_u AS x2_u, b.y_u AS y2_u,
       least(a.x_u, b.x_u) AS xmin, least(a.y_u, b.y_u) AS ymin,
       greatest(a.x_u, b.x_u) AS xmax, greatest(a.y_u, b.y_u) AS ymax
FROM pts a JOIN pts b ON b.rid = a.rid AND b.seq = a.seq + 1"""


def route_wkt_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable route written back as canonical line text."""
    return usable_routes(spark, data_dir, geometry=True).select("route_id", line_wkt(F.col("pts")).alias("wkt")).distinct()


ROUTE_WKT_TEXT_SQL = O.with_ctes(O.ROUTE_POINTS) + f"""
SELECT DISTINCT route_id, 'LINESTRING (' || string_agg(
         {O.fmt6(O.micro_text("string_split_regex(part, '\\s+')[1]"))} || ' ' ||
         {O.fmt6(O.micro_text("string_split_regex(part, '\\s+')[2]"))}, ', ' ORDER BY seq) || ')' AS wkt
FROM route_pts GROUP BY rid, route_id"""


def _seconds_text(c):
    """The shortest text that reads back as the same number."""
    return c.cast("string")


def route_store_export(spark: SparkSession, data_dir: str, files: int = 16, dest: str | None = None) -> DataFrame:
    """Export usable routes as tab-separated text (line text, seconds) in ``files`` files."""
    folder = out_dir(spark, "route-store-export", dest)
    valid = usable_routes(spark, data_dir, geometry=True)
    text = F.concat(line_wkt(F.col("pts")), F.lit("\t"), _seconds_text(F.col("seconds")))
    valid.select(text.alias("value")).repartition(files).write.mode("errorifexists").text(folder)
    return read_route_text(spark, folder)


ROUTE_STORE_EXPORT_SQL = O.with_ctes(O.ROUTE_POINTS) + f"""
SELECT 'LINESTRING (' || string_agg(
         {O.fmt6(O.micro_text("string_split_regex(part, '\\s+')[1]"))} || ' ' ||
         {O.fmt6(O.micro_text("string_split_regex(part, '\\s+')[2]"))}, ', ' ORDER BY seq) || ')' AS wkt,
       any_value(seconds) AS seconds
FROM route_pts GROUP BY rid"""


def route_store_dedup(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Newest route per (start, end); written as a new store version.

    A max over (loaded_at, route_id) structs combines map-side, so a pair with
    many refetches never gathers its rows in one place.
    """
    valid = usable_routes(spark, data_dir)
    keys = ["sx_u", "sy_u", "ex_u", "ey_u"]
    best = valid.groupBy(*keys).agg(F.max(F.struct("loaded_at", "route_id", "seconds", "wkt")).alias("m"))
    compact = best.select(*keys, "m.route_id", "m.seconds", "m.loaded_at", "m.wkt")
    store = ST.VersionedStore(spark, out_dir(spark, "route-store-dedup", dest))
    return store.read(store.write_version(compact)).drop("wkt")


ROUTE_STORE_DEDUP_SQL = O.with_ctes(O.VALID_ROUTES) + """
SELECT sx_u, sy_u, ex_u, ey_u, route_id, seconds, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY sx_u, sy_u, ex_u, ey_u
                               ORDER BY loaded_at DESC, route_id DESC) AS rn FROM valid_routes)
WHERE rn = 1"""


def add_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per start point after appending every usable router answer to the store."""
    (resp,) = tables(spark, data_dir, "route_responses")
    store = usable_routes(spark, data_dir).select("sx_u", "sy_u").unionByName(
        usable_answers(resp).select("sx_u", "sy_u"))
    return store.groupBy("sx_u", "sy_u").agg(F.count(F.lit(1)).alias("rows"))


ADD_ROUTES_SQL = O.with_ctes(O.VALID_ROUTES, O.USABLE_ANSWERS) + """
SELECT sx_u, sy_u, count(*) AS rows FROM (
  SELECT sx_u, sy_u FROM valid_routes UNION ALL SELECT sx_u, sy_u FROM answers) GROUP BY 1, 2"""


def approx_distinct_ends(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct end points per route start (HyperLogLog, mergeable partials)."""
    valid = usable_routes(spark, data_dir)
    return valid.groupBy("sx_u", "sy_u").agg(
        F.approx_count_distinct(F.xxhash64("ex_u", "ey_u"), rsd).cast("double").alias("ends"))


# ---- router route answers ---------------------------------------------------

def parse_route_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, duration, point count and geometry ends of each route answer."""
    (resp,) = tables(spark, data_dir, "route_responses")
    a = route_answers(resp)
    c = F.col("coords")
    two = F.col("n_points") >= 2
    first, last = F.get(c, 0), F.get(c, F.size(c) - 1)
    return a.select("response_id", "parsed", "code", "seconds", "n_points",
                    F.when(two, first["x_u"]).alias("gx1_u"), F.when(two, first["y_u"]).alias("gy1_u"),
                    F.when(two, last["x_u"]).alias("gx2_u"), F.when(two, last["y_u"]).alias("gy2_u"),
                    "usable")


_GEO = "json_extract(body, '$.routes[0].geometry.coordinates')"
PARSE_ROUTE_RESPONSE_SQL = f"""
WITH a AS (
  SELECT response_id, json_valid(body) AS parsed,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.code') END AS code,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.routes[0].duration') AS DOUBLE) END AS seconds,
         CASE WHEN json_valid(body) THEN CAST(json_array_length({_GEO}) AS INTEGER) END AS n_points,
         CASE WHEN json_valid(body) THEN {_GEO} END AS g
  FROM route_responses)
SELECT response_id, parsed, code, seconds, n_points,
       CASE WHEN n_points >= 2 THEN {O.micro_text("json_extract(g, '$[0][0]')::VARCHAR")} END AS gx1_u,
       CASE WHEN n_points >= 2 THEN {O.micro_text("json_extract(g, '$[0][1]')::VARCHAR")} END AS gy1_u,
       CASE WHEN n_points >= 2 THEN {O.micro_text("json_extract(g, '$[' || (n_points - 1) || '][0]')::VARCHAR")} END AS gx2_u,
       CASE WHEN n_points >= 2 THEN {O.micro_text("json_extract(g, '$[' || (n_points - 1) || '][1]')::VARCHAR")} END AS gy2_u,
       coalesce(parsed AND code = 'Ok' AND seconds IS NOT NULL AND n_points >= 2, false) AS usable
FROM a"""


def pin_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable answers with their line forced to start and end at the asked pair."""
    (resp,) = tables(spark, data_dir, "route_responses")
    a = usable_answers(resp)
    pts = ST.pinned_coords(a)
    return a.select("response_id", ST.pinned_flag(a).alias("pinned"), F.size(pts).cast("int").alias("n_points"),
                    F.get(pts, 0)["x_u"].alias("sx_u"), F.get(pts, 0)["y_u"].alias("sy_u"),
                    F.get(pts, F.size(pts) - 1)["x_u"].alias("ex_u"),
                    F.get(pts, F.size(pts) - 1)["y_u"].alias("ey_u"))


PIN_ENDPOINTS_SQL = O.with_ctes(O.USABLE_ANSWERS) + f""",
g AS (SELECT a.*, json_extract(r.body, '$.routes[0].geometry.coordinates') AS g
      FROM answers a JOIN route_responses r USING (response_id))
SELECT response_id,
       ({O.micro_text("json_extract(g, '$[0][0]')::VARCHAR")} <> sx_u OR
        {O.micro_text("json_extract(g, '$[0][1]')::VARCHAR")} <> sy_u OR
        {O.micro_text("json_extract(g, '$[' || (n_points - 1) || '][0]')::VARCHAR")} <> ex_u OR
        {O.micro_text("json_extract(g, '$[' || (n_points - 1) || '][1]')::VARCHAR")} <> ey_u) AS pinned,
       CAST(n_points AS INTEGER) AS n_points, sx_u, sy_u, ex_u, ey_u
FROM g"""


def earliest_answers(answers: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each (start, end) pair, its usable answer with the earliest received_at (ties: smaller id)."""
    keys = ["sx_u", "sy_u", "ex_u", "ey_u"]
    a = answers.join(pairs.select(*keys).distinct(), keys, "left_semi")
    first = a.groupBy(*keys).agg(F.min(F.struct("received_at", "response_id")).alias("m"))
    return a.join(first.select(*keys, F.col("m.response_id").alias("response_id")), keys + ["response_id"])


def route_fetch(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Router answers for all missing requested pairs turned into new store routes in one run.

    The new routes (lines pinned to the asked pair) are appended to the store;
    pairs left without a usable answer are written to a report beside it.
    """
    from timecover.plans.coverage_jobs import pairs_to_fetch
    (resp,) = tables(spark, data_dir, "route_responses")
    keys = ["sx_u", "sy_u", "ex_u", "ey_u"]
    pairs = pairs_to_fetch(spark, data_dir).select(*keys).distinct()
    chosen = earliest_answers(usable_answers(resp), pairs)
    folder = out_dir(spark, "route-fetch", dest)
    ST.append_routes(spark, ST.answer_rows(chosen), os.path.join(folder, "store"))
    pairs.join(chosen.select(*keys), keys, "left_anti").write.mode("errorifexists").parquet(
        os.path.join(folder, "unanswered"))
    return chosen.select(*keys, "seconds", F.col("n_points").cast("int").alias("n_points"), "response_id")


# ---- road changes against the store -----------------------------------------

def hit_route_ids(valid: DataFrame | None, changes: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """Distinct (change_id, route_id) with the route within 20 microdegrees of the change.

    ``cells`` is a stored cell index of the routes (``write_cell_index``);
    without it the usable routes ``valid`` are cut into segments here.
    Copies of a route are not folded first: that would shuffle the whole line
    text, while the final distinct folds their (few) repeated hits for free.
    """
    road_segs = SP.segments(changes, ["change_id"])
    if cells is not None:
        return SP.near_pairs(None, road_segs, cells=cells)
    return SP.near_pairs(SP.segments(valid, ["route_id"]), road_segs)


def near_route_ids(spark: SparkSession, data_dir: str, changes: DataFrame, cell_index: str | None = None) -> DataFrame:
    """``hit_route_ids`` from the stored cell index when one is given, else from the route text."""
    if cell_index:
        return hit_route_ids(None, changes, SP.read_cell_index(spark, cell_index))
    return hit_route_ids(usable_routes(spark, data_dir, geometry=True), changes)


def subtract_routes(spark: SparkSession, data_dir: str, typed_store: str | None = None,
                    cell_index: str | None = None) -> DataFrame:
    """The store without every route hit by a road change (all copies), other repeats kept.

    ``typed_store`` and ``cell_index`` are stored forms of the route store,
    read instead of parsing its text.
    """
    (rc,) = tables(spark, data_dir, "road_changes")
    valid = map_routes(spark, data_dir, typed_store)
    hit_ids = near_route_ids(spark, data_dir, valid_changes(rc), cell_index).select("route_id").distinct()
    return valid.join(hit_ids, "route_id", "left_anti").select("route_id", "sx_u", "sy_u", "ex_u", "ey_u", "seconds")


def replaced_store(spark: SparkSession, data_dir: str, dest: str | None = None,
                   typed_store: str | None = None, cell_index: str | None = None) -> DataFrame:
    """Write the store without routes near changed roads, and with the earliest usable answer for each removed pair.

    The new version holds every route's line (``wkt``), so later road changes
    can be tested against it.  Readers switch to it only once it is complete,
    and the previous version stays readable.  ``typed_store`` and ``cell_index``
    are stored forms of the route store: the removed pairs and the routes near
    a road are then found without parsing its text.
    """
    (rc, resp) = tables(spark, data_dir, "road_changes", "route_responses")
    valid = usable_routes(spark, data_dir)
    cols = ["route_id", "sx_u", "sy_u", "ex_u", "ey_u", "seconds", "loaded_at", "wkt"]
    keys = ["sx_u", "sy_u", "ex_u", "ey_u"]
    # All copies of a route share its id, so the ids alone tell what goes.
    hit_ids = materialize(near_route_ids(spark, data_dir, valid_changes(rc), cell_index).select("route_id").distinct())
    removed = map_routes(spark, data_dir, typed_store).join(hit_ids, "route_id", "left_semi").select(*keys).distinct()
    answers = earliest_answers(usable_answers(resp), removed)
    new = answers.select(F.col("response_id").alias("route_id"), *keys, "seconds", F.col("received_at").alias("loaded_at"),
                         line_wkt(ST.pinned_coords(answers)).alias("wkt"))
    store = ST.VersionedStore(spark, out_dir(spark, "route-store-replace", dest))
    return store.read(store.write_version(valid.join(hit_ids, "route_id", "left_anti").select(*cols).unionByName(new)))


def route_store_replace(spark: SparkSession, data_dir: str, dest: str | None = None,
                        typed_store: str | None = None, cell_index: str | None = None) -> DataFrame:
    """The store after road changes: hit routes replaced by their refetched answers, read from its new version."""
    return replaced_store(spark, data_dir, dest, typed_store, cell_index).drop("wkt")


def route_speed_outliers(spark: SparkSession, data_dir: str, factor: float = 3.0) -> DataFrame:
    """Routes whose speed is above ``factor`` times or below 1/``factor`` of their start's median.

    The median (the ceil(n/2)-th smallest speed) is exact without sorting a
    whole start group in one task: a mergeable percentile sketch brackets it,
    a count places the bracket's low end, and only the rows inside the bracket
    (0.2 percent of a large group) are ranked.
    """
    valid = evaluate_once(usable_routes(spark, data_dir, geometry=True).where(F.col("seconds") > 0)
                          .select("route_id", "sx_u", "sy_u", "seconds", "pts"), "pts")
    length = planar_length("pts")
    sp = materialize(valid.select("route_id", "sx_u", "sy_u", (length / F.col("seconds")).alias("speed")))
    start = ["sx_u", "sy_u"]
    stats = sp.groupBy(*start).agg(
        F.count(F.lit(1)).alias("n"),
        # The sketch is off by a ten-thousandth of the ranks at most, a tenth of the bracket's half width.
        F.percentile_approx("speed", [0.499, 0.501], 10000).alias("br"))
    stats = stats.select(*start, "n", F.ceil(F.col("n") / 2).alias("k"),
                         F.col("br")[0].alias("lo"), F.col("br")[1].alias("hi"))
    tagged = sp.join(stats, start)
    counts = tagged.groupBy(*start).agg(
        F.sum(F.when(F.col("speed") < F.col("lo"), 1).otherwise(0)).alias("below"),
        F.sum(F.when((F.col("speed") >= F.col("lo")) & (F.col("speed") <= F.col("hi")), 1).otherwise(0)).alias("inside"))
    # If the bracket missed the k-th value (it should not), rank the whole group.
    plan = stats.join(counts, start).withColumn(
        "ok", (F.col("below") < F.col("k")) & (F.col("below") + F.col("inside") >= F.col("k")))
    cand = tagged.join(plan.select(*start, "below", "ok"), start).where(
        ~F.col("ok") | ((F.col("speed") >= F.col("lo")) & (F.col("speed") <= F.col("hi"))))
    rank_k = F.when(F.col("ok"), F.col("k") - F.col("below")).otherwise(F.col("k"))
    w = Window.partitionBy(*start).orderBy("speed", "route_id")
    med = (cand.withColumn("r", F.row_number().over(w)).where(F.col("r") == rank_k)
           .select(*start, F.col("speed").alias("median_speed")))
    out = sp.join(med, start).where((F.col("speed") > factor * F.col("median_speed"))
                                    | (F.col("speed") < F.col("median_speed") / factor))
    return out.select("route_id", "speed", "median_speed").distinct()


ROUTE_SPEED_OUTLIERS_SQL = O.with_ctes(O.ROUTE_POINTS) + f""",
pts AS (SELECT rid, route_id, seconds, seq,
               {O.micro_text("string_split_regex(part, '\\s+')[1]")} AS x_u,
               {O.micro_text("string_split_regex(part, '\\s+')[2]")} AS y_u FROM route_pts WHERE seconds > 0),
len AS (SELECT a.rid, a.route_id, a.seconds, sum(sqrt(power(b.x_u - a.x_u, 2) + power(b.y_u - a.y_u, 2))) AS length
        FROM pts a JOIN pts b ON b.rid = a.rid AND b.seq = a.seq + 1 GROUP BY 1, 2, 3),
sp AS (SELECT l.route_id, l.length / l.seconds AS speed, p.x_u AS sx_u, p.y_u AS sy_u
       FROM len l JOIN pts p ON p.rid = l.rid AND p.seq = 1),
rk AS (SELECT *, row_number() OVER (PARTITION BY sx_u, sy_u ORDER BY speed) AS r,
              count(*) OVER (PARTITION BY sx_u, sy_u) AS n FROM sp),
med AS (SELECT sx_u, sy_u, speed AS median_speed FROM rk WHERE r = CAST(ceil(n / 2.0) AS BIGINT))
SELECT DISTINCT route_id, speed, median_speed FROM sp JOIN med USING (sx_u, sy_u)
WHERE speed > 3 * median_speed OR speed < median_speed / 3"""


def _route_fetch_sql():
    from timecover.plans.coverage_jobs import PAIRS_CTE
    return O.with_ctes(O.VALID_ROUTES, O.REQUEST_POINTS, O.REGULAR, PAIRS_CTE, O.USABLE_ANSWERS) + """,
dp AS (SELECT DISTINCT sx_u, sy_u, ex_u, ey_u FROM pairs),
ranked AS (SELECT a.*, row_number() OVER (PARTITION BY a.sx_u, a.sy_u, a.ex_u, a.ey_u
                                          ORDER BY a.received_at, a.response_id) AS rn
           FROM answers a JOIN dp USING (sx_u, sy_u, ex_u, ey_u))
SELECT sx_u, sy_u, ex_u, ey_u, seconds, CAST(n_points AS INTEGER) AS n_points, response_id FROM ranked WHERE rn = 1"""


ROUTE_FETCH_SQL = _route_fetch_sql()


def _route_store_replace_sql():
    from timecover.plans.road_sql import ROUTE_SEGS_SQL, VALID_CHANGES
    return O.with_ctes(VALID_CHANGES, ROUTE_SEGS_SQL, O.VALID_ROUTES, O.USABLE_ANSWERS) + """,
hit_rows AS (SELECT * FROM valid_routes WHERE route_id IN (SELECT route_id FROM hits)),
dp AS (SELECT DISTINCT sx_u, sy_u, ex_u, ey_u FROM hit_rows),
ranked AS (SELECT a.*, row_number() OVER (PARTITION BY a.sx_u, a.sy_u, a.ex_u, a.ey_u
                                          ORDER BY a.received_at, a.response_id) AS rn
           FROM answers a JOIN dp USING (sx_u, sy_u, ex_u, ey_u))
SELECT route_id, sx_u, sy_u, ex_u, ey_u, seconds, loaded_at FROM valid_routes
WHERE route_id NOT IN (SELECT route_id FROM hits)
UNION ALL
SELECT response_id, sx_u, sy_u, ex_u, ey_u, seconds, received_at FROM ranked WHERE rn = 1"""


ROUTE_STORE_REPLACE_SQL = _route_store_replace_sql()
