"""Time-map jobs over coverage requests and the route store.

Each function takes (spark, data_dir) and returns a lazy DataFrame; the
``*_SQL`` constants are reference queries (DuckDB) that state the same result
row by row for tests.  Jobs that need only route starts, ends and seconds
also take ``typed_store``: a typed route table written by ``route_store_load``,
read instead of parsing the route text again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from timecover.functions.coords import fmt6, micro
from timecover.operators import coverage as C
from timecover.plans import oracle_parts as O
from timecover.plans.common import map_routes, out_dir, tables
from timecover.sources.grid import fitted_points, regular_points
from timecover.sources.requests import request_points
from timecover.sources.responses import usable_answers
from timecover.sources.routes import route_starts
from timecover.operators.store import answer_rows, append_routes
from timecover.sources.routes import valid_routes, write_typed_store


def _points(spark, data_dir):
    (req,) = tables(spark, data_dir, "coverage_requests")
    return req, request_points(req)


# ---- time map ---------------------------------------------------------------

def coverage_map(spark: SparkSession, data_dir: str, typed_store: str | None = None) -> DataFrame:
    """Fastest stored time from any point of each request to every end it reaches."""
    _, pts = _points(spark, data_dir)
    return C.coverage_map(pts, map_routes(spark, data_dir, typed_store))


COVERAGE_MAP_SQL = O.with_ctes(O.VALID_ROUTES, O.REQUEST_POINTS, O.COVERAGE) + " SELECT * FROM cov"


def coverage_from_typed_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The time map of each request, read from the typed route table.

    ``store`` is a typed table as written by ``route_store_load``; without it
    the table is loaded from the route store of ``data_dir`` first.  The line
    text is then parsed once per store version, and every map after that
    scans only the start, end and seconds columns, with no text parsing.
    """
    if store is None:
        (routes,) = tables(spark, data_dir, "routes")
        store = os.path.join(out_dir(spark, "typed-store"), "routes")
        write_typed_store(routes, store)
    return coverage_map(spark, data_dir, typed_store=store)


def coverage_bands(spark: SparkSession, data_dir: str, typed_store: str | None = None) -> DataFrame:
    """Time map rows labelled with their display band."""
    return C.with_bands(coverage_map(spark, data_dir, typed_store))


_BAND_SQL = ("CASE WHEN seconds = 0 THEN 'magenta' WHEN seconds < 420 THEN 'green' "
             "WHEN seconds < 840 THEN 'yellow' WHEN seconds < 1260 THEN 'red' ELSE 'black' END")
COVERAGE_BANDS_SQL = COVERAGE_MAP_SQL.replace(" SELECT * FROM cov", f" SELECT *, {_BAND_SQL} AS band FROM cov")


def band_shares(spark: SparkSession, data_dir: str, typed_store: str | None = None) -> DataFrame:
    """Per request and band: reached end points and their share."""
    _, pts = _points(spark, data_dir)
    return C.band_shares(pts, map_routes(spark, data_dir, typed_store))


BAND_SHARES_SQL = O.with_ctes(O.VALID_ROUTES, O.REQUEST_POINTS, O.COVERAGE) + f""",
b AS (SELECT request_id, {_BAND_SQL} AS band FROM cov)
SELECT request_id, band, count(*) AS points,
       count(*) / sum(count(*)) OVER (PARTITION BY request_id) AS share
FROM b GROUP BY 1, 2"""


def coverage_json(spark: SparkSession, data_dir: str, typed_store: str | None = None) -> DataFrame:
    """Each request's time map as one JSON object keyed by point text."""
    return C.coverage_json(coverage_map(spark, data_dir, typed_store))


def coverage_or_empty(spark: SparkSession, data_dir: str, typed_store: str | None = None) -> DataFrame:
    """The map as served: requests without usable points get their area's blank map."""
    req, pts = _points(spark, data_dir)
    (grid,) = tables(spark, data_dir, "grid_points")
    return C.coverage_or_blank(req, pts, map_routes(spark, data_dir, typed_store), fitted_points(grid))


COVERAGE_OR_EMPTY_SQL = O.with_ctes(O.VALID_ROUTES, O.REQUEST_POINTS, O.COVERAGE, O.FITTED) + """
SELECT * FROM cov
UNION ALL
SELECT q.request_id, f.x_u, f.y_u, 3000.0 AS seconds
FROM coverage_requests q JOIN fitted f ON f.area_id = q.area_id
WHERE q.request_id NOT IN (SELECT request_id FROM req_points)"""


def empty_coverage_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank map per area: every fitted grid point at the placeholder time."""
    (grid,) = tables(spark, data_dir, "grid_points")
    return C.blank_map(fitted_points(grid))


EMPTY_COVERAGE_MAP_SQL = O.with_ctes(O.FITTED) + " SELECT area_id, x_u, y_u, 3000.0 AS seconds FROM fitted"


def coverage_per_station(spark: SparkSession, data_dir: str, typed_store: str | None = None) -> DataFrame:
    """Time map of each known station alone."""
    (st,) = tables(spark, data_dir, "stations")
    s = st.select("station_id", micro(F.col("lon")).alias("x_u"), micro(F.col("lat")).alias("y_u"))
    return C.fastest_from(s, map_routes(spark, data_dir, typed_store), ["station_id"])


COVERAGE_PER_STATION_SQL = O.with_ctes(O.VALID_ROUTES, O.STATIONS) + """
SELECT s.station_id, r.ex_u AS x_u, r.ey_u AS y_u, min(r.seconds) AS seconds
FROM st s JOIN valid_routes r ON r.sx_u = s.x_u AND r.sy_u = s.y_u
GROUP BY 1, 2, 3"""


def routes_from_stations(spark: SparkSession, data_dir: str, typed_store: str | None = None) -> DataFrame:
    """Usable stored routes that start at a known station: the routes every station map is built from."""
    cols = ["route_id", "sx_u", "sy_u", "ex_u", "ey_u", "seconds"]
    return C.routes_from(rounded_points(spark, data_dir), map_routes(spark, data_dir, typed_store).select(*cols))


ROUTES_FROM_STATIONS_SQL = O.with_ctes(O.VALID_ROUTES, O.STATIONS) + """
SELECT route_id, sx_u, sy_u, ex_u, ey_u, seconds FROM valid_routes r
WHERE EXISTS (SELECT 1 FROM st s WHERE s.x_u = r.sx_u AND s.y_u = r.sy_u)"""


def rounded_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's position as half-up microdegrees, the key that route starts are matched on."""
    (st,) = tables(spark, data_dir, "stations")
    return st.select("station_id", micro(F.col("lon")).alias("x_u"), micro(F.col("lat")).alias("y_u"))


ROUNDED_POINTS_SQL = O.with_ctes(O.STATIONS) + " SELECT station_id, x_u, y_u FROM st"


def coverage_sweep(spark: SparkSession, data_dir: str, typed_store: str | None = None) -> DataFrame:
    """Coverage as each request's points are added one at a time."""
    _, pts = _points(spark, data_dir)
    return C.coverage_sweep(pts, map_routes(spark, data_dir, typed_store))


COVERAGE_SWEEP_SQL = O.with_ctes(O.VALID_ROUTES, O.REQUEST_POINTS) + """,
n AS (SELECT request_id, max(pos) AS n FROM req_points GROUP BY 1),
ks AS (SELECT request_id, CAST(unnest(range(1, n + 1)) AS INTEGER) AS k FROM n)
SELECT ks.request_id, ks.k, r.ex_u AS x_u, r.ey_u AS y_u, min(r.seconds) AS seconds
FROM ks JOIN req_points p ON p.request_id = ks.request_id AND p.pos <= ks.k
JOIN valid_routes r ON r.sx_u = p.x_u AND r.sy_u = p.y_u
GROUP BY 1, 2, 3, 4"""


def coverage_isolated(spark: SparkSession, data_dir: str, typed_store: str | None = None) -> DataFrame:
    """One map per requested point on its own, with answers only for points lacking routes."""
    _, pts = _points(spark, data_dir)
    (resp,) = tables(spark, data_dir, "route_responses")
    routes = map_routes(spark, data_dir, typed_store)
    return C.per_point_isolated(pts, routes, usable_answers(resp), route_starts(routes))


COVERAGE_ISOLATED_SQL = O.with_ctes(O.VALID_ROUTES, O.REQUEST_POINTS, O.USABLE_ANSWERS) + """,
starts AS (SELECT DISTINCT sx_u, sy_u FROM valid_routes)
SELECT p.request_id, p.pos, r.ex_u AS x_u, r.ey_u AS y_u, min(r.seconds) AS seconds
FROM req_points p JOIN valid_routes r ON r.sx_u = p.x_u AND r.sy_u = p.y_u GROUP BY 1, 2, 3, 4
UNION ALL
SELECT p.request_id, p.pos, a.ex_u, a.ey_u, min(a.seconds)
FROM req_points p JOIN answers a ON a.sx_u = p.x_u AND a.sy_u = p.y_u
WHERE NOT EXISTS (SELECT 1 FROM starts s WHERE s.sx_u = p.x_u AND s.sy_u = p.y_u)
GROUP BY 1, 2, 3, 4"""


def fetched_routes(points: DataFrame, routes: DataFrame, answers: DataFrame) -> DataFrame:
    """Usable answers whose asked start is a requested point with no stored routes.

    Returned as store rows (route_id, wkt, seconds, loaded_at), lines pinned
    to the asked pair.
    """
    missing = C.missing_points(points, route_starts(routes)).select(
        F.col("x_u").alias("sx_u"), F.col("y_u").alias("sy_u")).distinct()
    return answer_rows(answers.join(missing, ["sx_u", "sy_u"], "left_semi"))


def coverage_with_fetch(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                        typed_store: str | None = None) -> DataFrame:
    """Time maps after adding router answers for requested points with no stored routes.

    The answers are appended to the store as new rows (existing rows are not
    touched) and the maps are computed over the appended store.
    """
    _, pts = _points(spark, data_dir)
    (resp,) = tables(spark, data_dir, "route_responses")
    routes = map_routes(spark, data_dir, typed_store)
    new_rows = fetched_routes(pts, routes, usable_answers(resp))
    appended = append_routes(spark, new_rows, out_dir(spark, "route-store-append", store_dir))
    store = routes.select("sx_u", "sy_u", "ex_u", "ey_u", "seconds").unionByName(
        valid_routes(appended).select("sx_u", "sy_u", "ex_u", "ey_u", "seconds"))
    return C.coverage_map(pts, store)


COVERAGE_WITH_FETCH_SQL = O.with_ctes(O.VALID_ROUTES, O.REQUEST_POINTS, O.USABLE_ANSWERS) + """,
starts AS (SELECT DISTINCT sx_u, sy_u FROM valid_routes),
missing AS (SELECT DISTINCT x_u, y_u FROM req_points p
            WHERE NOT EXISTS (SELECT 1 FROM starts s WHERE s.sx_u = p.x_u AND s.sy_u = p.y_u)),
store AS (SELECT sx_u, sy_u, ex_u, ey_u, seconds FROM valid_routes
          UNION ALL
          SELECT a.sx_u, a.sy_u, a.ex_u, a.ey_u, a.seconds FROM answers a
          JOIN missing m ON m.x_u = a.sx_u AND m.y_u = a.sy_u)
SELECT p.request_id, r.ex_u AS x_u, r.ey_u AS y_u, min(r.seconds) AS seconds
FROM (SELECT DISTINCT request_id, x_u, y_u FROM req_points) p
JOIN store r ON r.sx_u = p.x_u AND r.sy_u = p.y_u
GROUP BY 1, 2, 3"""


# ---- requests and missing starts -------------------------------------------

def found_starts(spark: SparkSession, data_dir: str, typed_store: str | None = None) -> DataFrame:
    """Per request: points asked, distinct points, and points with stored routes."""
    req, pts = _points(spark, data_dir)
    return C.found_starts(req, pts, route_starts(map_routes(spark, data_dir, typed_store)))


FOUND_STARTS_SQL = O.with_ctes(O.VALID_ROUTES, O.REQUEST_POINTS) + """,
starts AS (SELECT DISTINCT sx_u, sy_u FROM valid_routes),
per AS (SELECT request_id, count(*) AS requested,
               count(DISTINCT (x_u, y_u)) AS distinct_points FROM req_points GROUP BY 1),
fnd AS (SELECT request_id, count(*) AS found
        FROM (SELECT DISTINCT request_id, x_u, y_u FROM req_points) p
        JOIN starts s ON s.sx_u = p.x_u AND s.sy_u = p.y_u GROUP BY 1)
SELECT q.request_id, coalesce(requested, 0) AS requested,
       coalesce(distinct_points, 0) AS distinct_points, coalesce(found, 0) AS found,
       coalesce(found, 0) < coalesce(requested, 0) AS needs_fetch
FROM coverage_requests q LEFT JOIN per USING (request_id) LEFT JOIN fnd USING (request_id)"""


def missing_stations(spark: SparkSession, data_dir: str, typed_store: str | None = None) -> DataFrame:
    """Requested points with no stored route starting at them."""
    _, pts = _points(spark, data_dir)
    return C.missing_points(pts, route_starts(map_routes(spark, data_dir, typed_store)))


MISSING_STATIONS_SQL = O.with_ctes(O.VALID_ROUTES, O.REQUEST_POINTS) + """
SELECT DISTINCT request_id, x_u, y_u FROM req_points p
WHERE NOT EXISTS (SELECT 1 FROM valid_routes r WHERE r.sx_u = p.x_u AND r.sy_u = p.y_u)"""


def pairs_to_fetch_frame(req: DataFrame, pts: DataFrame, routes: DataFrame, grid: DataFrame) -> DataFrame:
    missing = C.missing_points(pts, route_starts(routes))
    area = req.select("request_id", "area_id")
    reg = regular_points(grid).select("area_id", F.col("x_u").alias("ex_u"), F.col("y_u").alias("ey_u"))
    return (missing.join(area, "request_id").join(reg, "area_id")
            .select("request_id", F.col("x_u").alias("sx_u"), F.col("y_u").alias("sy_u"), "ex_u", "ey_u"))


def pairs_to_fetch(spark: SparkSession, data_dir: str, typed_store: str | None = None) -> DataFrame:
    """(start, end) pairs to ask a router for: each missing point with its area's regular grid."""
    req, pts = _points(spark, data_dir)
    (grid,) = tables(spark, data_dir, "grid_points")
    return pairs_to_fetch_frame(req, pts, map_routes(spark, data_dir, typed_store), grid)


PAIRS_CTE = """
missing AS (SELECT DISTINCT request_id, x_u, y_u FROM req_points p
            WHERE NOT EXISTS (SELECT 1 FROM valid_routes r WHERE r.sx_u = p.x_u AND r.sy_u = p.y_u)),
pairs AS (SELECT m.request_id, m.x_u AS sx_u, m.y_u AS sy_u, g.x_u AS ex_u, g.y_u AS ey_u
          FROM missing m JOIN coverage_requests q ON q.request_id = m.request_id
          JOIN regular g ON g.area_id = q.area_id)"""

PAIRS_TO_FETCH_SQL = O.with_ctes(O.VALID_ROUTES, O.REQUEST_POINTS, O.REGULAR, PAIRS_CTE) + " SELECT * FROM pairs"


def parse_request_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point occurrence of each request, in order."""
    _, pts = _points(spark, data_dir)
    return pts.select("request_id", "pos", "x_u", "y_u")


PARSE_REQUEST_POINTS_SQL = O.with_ctes(O.REQUEST_POINTS) + " SELECT request_id, pos, x_u, y_u FROM req_points"


def _joined_points(pts: DataFrame, item, sep: str) -> DataFrame:
    ordered = F.array_sort(F.collect_list(F.struct("pos", item.alias("t"))))
    return pts.groupBy("request_id").agg(F.array_join(F.transform(ordered, lambda s: s["t"]), sep).alias("v"))


def pair_request_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's points as the compact ``x,y;x,y`` router text."""
    _, pts = _points(spark, data_dir)
    item = F.concat(fmt6(F.col("x_u")), F.lit(","), fmt6(F.col("y_u")))
    return _joined_points(pts, item, ";").withColumnRenamed("v", "coords")


PAIR_REQUEST_KEY_SQL = O.with_ctes(O.REQUEST_POINTS) + f"""
SELECT request_id, string_agg({O.fmt6('x_u')} || ',' || {O.fmt6('y_u')}, ';' ORDER BY pos) AS coords
FROM req_points GROUP BY 1"""


def request_collection_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request rewritten as a canonical ``GEOMETRYCOLLECTION(POINT(x y),...)``."""
    _, pts = _points(spark, data_dir)
    item = F.concat(F.lit("POINT("), fmt6(F.col("x_u")), F.lit(" "), fmt6(F.col("y_u")), F.lit(")"))
    j = _joined_points(pts, item, ",")
    return j.select("request_id", F.concat(F.lit("GEOMETRYCOLLECTION("), F.col("v"), F.lit(")")).alias("wkt"))


REQUEST_COLLECTION_TEXT_SQL = O.with_ctes(O.REQUEST_POINTS) + f"""
SELECT request_id, 'GEOMETRYCOLLECTION(' ||
       string_agg('POINT(' || {O.fmt6('x_u')} || ' ' || {O.fmt6('y_u')} || ')', ',' ORDER BY pos) || ')' AS wkt
FROM req_points GROUP BY 1"""


# ---- questions about a request's map ---------------------------------------

def unreached_points(spark: SparkSession, data_dir: str, typed_store: str | None = None) -> DataFrame:
    """Regular grid points of a request's area that none of its points reaches."""
    req, pts = _points(spark, data_dir)
    (grid,) = tables(spark, data_dir, "grid_points")
    regular = regular_points(grid)
    reached = C.map_in_area(req, pts, map_routes(spark, data_dir, typed_store), regular)
    cand = req.select("request_id", "area_id").join(regular, "area_id")
    return cand.join(reached, ["request_id", "x_u", "y_u"], "left_anti").select("request_id", "x_u", "y_u")


UNREACHED_POINTS_SQL = O.with_ctes(O.VALID_ROUTES, O.REQUEST_POINTS, O.COVERAGE, O.REGULAR) + """
SELECT q.request_id, g.x_u, g.y_u FROM coverage_requests q JOIN regular g ON g.area_id = q.area_id
WHERE NOT EXISTS (SELECT 1 FROM cov c WHERE c.request_id = q.request_id AND c.x_u = g.x_u AND c.y_u = g.y_u)"""


def station_marginal_loss(spark: SparkSession, data_dir: str, typed_store: str | None = None) -> DataFrame:
    """For each requested point: end points that get slower or unreached without it.

    Dropping p hurts an end point exactly when p alone holds the best time
    there, so the ends that each p holds alone answer every p at once.
    """
    _, pts = _points(spark, data_dir)
    distinct = pts.select("request_id", "x_u", "y_u").distinct()
    sole = C.sole_fastest(pts, map_routes(spark, data_dir, typed_store))
    return distinct.join(sole, ["request_id", "x_u", "y_u"], "left").select(
        "request_id", "x_u", "y_u", F.coalesce("worse", F.lit(0)).cast("long").alias("worse"))


STATION_MARGINAL_LOSS_SQL = O.with_ctes(O.VALID_ROUTES, O.REQUEST_POINTS, O.COVERAGE) + """,
dp AS (SELECT DISTINCT request_id, x_u, y_u FROM req_points),
without_p AS (
  SELECT d.request_id, d.x_u AS px, d.y_u AS py, r.ex_u, r.ey_u, min(r.seconds) AS seconds
  FROM dp d JOIN dp o ON o.request_id = d.request_id AND (o.x_u <> d.x_u OR o.y_u <> d.y_u)
  JOIN valid_routes r ON r.sx_u = o.x_u AND r.sy_u = o.y_u
  GROUP BY 1, 2, 3, 4, 5)
SELECT d.request_id, d.x_u, d.y_u,
       (SELECT count(*) FROM cov c
        LEFT JOIN without_p w ON w.request_id = c.request_id AND w.px = d.x_u AND w.py = d.y_u
                              AND w.ex_u = c.x_u AND w.ey_u = c.y_u
        WHERE c.request_id = d.request_id AND (w.seconds IS NULL OR w.seconds > c.seconds)) AS worse
FROM dp d"""


def approx_coverage_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000,
                              typed_store: str | None = None) -> DataFrame:
    """Approximate median and 90th percentile of each request's map times.

    The percentile sketch merges partial summaries, so a request with a huge
    map never gathers its values in one task; rank error is at most n/accuracy.
    """
    cov = coverage_map(spark, data_dir, typed_store)
    q = F.percentile_approx("seconds", [0.5, 0.9], accuracy)
    return (cov.groupBy("request_id").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("request_id", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))
