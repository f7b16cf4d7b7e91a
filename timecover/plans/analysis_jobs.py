"""Area coverage questions: gaps, summaries, best station, completeness, siting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecover.functions.coords import micro
from timecover.operators import analysis as A
from timecover.operators import coverage as C
from timecover.plans import oracle_parts as O
from timecover.plans.common import map_routes, tables
from timecover.sources.grid import regular_points
from timecover.sources.requests import request_points


def station_inputs(spark, data_dir, typed_store=None):
    """Stations with their positions, usable routes and regular grid points."""
    (st, grid) = tables(spark, data_dir, "stations", "grid_points")
    s = st.select("station_id", "area_id", micro(F.col("lon")).alias("x_u"), micro(F.col("lat")).alias("y_u"))
    return s, map_routes(spark, data_dir, typed_store), regular_points(grid)


def _best(spark, data_dir, typed_store=None):
    s, routes, reg = station_inputs(spark, data_dir, typed_store)
    return A.area_best(reg, A.station_point_times(s, routes, reg))


_AREA_TIMES = """
times AS (SELECT s.area_id, s.station_id, r.ex_u AS x_u, r.ey_u AS y_u, min(r.seconds) AS seconds
          FROM st s JOIN valid_routes r ON r.sx_u = s.x_u AND r.sy_u = s.y_u
          JOIN regular g ON g.area_id = s.area_id AND g.x_u = r.ex_u AND g.y_u = r.ey_u
          GROUP BY 1, 2, 3, 4),
best AS (SELECT g.area_id, g.x_u, g.y_u, min(t.seconds) AS best_seconds FROM regular g
         LEFT JOIN times t ON t.area_id = g.area_id AND t.x_u = g.x_u AND t.y_u = g.y_u GROUP BY 1, 2, 3)"""

_BASE = O.with_ctes(O.VALID_ROUTES, O.STATIONS, O.REGULAR, _AREA_TIMES)


def coverage_gaps(spark: SparkSession, data_dir: str, typed_store: str | None = None) -> DataFrame:
    """Regular points an area's own stations cannot reach within 840 seconds, or at all."""
    b = _best(spark, data_dir, typed_store)
    return b.where(F.col("best_seconds").isNull() | (F.col("best_seconds") >= 840))


COVERAGE_GAPS_SQL = _BASE + " SELECT * FROM best WHERE best_seconds IS NULL OR best_seconds >= 840"


def area_coverage_summary(spark: SparkSession, data_dir: str, typed_store: str | None = None) -> DataFrame:
    """Per area: regular points, those reached within 420 and 840 seconds, and those unreached."""
    return A.coverage_summary(_best(spark, data_dir, typed_store))


AREA_COVERAGE_SUMMARY_SQL = _BASE + """
SELECT area_id, count(*) AS points, count(*) FILTER (WHERE best_seconds < 420) AS within_420,
       count(*) FILTER (WHERE best_seconds < 840) AS within_840,
       count(*) FILTER (WHERE best_seconds IS NULL) AS unreached FROM best GROUP BY 1"""


def best_station_per_point(spark: SparkSession, data_dir: str, typed_store: str | None = None) -> DataFrame:
    """For each reached regular point, the area's fastest station."""
    s, routes, reg = station_inputs(spark, data_dir, typed_store)
    return A.best_station(A.station_point_times(s, routes, reg))


BEST_STATION_PER_POINT_SQL = _BASE + """
SELECT area_id, x_u, y_u, arg_min(station_id, (seconds, station_id)) AS station_id, min(seconds) AS seconds
FROM times GROUP BY 1, 2, 3"""


def station_completeness(spark: SparkSession, data_dir: str, typed_store: str | None = None) -> DataFrame:
    """How much of its area's regular grid each station has stored routes to."""
    s, routes, reg = station_inputs(spark, data_dir, typed_store)
    return A.completeness(s, routes, reg)


STATION_COMPLETENESS_SQL = O.with_ctes(O.VALID_ROUTES, O.STATIONS, O.REGULAR) + """,
gc AS (SELECT area_id, count(*) AS grid FROM regular GROUP BY 1),
sc AS (SELECT s.station_id, count(DISTINCT (g.x_u, g.y_u)) AS stored FROM st s
       JOIN valid_routes r ON r.sx_u = s.x_u AND r.sy_u = s.y_u
       JOIN regular g ON g.area_id = s.area_id AND g.x_u = r.ex_u AND g.y_u = r.ey_u GROUP BY 1)
SELECT s.station_id, coalesce(grid, 0) AS grid, coalesce(stored, 0) AS stored,
       CASE WHEN coalesce(grid, 0) > 0 THEN coalesce(stored, 0) / grid END AS share
FROM st s LEFT JOIN gc USING (area_id) LEFT JOIN sc USING (station_id)"""


def request_vs_area_stations(spark: SparkSession, data_dir: str, typed_store: str | None = None) -> DataFrame:
    """Each request's map compared, point by point over its area's regular grid, with all the area's stations.

    Shows what a chosen set of points gains or gives up against the full
    station set of its area: per reached point, both times and whether the
    request is faster, slower, the same, or the only side to reach it.
    """
    s, routes, reg = station_inputs(spark, data_dir, typed_store)
    (req,) = tables(spark, data_dir, "coverage_requests")
    best = A.area_best(reg, A.station_point_times(s, routes, reg))
    return A.compare_with_area(req, C.map_in_area(req, request_points(req), routes, reg), best)


REQUEST_VS_AREA_STATIONS_SQL = O.with_ctes(O.VALID_ROUTES, O.STATIONS, O.REGULAR, _AREA_TIMES,
                                           O.REQUEST_POINTS, O.COVERAGE) + """,
cmp AS (SELECT q.request_id, b.x_u, b.y_u, c.seconds, b.best_seconds AS area_seconds
        FROM coverage_requests q JOIN best b ON b.area_id = q.area_id
        LEFT JOIN cov c ON c.request_id = q.request_id AND c.x_u = b.x_u AND c.y_u = b.y_u)
SELECT *, CASE WHEN area_seconds IS NULL THEN 'gained' WHEN seconds IS NULL THEN 'lost'
               WHEN seconds < area_seconds THEN 'faster' WHEN seconds > area_seconds THEN 'slower'
               ELSE 'same' END AS change
FROM cmp WHERE seconds IS NOT NULL OR area_seconds IS NOT NULL"""


def greedy_station_siting(spark: SparkSession, data_dir: str, k: int = 3, limit_seconds: float = 840.0,
                          typed_store: str | None = None) -> DataFrame:
    """Greedy pick, per area, of the stations adding the most points reachable within 840 seconds."""
    s, routes, reg = station_inputs(spark, data_dir, typed_store)
    covers = A.station_point_times(s, routes, reg).where(F.col("seconds") < limit_seconds) \
        .select("area_id", "station_id", "x_u", "y_u")
    return A.greedy_siting(s, covers, k)
