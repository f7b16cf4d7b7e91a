"""Station and area questions over the time maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timecover.operators.common import checked_broadcast, materialize
from timecover.operators.coverage import fastest_from


def station_point_times(stations: DataFrame, routes: DataFrame, regular: DataFrame) -> DataFrame:
    """area_id, station_id, x_u, y_u, seconds: each station's best time to its own area's regular points."""
    per = fastest_from(stations.select("station_id", "area_id", "x_u", "y_u"), routes, ["station_id", "area_id"])
    return per.join(regular, ["area_id", "x_u", "y_u"], "left_semi")


def area_best(regular: DataFrame, times: DataFrame) -> DataFrame:
    """Every regular point with the best time of its area's stations (null if unreached)."""
    best = times.groupBy("area_id", "x_u", "y_u").agg(F.min("seconds").alias("best_seconds"))
    return regular.join(best, ["area_id", "x_u", "y_u"], "left")


def coverage_summary(best: DataFrame) -> DataFrame:
    b = F.col("best_seconds")
    return best.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(b < 420, 1)).alias("within_420"),
        F.count(F.when(b < 840, 1)).alias("within_840"),
        F.count(F.when(b.isNull(), 1)).alias("unreached"))


def best_station(times: DataFrame) -> DataFrame:
    """Per reached point: the fastest station (ties: smaller station_id) and its time."""
    m = times.groupBy("area_id", "x_u", "y_u").agg(F.min(F.struct("seconds", "station_id")).alias("m"))
    return m.select("area_id", "x_u", "y_u", F.col("m.station_id").alias("station_id"),
                    F.col("m.seconds").alias("seconds"))


def completeness(stations: DataFrame, routes: DataFrame, regular: DataFrame) -> DataFrame:
    """Per station: its area's regular points, those it has stored routes to, and the share."""
    st = stations.select("station_id", "area_id", "x_u", "y_u")
    starts = st.select(F.col("x_u").alias("sx_u"), F.col("y_u").alias("sy_u"), "station_id", "area_id")
    # Filter routes to station starts first (broadcast, no shuffle of the store),
    # then fold repeats of (station, end) map-side.
    reached = (routes.select("sx_u", "sy_u", "ex_u", "ey_u").join(checked_broadcast(starts), ["sx_u", "sy_u"])
               .select("station_id", "area_id", F.col("ex_u").alias("x_u"), F.col("ey_u").alias("y_u"))
               .join(regular, ["area_id", "x_u", "y_u"], "left_semi").distinct()
               .groupBy("station_id").agg(F.count(F.lit(1)).alias("stored")))
    grid = regular.groupBy("area_id").agg(F.count(F.lit(1)).alias("grid"))
    out = st.join(grid, "area_id", "left").join(reached, "station_id", "left").select(
        "station_id", F.coalesce("grid", F.lit(0)).cast("long").alias("grid"),
        F.coalesce("stored", F.lit(0)).cast("long").alias("stored"))
    return out.withColumn("share", F.when(F.col("grid") > 0, F.col("stored") / F.col("grid")))


def greedy_siting(stations: DataFrame, covers: DataFrame, k: int = 3) -> DataFrame:
    """Greedy maximum coverage per area, ``k`` steps.

    ``covers`` holds (area_id, station_id, x_u, y_u) for points a station
    covers.  Each step is one distributed pass: count every unpicked station's
    new points, take the best per area (ties: smaller station_id), and mark
    its points covered.  ``covers`` and the state between steps are kept in the
    shared checkpoint folder, so the routes are read once and the plan does not
    grow with k.
    """
    covers = materialize(covers)
    st = stations.select("area_id", "station_id").distinct()
    covered = covers.select("area_id", "x_u", "y_u").limit(0)
    picked = None
    steps = []
    for step in range(1, k + 1):
        remaining = st if picked is None else st.join(picked, ["area_id", "station_id"], "left_anti")
        fresh = covers.join(covered, ["area_id", "x_u", "y_u"], "left_anti")
        gains = fresh.groupBy("area_id", "station_id").agg(F.count(F.lit(1)).alias("gain"))
        scored = remaining.join(gains, ["area_id", "station_id"], "left").withColumn(
            "gain", F.coalesce("gain", F.lit(0)).cast("long"))
        best = (scored.groupBy("area_id").agg(F.max(F.struct("gain", (-F.col("station_id")).alias("neg"))).alias("m"))
                .select("area_id", (-F.col("m.neg")).alias("station_id"), F.col("m.gain").alias("gain"),
                        F.lit(step).alias("step"))).checkpoint()
        steps.append(best)
        new_pts = covers.join(best.select("area_id", "station_id"), ["area_id", "station_id"], "left_semi") \
            .select("area_id", "x_u", "y_u")
        covered = covered.unionByName(new_pts).distinct().checkpoint()
        pick = best.select("area_id", "station_id")
        picked = pick if picked is None else picked.unionByName(pick).checkpoint()
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    w = F.sum("gain").over(Window.partitionBy("area_id").orderBy("step")
                           .rowsBetween(Window.unboundedPreceding, 0))
    return out.select("area_id", F.col("step").cast("int").alias("step"), "station_id", "gain",
                      w.cast("long").alias("covered"))


def compare_with_area(requests: DataFrame, coverage: DataFrame, best: DataFrame) -> DataFrame:
    """Each request's map against the map of all its area's stations, per regular point.

    ``best`` holds every regular point with its area's best time (null when
    unreached) and ``coverage`` the request maps.  Each regular point of the
    request's area that either side reaches gets one row labelled gained (only
    the request reaches it), lost (only the stations do), faster, slower or
    same.  The request list is broadcast after a size check, so the area grid
    is never shuffled by area, however many points one area holds.
    """
    per_request = best.join(checked_broadcast(requests.select("request_id", "area_id")), "area_id")
    j = per_request.join(coverage.select("request_id", "x_u", "y_u", "seconds"), ["request_id", "x_u", "y_u"], "left")
    s, a = F.col("seconds"), F.col("best_seconds")
    change = (F.when(a.isNull(), F.lit("gained")).when(s.isNull(), F.lit("lost"))
              .when(s < a, F.lit("faster")).when(s > a, F.lit("slower")).otherwise(F.lit("same")))
    return j.where(s.isNotNull() | a.isNotNull()).select(
        "request_id", "x_u", "y_u", "seconds", a.alias("area_seconds"), change.alias("change"))
