"""Time maps: the fastest stored travel time from a set of points to each end.

The central join matches route starts with requested points on integer
microdegree keys.  A base station starts routes into every area and stands in
many requests, so the maps together are far larger than the route store.  They
are therefore never shuffled: the store is first folded to its fastest time per
start and end and brought together by end, and only then meets the requested
points, which are sent to every task after a size check.  All times of one end
are then in one task, whatever request they belong to.  When the requested side
is too big to broadcast, the join shuffles on the start key, and adaptive
execution splits the partition of a hot start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from timecover.functions.coords import fmt6
from timecover.functions.display import band
from timecover.operators.common import broadcast_if_small, checked_broadcast, materialize

PLACEHOLDER_SECONDS = 3000.0


def fastest_from(starts: DataFrame, routes: DataFrame, keys: list[str],
                 together: tuple[str, ...] = ("ex_u", "ey_u")) -> DataFrame:
    """Minimum seconds from each keyed start set to every end it reaches.

    ``starts`` holds ``keys`` plus the start point (x_u, y_u); ``routes`` holds
    sx_u, sy_u, ex_u, ey_u, seconds.  Returns keys, x_u, y_u (the end), seconds.
    Ends that agree in the columns ``together`` are in one task, so a later step
    that groups by these and others needs no shuffle either.
    """
    start, end = ["sx_u", "sy_u"], ["ex_u", "ey_u"]
    s = starts.select(*keys, F.col("x_u").alias("sx_u"), F.col("y_u").alias("sy_u")).distinct()
    r = routes.select(*start, *end, "seconds")
    side, small = broadcast_if_small(s)
    # Drop routes from other starts map-side, whether or not the keyed starts can be shipped.
    points, few = broadcast_if_small(s.select(*start).distinct())
    if few:
        r = r.join(points, start, "left_semi")
    if small:
        r = by_end(r.groupBy(*start, *end).agg(F.min("seconds").alias("seconds")), s, together)
    return (r.join(side, start).groupBy(*keys, *end).agg(F.min("seconds").alias("seconds"))
            .select(*keys, F.col("ex_u").alias("x_u"), F.col("ey_u").alias("y_u"), "seconds"))


def by_end(routes: DataFrame, keyed_starts: DataFrame, together: tuple[str, ...] = ("ex_u", "ey_u")) -> DataFrame:
    """``routes`` brought together by end, in as many tasks as start sets share the busiest start.

    Its ends stand in the maps once for each of these sets, so a task gets
    about as many of these rows as the start has ends.
    """
    busiest = keyed_starts.groupBy("sx_u", "sy_u").count().agg(F.max("count")).first()[0] or 0
    return routes.repartition(max(busiest, routes.sparkSession.sparkContext.defaultParallelism), *together)


def routes_from(starts: DataFrame, routes: DataFrame) -> DataFrame:
    """Routes that start at one of ``starts`` (x_u, y_u), each route once however many starts share its point."""
    s = starts.select(F.col("x_u").alias("sx_u"), F.col("y_u").alias("sy_u")).distinct()
    return routes.join(checked_broadcast(s), ["sx_u", "sy_u"], "left_semi")


def coverage_map(points: DataFrame, routes: DataFrame) -> DataFrame:
    """request_id, x_u, y_u, seconds from request points and usable routes."""
    return fastest_from(points.select("request_id", "x_u", "y_u"), routes, ["request_id"])


def with_bands(coverage: DataFrame) -> DataFrame:
    return coverage.withColumn("band", band(F.col("seconds")))


def contested_ends(points: DataFrame, routes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What counting a request's map takes, without making the map: ``(best, main, contested)``.

    A base station that starts routes into every area reaches far more ends
    than the other points of a request, and many requests ask for it.  Each
    request's point with the most ends is its main point; only the ends that
    its other points reach can differ from the main point's own map.

    ``best`` has the fastest time of each (sx_u, sy_u, ex_u, ey_u); ``main``
    has request_id and its main point (sx_u, sy_u); ``contested`` has every
    point's time (request_id, sx_u, sy_u, ex_u, ey_u, seconds, is_main) at the
    ends that a request's other points reach.
    """
    start, end = ["sx_u", "sy_u"], ["ex_u", "ey_u"]
    asked = points.select("request_id", F.col("x_u").alias("sx_u"), F.col("y_u").alias("sy_u")).distinct()
    side = checked_broadcast(asked.select(*start).distinct())
    best = materialize(routes.select(*start, *end, "seconds").join(side, start, "left_semi")
                       .groupBy(*start, *end).agg(F.min("seconds").alias("seconds")))
    sizes = best.groupBy(*start).agg(F.count(F.lit(1)).alias("ends"))
    largest = Window.partitionBy("request_id").orderBy(F.desc("ends"), *start)
    ranked = materialize(asked.join(sizes, start).withColumn("place", F.row_number().over(largest)))
    main = ranked.where("place = 1").select("request_id", *start)
    others = materialize(best.join(checked_broadcast(ranked.where("place > 1").select("request_id", *start)), start)
                         .select("request_id", *start, *end, "seconds"))
    own = others.select("request_id", *end).distinct().join(checked_broadcast(main), "request_id").join(
        best, [*start, *end])
    columns = ["request_id", *start, *end, "seconds"]
    contested = others.select(*columns, F.lit(False).alias("is_main")).unionByName(
        own.select(*columns, F.lit(True).alias("is_main")))
    return best, main, materialize(contested)


def band_shares(points: DataFrame, routes: DataFrame) -> DataFrame:
    """Per request and band: points of the request's map in the band and their share of all its points.

    The main point's map is counted once for all requests; a request then
    gives back its contested ends and adds their fastest times instead.
    """
    best, main, contested = contested_ends(points, routes)
    alone = with_bands(best).groupBy("sx_u", "sy_u", "band").agg(F.count(F.lit(1)).alias("n"))
    given_back = with_bands(contested.where("is_main")).groupBy("request_id", "band").agg((-F.count(F.lit(1))).alias("n"))
    fastest = with_bands(contested.groupBy("request_id", "ex_u", "ey_u").agg(F.min("seconds").alias("seconds")))
    parts = main.join(alone, ["sx_u", "sy_u"]).select("request_id", "band", "n").unionByName(given_back).unionByName(
        fastest.groupBy("request_id", "band").agg(F.count(F.lit(1)).alias("n")))
    counts = parts.groupBy("request_id", "band").agg(F.sum("n").alias("points")).where("points > 0")
    total = F.sum("points").over(Window.partitionBy("request_id"))
    return counts.withColumn("share", F.col("points") / total)


def sole_fastest(points: DataFrame, routes: DataFrame) -> DataFrame:
    """request_id, x_u, y_u and ``worse``: the ends where this point alone holds the request's best time.

    At its uncontested ends the main point is the only one there is.  Points
    that are nowhere alone have no row.
    """
    best, main, contested = contested_ends(points, routes)
    w = Window.partitionBy("request_id", "ex_u", "ey_u")
    at_best = contested.withColumn("best", F.min("seconds").over(w)).where("seconds = best").withColumn(
        "holders", F.count(F.lit(1)).over(w))
    key = ["request_id", "sx_u", "sy_u"]
    alone = best.groupBy("sx_u", "sy_u").agg(F.count(F.lit(1)).alias("n"))
    parts = (main.join(alone, ["sx_u", "sy_u"]).select(*key, "n")
             .unionByName(contested.where("is_main").groupBy(*key).agg((-F.count(F.lit(1))).alias("n")))
             .unionByName(at_best.where("holders = 1").groupBy(*key).agg(F.count(F.lit(1)).alias("n"))))
    return parts.groupBy("request_id", F.col("sx_u").alias("x_u"), F.col("sy_u").alias("y_u")).agg(
        F.sum("n").alias("worse")).where("worse > 0")


def map_in_area(requests: DataFrame, points: DataFrame, routes: DataFrame, wanted: DataFrame) -> DataFrame:
    """request_id, x_u, y_u, seconds: each request's time map at the ``wanted`` points of its own area.

    Routes to other points are left out before they meet the requests, so a
    start with routes into every area counts in each request for one area only.
    """
    ends = wanted.select("area_id", F.col("x_u").alias("ex_u"), F.col("y_u").alias("ey_u")).distinct()
    asked = points.select("request_id", F.col("x_u").alias("sx_u"), F.col("y_u").alias("sy_u")).distinct().join(
        requests.select("request_id", "area_id").distinct(), "request_id")
    best = routes.join(checked_broadcast(ends), ["ex_u", "ey_u"]).groupBy(
        "area_id", "sx_u", "sy_u", "ex_u", "ey_u").agg(F.min("seconds").alias("seconds"))
    return best.join(checked_broadcast(asked), ["area_id", "sx_u", "sy_u"]).groupBy(
        "request_id", F.col("ex_u").alias("x_u"), F.col("ey_u").alias("y_u")).agg(F.min("seconds").alias("seconds"))


def coverage_json(coverage: DataFrame) -> DataFrame:
    """One JSON object per request: ``{"POINT (lon lat)": seconds, ...}``, keys in text order.

    Entries are sorted before the object is built, so the same map always
    gives the same text whatever order the rows arrive in.
    """
    def entry(p):
        key = F.concat(F.lit("POINT ("), fmt6(p["x_u"]), F.lit(" "), fmt6(p["y_u"]), F.lit(")"))
        return F.struct(key.alias("k"), p["seconds"].alias("v"))

    # Numbers are gathered and written as text only then, since the text is much longer.
    entries = F.array_sort(F.transform(F.collect_list(F.struct("x_u", "y_u", "seconds")), entry))
    return coverage.groupBy("request_id").agg(F.to_json(F.map_from_entries(entries)).alias("json"))


def blank_map(points: DataFrame) -> DataFrame:
    """Every point of ``points`` with the placeholder time."""
    return points.withColumn("seconds", F.lit(PLACEHOLDER_SECONDS))


def coverage_or_blank(requests: DataFrame, points: DataFrame, routes: DataFrame,
                      fitted: DataFrame) -> DataFrame:
    """The served map: a request with no usable points gets its area's blank map."""
    served = coverage_map(points, routes)
    with_pts = points.select("request_id").distinct()
    empty = requests.select("request_id", "area_id").join(with_pts, "request_id", "left_anti")
    blank = (empty.join(fitted, "area_id")
             .select("request_id", "x_u", "y_u", F.lit(PLACEHOLDER_SECONDS).alias("seconds")))
    return served.unionByName(blank)


def coverage_sweep(points: DataFrame, routes: DataFrame) -> DataFrame:
    """Time maps of the first k points of each request, for every k.

    A repeated point adds nothing, so each distinct point enters at its first
    position.  Per (request, end) the improving entries form steps of a running
    minimum; each step is expanded to the k it holds for.  Window partitions
    are one (request, end) pair, bounded by the request's point count.
    """
    n = points.groupBy("request_id").agg(F.max("pos").alias("n"))
    first = points.groupBy("request_id", "x_u", "y_u").agg(F.min("pos").alias("k0"))
    per_point = fastest_from(first, routes, ["request_id", "k0"])
    w = Window.partitionBy("request_id", "x_u", "y_u").orderBy("k0")
    steps = (per_point
             .withColumn("run", F.min("seconds").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("prev", F.lag("run").over(w))
             .where(F.col("prev").isNull() | (F.col("run") < F.col("prev"))))
    steps = steps.withColumn("next_k", F.lead("k0").over(w))
    expanded = steps.join(n, "request_id").select(
        "request_id", "x_u", "y_u", F.col("run").alias("seconds"),
        F.explode(F.sequence(F.col("k0"), F.coalesce(F.col("next_k") - 1, F.col("n")))).alias("k"))
    return expanded.select("request_id", F.col("k").cast("int").alias("k"), "x_u", "y_u", "seconds")


def per_point_isolated(points: DataFrame, routes: DataFrame, answers: DataFrame,
                       starts: DataFrame) -> DataFrame:
    """One map per (request, pos): stored routes if the point has any, else its answers.

    ``answers`` are usable router answers with asked pair sx_u..ey_u and
    seconds; ``starts`` are the distinct start points of stored routes.
    """
    keyed = points.select("request_id", "pos", "x_u", "y_u")
    stored = fastest_from(keyed, routes, ["request_id", "pos"])
    missing = keyed.join(starts.select(F.col("sx_u").alias("x_u"), F.col("sy_u").alias("y_u")),
                         ["x_u", "y_u"], "left_anti")
    fetched = fastest_from(missing, answers, ["request_id", "pos"])
    return stored.unionByName(fetched)


def missing_points(points: DataFrame, starts: DataFrame) -> DataFrame:
    """Distinct (request_id, x_u, y_u) with no stored route starting there."""
    pts = points.select("request_id", "x_u", "y_u").distinct()
    return pts.join(starts.select(F.col("sx_u").alias("x_u"), F.col("sy_u").alias("y_u")),
                    ["x_u", "y_u"], "left_anti").select("request_id", "x_u", "y_u")


def found_starts(requests: DataFrame, points: DataFrame, starts: DataFrame) -> DataFrame:
    """Per request: points asked (with repeats), distinct points, and those with routes."""
    s = starts.select(F.col("sx_u").alias("x_u"), F.col("sy_u").alias("y_u"), F.lit(True).alias("has"))
    asked = points.groupBy("request_id", "x_u", "y_u").agg(F.count(F.lit(1)).alias("times"))
    flagged = asked.join(checked_broadcast(s), ["x_u", "y_u"], "left")
    per = flagged.groupBy("request_id").agg(
        F.sum("times").alias("requested"), F.count(F.lit(1)).alias("distinct_points"),
        F.count("has").alias("found"))
    out = requests.select("request_id").join(per, "request_id", "left").select(
        "request_id",
        F.coalesce("requested", F.lit(0)).cast("long").alias("requested"),
        F.coalesce("distinct_points", F.lit(0)).cast("long").alias("distinct_points"),
        F.coalesce("found", F.lit(0)).cast("long").alias("found"))
    return out.withColumn("needs_fetch", F.col("found") < F.col("requested"))
