"""Declared schemas of the input tables and of the router answers.

Nothing is inferred: every reader passes one of these.
"""

from pyspark.sql import types as T

L, D, S, I, TS, B = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType(), T.TimestampType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLES = {
    "stations": _struct(("station_id", L), ("area_id", L), ("name", S), ("lon", D), ("lat", D),
                        ("opened_at", TS)),
    "grid_points": _struct(("area_id", L), ("variant", S), ("lon", D), ("lat", D)),
    "boundaries": _struct(("area_id", L), ("ring_id", I), ("wkt", S)),
    "network_nodes": _struct(("node_id", L), ("area_id", L), ("lon", D), ("lat", D)),
    "routes": _struct(("route_id", L), ("wkt", S), ("seconds", D), ("loaded_at", TS)),
    "coverage_requests": _struct(("request_id", L), ("area_id", L), ("requested_at", TS), ("body", S)),
    "route_responses": _struct(("response_id", L), ("start_lon", D), ("start_lat", D), ("end_lon", D),
                               ("end_lat", D), ("received_at", TS), ("body", S)),
    "road_changes": _struct(("change_id", L), ("area_id", L), ("changed_at", TS), ("received_at", TS),
                            ("wkt", S)),
    "trip_responses": _struct(("change_id", L), ("body", S)),
    "nearest_responses": _struct(("change_id", L), ("pos", I), ("body", S)),
    "request_revisions": _struct(("request_id", L), ("replaces_id", L)),
    "road_scenarios": _struct(("scenario_id", L), ("area_id", L), ("text", S)),
    "selection_events": _struct(("session_id", L), ("clicked_at", TS), ("lon", D), ("lat", D)),
}

# Router answer bodies.  Coordinates are arrays of numbers; node ids are 64-bit.
COORDS = T.ArrayType(T.ArrayType(D))

ROUTE_ANSWER = _struct(
    ("code", S),
    ("routes", T.ArrayType(_struct(("duration", D), ("distance", D),
                                   ("geometry", _struct(("type", S), ("coordinates", COORDS)))))),
)

TRIP_ANSWER = _struct(
    ("code", S),
    ("trips", T.ArrayType(_struct(
        ("legs", T.ArrayType(_struct(("annotation", _struct(("nodes", T.ArrayType(L))))))),
        ("geometry", _struct(("type", S), ("coordinates", COORDS)))))),
)

NEAREST_ANSWER = _struct(
    ("code", S),
    ("waypoints", T.ArrayType(_struct(("location", T.ArrayType(D)), ("distance", D)))),
)

# Typed route store, as written by the store loader.
ROUTE_STORE = _struct(("route_id", L), ("sx_u", L), ("sy_u", L), ("ex_u", L), ("ey_u", L),
                      ("n_points", I), ("seconds", D), ("loaded_at", TS))
