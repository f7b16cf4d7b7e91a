"""Router answers (route, trip, nearest) read from their JSON text.

Bodies are parsed with ``from_json`` against declared schemas; a body cut off
in transit is not well-formed JSON and is detected by ``json_object_keys``
returning null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from timecover.functions.coords import micro
from timecover.schema import NEAREST_ANSWER, ROUTE_ANSWER, TRIP_ANSWER

_OPTS = {"mode": "PERMISSIVE"}


def well_formed(body: Column) -> Column:
    return F.json_object_keys(body).isNotNull()


def route_answer(body: Column) -> Column:
    return F.from_json(body, ROUTE_ANSWER, _OPTS)


def trip_answer(body: Column) -> Column:
    return F.from_json(body, TRIP_ANSWER, _OPTS)


def nearest_answer(body: Column) -> Column:
    return F.from_json(body, NEAREST_ANSWER, _OPTS)


def coord_struct(c: Column) -> Column:
    """``[x, y, ...]`` (degrees) -> struct(x_u, y_u) from the first two numbers."""
    return F.struct(micro(F.get(c, 0)).alias("x_u"), micro(F.get(c, 1)).alias("y_u"))


def first_number(array_text: Column) -> Column:
    """First element of a JSON array's text as bigint, null if it is missing or not a number."""
    return F.regexp_extract(array_text, r"^\[\s*(-?[0-9][0-9.eE+-]*)\s*[,\]]", 1).try_cast("decimal(38,6)").cast("long")


def size_or_null(arr: Column) -> Column:
    """Array length, null for a null array."""
    return F.when(arr.isNotNull(), F.size(arr))
