"""WKT text as Spark column expressions.

Only the shapes the data uses are read: LINESTRING (routes, roads), POINT,
MULTIPOINT and GEOMETRYCOLLECTION (requests) and POLYGON (area outlines).
Case and white space (including tabs) are ignored.  Everything here is a
built-in regular-expression or array function, so it runs inside generated
JVM code with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from timecover.functions.coords import micro, micro_from

# A number, a coordinate pair, and a whole line of two or more pairs.
NUM = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
PAIR = NUM + r"\s+" + NUM
LINE_RE = r"(?i)^\s*LINESTRING\s*\(\s*" + PAIR + r"(?:\s*,\s*" + PAIR + r")+\s*\)\s*$"
# The same line pattern with possessive quantifiers: a number always ends at
# a non-digit, so giving back digits can never help a match, and forbidding
# it keeps a failing match linear in the text length.
_NUM_P = r"[-+]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)"
_PAIR_P = _NUM_P + r"\s++" + _NUM_P
_LINE_RE_P = r"(?i)^\s*+LINESTRING\s*+\(\s*+" + _PAIR_P + r"(?:\s*+,\s*+" + _PAIR_P + r")++\s*+\)\s*+$"
_INNER = r"(?s)\(\s*(.*?)\s*\)\s*$"


def is_line(wkt: Column) -> Column:
    """True when the text is a LINESTRING of two or more numeric points."""
    return F.coalesce(wkt.rlike(_LINE_RE_P), F.lit(False))


def _pair_of(piece: Column) -> tuple[Column, Column]:
    parts = F.split(F.regexp_extract(piece, "(" + _PAIR_P + ")", 1), r"\s+")
    return micro(F.get(parts, 0)), micro(F.get(parts, 1))


def line_start(wkt: Column) -> tuple[Column, Column]:
    """First point of a valid line as microdegrees, read from the text before the first comma."""
    return _pair_of(F.substring_index(wkt, ",", 1))


def line_end(wkt: Column) -> tuple[Column, Column]:
    """Last point of a valid line as microdegrees, read from the text after the last comma."""
    return _pair_of(F.substring_index(wkt, ",", -1))


def _pair_texts(wkt: Column) -> Column:
    return F.split(F.regexp_extract(wkt, _INNER, 1), r"\s*,\s*")


def line_size(wkt: Column) -> Column:
    """Number of points of a valid line."""
    return F.size(_pair_texts(wkt))


def pair_struct(text: Column) -> Column:
    """``"x y"`` -> struct(x_u, y_u)."""
    parts = F.split(text, r"\s+")
    return F.struct(micro(F.get(parts, 0)).alias("x_u"), micro(F.get(parts, 1)).alias("y_u"))


def pairs_points(pair_texts: Column) -> Column:
    """``array<"x y">`` -> ``array<struct<x_u, y_u>>``.

    Built as chained transforms so that each stage's array is computed once:
    a lambda body that referred back to an outer expression would re-run it
    for every element.
    """
    parts = F.transform(pair_texts, lambda p: F.split(p, r"\s+"))
    scaled = F.transform(parts, lambda a: F.struct(
        F.get(a, 0).alias("xs"), F.get(a, 1).alias("ys"),
        (F.get(a, 0).try_cast("double") * F.lit(1e6)).alias("xt"),
        (F.get(a, 1).try_cast("double") * F.lit(1e6)).alias("yt")))
    return F.transform(scaled, lambda s: F.struct(micro_from(s["xs"], s["xt"]).alias("x_u"),
                                                  micro_from(s["ys"], s["yt"]).alias("y_u")))


def line_points(wkt: Column) -> Column:
    """Points of a valid line as ``array<struct<x_u bigint, y_u bigint>>``."""
    return pairs_points(_pair_texts(wkt))


def line_degrees(wkt: Column) -> Column:
    """Points of a valid line as ``array<struct<x double, y double>>`` in degrees."""
    def conv(text):
        parts = F.split(text, r"\s+")
        return F.struct(F.get(parts, 0).try_cast("double").alias("x"),
                        F.get(parts, 1).try_cast("double").alias("y"))
    return F.transform(_pair_texts(wkt), conv)


# ---- polygons --------------------------------------------------------------

# Possessive throughout: repeated groups then match in a loop, so an outline of
# any length needs no stack.
_RING = r"\(\s*+" + _PAIR_P + r"(?:\s*+,\s*+" + _PAIR_P + r")*+\s*+\)"
_FIRST_RING = r"(?i)^\s*+POLYGON\s*+\(\s*+\(\s*+([^()]*+)\)"
POLYGON_HEAD_RE = r"(?i)^\s*+POLYGON\s*+\(\s*+" + _RING


def is_polygon(wkt: Column) -> Column:
    """True when the text starts with a POLYGON whose first ring is numeric pairs."""
    return F.coalesce(wkt.rlike(POLYGON_HEAD_RE), F.lit(False))


def polygon_outer_ring(wkt: Column) -> Column:
    """Vertices of a POLYGON's first ring as pair texts, closing repeat included."""
    return F.split(F.rtrim(F.regexp_replace(F.regexp_extract(wkt, _FIRST_RING, 1), r"\s++", " ")), r"\s*,\s*")


# ---- request bodies: points at any depth -----------------------------------

_MP_MEMBER = r"(?:\(\s*+" + _PAIR_P + r"\s*+\)|" + _PAIR_P + r")"
_LINE_BODY = r"\(\s*+" + _PAIR_P + r"(?:\s*+,\s*+" + _PAIR_P + r")++\s*+\)"


def _list_of(item: str) -> str:
    return r"\(\s*+" + item + r"(?:\s*+,\s*+" + item + r")*+\s*+\)"


# Rewrites that fold each well-formed primitive into "@" and the head of each
# collection into "[" (signs that WKT doesn't have), which leaves the nesting
# alone to be checked.
_FOLDS = [
    (r"[@\[]", "?"),
    (r"(?i)\bPOINT\s*+\(\s*+" + _PAIR_P + r"\s*+\)", "@"),
    (r"(?i)\bMULTIPOINT\s*+" + _list_of(_MP_MEMBER), "@"),
    (r"(?i)\bLINESTRING\s*+" + _LINE_BODY, "@"),
    (r"(?i)\bMULTILINESTRING\s*+" + _list_of(_LINE_BODY), "@"),
    (r"(?i)\bPOLYGON\s*+" + _list_of(_RING), "@"),
    (r"(?i)\b(?:POINT|MULTIPOINT|LINESTRING|MULTILINESTRING|POLYGON|GEOMETRYCOLLECTION)\s++EMPTY\b", "@"),
    (r"(?i)\bGEOMETRYCOLLECTION\s*+\(", "["),
    (r"\s++", " "),
    (r" ?([\[),]) ?", "$1"),
]
# Neighbours that no well-formed nesting has, and anything that isn't part of one.
_MISPLACED = r"[\[,][,)]|[@)][@\[]|[^@\[),]"

# Point-bearing primitives, in order of appearance: a POINT or a MULTIPOINT
# with its (possibly parenthesised) members.  MULTIPOINT is tried first so a
# POINT is never found inside it.
_POINT_PRIMS = r"(?i)\b((?:MULTIPOINT|POINT)\s*+\((?:[^()]++|\([^()]*+\))*+\))"


def body_is_wellformed(body: Column) -> Column:
    """Whether the text is one geometry: a primitive, or collections nested to any depth."""
    shape = body
    for pattern, token in _FOLDS:
        shape = F.regexp_replace(shape, pattern, token)
    shape = F.trim(shape)
    # A collection closes once, at its end: the depth comes back to zero there and nowhere before.
    closed = F.aggregate(
        F.split(F.regexp_replace(shape, r"[^\[)]", ""), ""),
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("ends")),
        lambda at, sign: F.struct(
            (at["depth"] + F.when(sign == "[", 1).when(sign == ")", -1).otherwise(0)).alias("depth"),
            (at["ends"] + F.when((sign == ")") & (at["depth"] <= 1), 1).otherwise(0)).alias("ends")),
        lambda at: (at["depth"] == 0) & (at["ends"] == 1))
    nested = shape.startswith("[") & shape.endswith(")") & ~shape.rlike(_MISPLACED) & closed
    return F.coalesce((shape == "@") | nested, F.lit(False))


def body_points(body: Column) -> Column:
    """Requested points of a WKT body as ``array<struct<x_u, y_u>>`` in order.

    Each POINT at any depth and each MULTIPOINT member counts; a body that is
    not well-formed WKT gives an empty array.
    """
    prims = F.regexp_extract_all(body, F.lit(_POINT_PRIMS), 1)
    pairs = F.flatten(F.transform(prims, lambda p: F.regexp_extract_all(p, F.lit("(" + _PAIR_P + ")"), 1)))
    empty = F.array().cast("array<struct<x_u:bigint,y_u:bigint>>")
    return F.when(body_is_wellformed(body), pairs_points(pairs)).otherwise(empty)
