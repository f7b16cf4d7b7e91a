"""Coordinate identity: integer microdegrees.

Points are matched by ``x_u = lon * 10^6`` rounded half up, as a 64-bit
integer.  Rounding goes through a decimal so that a 5 in the 7th decimal
always rounds up (a double product such as 5.1736115 * 1e6 can land just
below the tie).  Integer keys make joins exact and cheap to hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any longitude with 16 decimals; doubles and decimal text
# both convert exactly at this scale.
_DEC = "decimal(24,16)"


def micro_exact(value: Column) -> Column:
    """Degrees (double or decimal text) -> microdegrees, half up, via a decimal."""
    return F.round(value.try_cast(_DEC) * F.lit(1000000), 0).cast("long")


def micro_from(value: Column, scaled: Column) -> Column:
    """Half-up microdegrees from ``value`` and its precomputed ``value * 1e6`` (double).

    ``floor(scaled + 0.5)`` is the half-up result whenever ``scaled`` is not
    within 1e-6 of a tie; only those rare values take the exact decimal path.
    """
    near_tie = F.abs(scaled - F.floor(scaled) - F.lit(0.5)) < F.lit(1e-6)
    return F.when(near_tie, micro_exact(value)).otherwise(F.floor(scaled + F.lit(0.5)))


def micro(value: Column) -> Column:
    """Degrees (double or decimal text) -> microdegrees, half up, as bigint."""
    return micro_from(value, value.try_cast("double") * F.lit(1e6))


def degrees(u: Column) -> Column:
    """Microdegrees -> degrees as double."""
    return u.cast("double") / F.lit(1e6)


def fmt6(u: Column) -> Column:
    """Microdegrees -> text with exactly six decimals (``5125520`` -> ``5.125520``)."""
    sign = F.when(u < 0, F.lit("-")).otherwise(F.lit(""))
    mag = F.abs(u)
    return F.concat(sign, (mag / F.lit(1000000)).cast("long").cast("string"), F.lit("."),
                    F.lpad((mag % F.lit(1000000)).cast("string"), 6, "0"))


def pair_text(x_u: Column, y_u: Column, sep: str = " ") -> Column:
    """``lon<sep>lat`` with six decimals each."""
    return F.concat(fmt6(x_u), F.lit(sep), fmt6(y_u))


def point_wkt(x_u: Column, y_u: Column, space: bool = True) -> Column:
    """``POINT (lon lat)`` (or ``POINT(lon lat)``) from microdegrees."""
    head = "POINT (" if space else "POINT("
    return F.concat(F.lit(head), pair_text(x_u, y_u), F.lit(")"))


def line_wkt(points: Column) -> Column:
    """Canonical ``LINESTRING (x y, x y, ...)`` from ``array<struct<x_u,y_u>>``."""
    return F.concat(F.lit("LINESTRING ("),
                    F.array_join(F.transform(points, lambda p: pair_text(p["x_u"], p["y_u"])), ", "),
                    F.lit(")"))
