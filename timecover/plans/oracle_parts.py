"""Shared pieces of the DuckDB reference SQL used to test the jobs.

Each job module builds its reference query from these fragments and keeps it
as a constant next to the job.  The SQL reads the input tables as views under
their own names and states each rule plainly (row by row, no cleverness), so
that a test can compare the Spark job with it.
"""

from timecover.functions.wkt import LINE_RE, NUM, PAIR


def micro_text(expr: str) -> str:
    """Decimal text -> microdegrees, half up."""
    return f"CAST(round(TRY_CAST({expr} AS DECIMAL(24,16)) * 1000000) AS BIGINT)"


def micro_double(expr: str) -> str:
    """Double -> microdegrees via its shortest decimal text, half up."""
    return micro_text(f"CAST({expr} AS VARCHAR)")


def fmt6(expr: str) -> str:
    return f"printf('%.6f', ({expr}) / 1000000.0)"


LINE_HEAD = r"(?i)^\s*LINESTRING\s*\(\s*(" + NUM + r")\s+(" + NUM + r")"
LINE_TAIL = r"(" + NUM + r")\s+(" + NUM + r")\s*\)\s*$"
INNER = r"(?s)\(\s*(.*?)\s*\)\s*$"

VALID_ROUTES = f"""
valid_routes AS (
  SELECT route_id, seconds, loaded_at, wkt,
         {micro_text(f"regexp_extract(wkt, '{LINE_HEAD}', 1)")} AS sx_u,
         {micro_text(f"regexp_extract(wkt, '{LINE_HEAD}', 2)")} AS sy_u,
         {micro_text(f"regexp_extract(wkt, '{LINE_TAIL}', 1)")} AS ex_u,
         {micro_text(f"regexp_extract(wkt, '{LINE_TAIL}', 2)")} AS ey_u,
         len(string_split_regex(regexp_extract(wkt, '{INNER}', 1), '\\s*,\\s*')) AS n_points
  FROM routes
  WHERE regexp_full_match(wkt, '{LINE_RE}')
    AND seconds IS NOT NULL AND NOT isnan(seconds) AND seconds >= 0
)"""

# Route points, one row per (row number, seq): used by geometry checks.
ROUTE_POINTS = f"""
route_pts AS (
  SELECT rid, route_id, seconds, wkt, generate_subscripts(parts, 1) AS seq, unnest(parts) AS part
  FROM (SELECT row_number() OVER () AS rid, route_id, seconds, wkt,
               string_split_regex(regexp_extract(wkt, '{INNER}', 1), '\\s*,\\s*') AS parts
        FROM routes
        WHERE regexp_full_match(wkt, '{LINE_RE}')
          AND seconds IS NOT NULL AND NOT isnan(seconds) AND seconds >= 0)
)"""

# Request points: fold well-formed primitives to G, then collections, and keep
# bodies that fold to a single G; take every POINT and MULTIPOINT member.
_MP = r"(?:\(\s*" + PAIR + r"\s*\)|" + PAIR + r")"
_LB = r"\(\s*" + PAIR + r"(?:\s*,\s*" + PAIR + r")+\s*\)"
_RING = r"\(\s*" + PAIR + r"(?:\s*,\s*" + PAIR + r")*\s*\)"
_FOLDS = [
    r"(?i)\bPOINT\s*\(\s*" + PAIR + r"\s*\)",
    r"(?i)\bMULTIPOINT\s*\(\s*" + _MP + r"(?:\s*,\s*" + _MP + r")*\s*\)",
    r"(?i)\bLINESTRING\s*" + _LB,
    r"(?i)\bMULTILINESTRING\s*\(\s*" + _LB + r"(?:\s*,\s*" + _LB + r")*\s*\)",
    r"(?i)\bPOLYGON\s*\(\s*" + _RING + r"(?:\s*,\s*" + _RING + r")*\s*\)",
    r"(?i)\b(?:POINT|MULTIPOINT|LINESTRING|MULTILINESTRING|POLYGON|GEOMETRYCOLLECTION)\s+EMPTY\b",
]
_GC = r"(?i)\bGEOMETRYCOLLECTION\s*\(\s*G(?:\s*,\s*G)*\s*\)"


# Collections nested deeper than this don't occur in tables that the SQL is run on.
NESTING = 12


def _folded(expr: str) -> str:
    for pattern in _FOLDS:
        expr = f"regexp_replace({expr}, '{pattern}', 'G', 'g')"
    for _ in range(NESTING):
        expr = f"regexp_replace({expr}, '{_GC}', 'G', 'g')"
    return expr


_PRIMS = r"(?i)\b((?:MULTIPOINT|POINT)\s*\((?:[^()]|\([^()]*\))*\))"

REQUEST_POINTS = f"""
req_pairs AS (
  SELECT request_id, area_id,
         CASE WHEN regexp_full_match({_folded('body')}, '\\s*G\\s*')
              THEN flatten(list_transform(regexp_extract_all(body, '{_PRIMS}', 1),
                                          lambda p: regexp_extract_all(p, '({PAIR})', 1)))
              ELSE [] END AS pairs
  FROM coverage_requests
),
req_points AS (
  SELECT request_id, area_id, CAST(pos AS INTEGER) AS pos,
         {micro_text("string_split_regex(pair, '\\s+')[1]")} AS x_u,
         {micro_text("string_split_regex(pair, '\\s+')[2]")} AS y_u
  FROM (SELECT request_id, area_id, generate_subscripts(pairs, 1) AS pos, unnest(pairs) AS pair
        FROM req_pairs)
)"""

REGULAR = f"""
regular AS (
  SELECT DISTINCT area_id, {micro_double('lon')} AS x_u, {micro_double('lat')} AS y_u
  FROM grid_points WHERE variant = 'regular' AND lon IS NOT NULL AND lat IS NOT NULL
)"""

FITTED = f"""
fitted AS (
  SELECT DISTINCT area_id, {micro_double('lon')} AS x_u, {micro_double('lat')} AS y_u
  FROM grid_points WHERE variant = 'fitted' AND lon IS NOT NULL AND lat IS NOT NULL
)"""

STATIONS = f"""
st AS (
  SELECT station_id, area_id, {micro_double('lon')} AS x_u, {micro_double('lat')} AS y_u FROM stations
)"""

COVERAGE = """
cov AS (
  SELECT p.request_id, r.ex_u AS x_u, r.ey_u AS y_u, min(r.seconds) AS seconds
  FROM (SELECT DISTINCT request_id, x_u, y_u FROM req_points) p
  JOIN valid_routes r ON r.sx_u = p.x_u AND r.sy_u = p.y_u
  GROUP BY 1, 2, 3
)"""

USABLE_ANSWERS = f"""
answers AS (
  SELECT response_id, received_at,
         {micro_double('start_lon')} AS sx_u, {micro_double('start_lat')} AS sy_u,
         {micro_double('end_lon')} AS ex_u, {micro_double('end_lat')} AS ey_u,
         TRY_CAST(json_extract(body, '$.routes[0].duration') AS DOUBLE) AS seconds,
         json_array_length(json_extract(body, '$.routes[0].geometry.coordinates')) AS n_points
  FROM route_responses
  WHERE json_valid(body)
    AND json_extract_string(body, '$.code') = 'Ok'
    AND json_type(json_extract(body, '$.routes[0].duration')) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
    AND json_array_length(json_extract(body, '$.routes[0].geometry.coordinates')) >= 2
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)
