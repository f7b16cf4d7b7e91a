"""Reference SQL pieces about road changes, shared by the road and store jobs."""

from timecover.plans import oracle_parts as O

VALID_CHANGES = f"""
vc AS (SELECT change_id, any_value(area_id) AS area_id, any_value(wkt) AS wkt FROM road_changes
       WHERE regexp_full_match(wkt, '{O.LINE_RE}') GROUP BY change_id),
vc_pts AS (SELECT change_id, area_id, CAST(pos AS INTEGER) AS pos,
                  {O.micro_text("string_split_regex(part, '\\s+')[1]")} AS x_u,
                  {O.micro_text("string_split_regex(part, '\\s+')[2]")} AS y_u
           FROM (SELECT change_id, area_id, generate_subscripts(parts, 1) AS pos, unnest(parts) AS part
                 FROM (SELECT change_id, area_id,
                              string_split_regex(regexp_extract(wkt, '{O.INNER}', 1), '\\s*,\\s*') AS parts
                       FROM vc)))"""


# ---- reference SQL for the near-road test: every segment pair, no cells ----

def _orient_sql(ax, ay, bx, by, cx, cy):
    return f"(({bx} - {ax}) * ({cy} - {ay}) - ({by} - {ay}) * ({cx} - {ax}))"


def _pt_near_sql(px, py, ax, ay, bx, by, r2=400):
    vx, vy, wx, wy = f"({bx} - {ax})", f"({by} - {ay})", f"({px} - {ax})", f"({py} - {ay})"
    length2 = f"({vx} * {vx} + {vy} * {vy})"
    t = f"({wx} * {vx} + {wy} * {vy})"
    da = f"({wx} * {wx} + {wy} * {wy})"
    db = f"(({px} - {bx}) * ({px} - {bx}) + ({py} - {by}) * ({py} - {by}))"
    cross = f"CAST({vx} * {wy} - {vy} * {wx} AS DOUBLE)"
    return (f"(CASE WHEN {length2} = 0 OR {t} <= 0 THEN {da} <= {r2} WHEN {t} >= {length2} THEN {db} <= {r2} "
            f"ELSE {cross} * {cross} <= {r2}.0 * CAST({length2} AS DOUBLE) END)")


def segments_near_sql(a, b):
    ax1, ay1, ax2, ay2 = a
    bx1, by1, bx2, by2 = b
    d1, d2 = _orient_sql(ax1, ay1, ax2, ay2, bx1, by1), _orient_sql(ax1, ay1, ax2, ay2, bx2, by2)
    d3, d4 = _orient_sql(bx1, by1, bx2, by2, ax1, ay1), _orient_sql(bx1, by1, bx2, by2, ax2, ay2)
    crossing = f"((({d1} > 0 AND {d2} < 0) OR ({d1} < 0 AND {d2} > 0)) AND (({d3} > 0 AND {d4} < 0) OR ({d3} < 0 AND {d4} > 0)))"
    return " OR ".join([crossing, _pt_near_sql(ax1, ay1, bx1, by1, bx2, by2), _pt_near_sql(ax2, ay2, bx1, by1, bx2, by2),
                        _pt_near_sql(bx1, by1, ax1, ay1, ax2, ay2), _pt_near_sql(bx2, by2, ax1, ay1, ax2, ay2)])


ROUTE_SEGS_SQL = O.ROUTE_POINTS + f""",
rp AS (SELECT rid, route_id, seq,
              {O.micro_text("string_split_regex(part, '\\s+')[1]")} AS x_u,
              {O.micro_text("string_split_regex(part, '\\s+')[2]")} AS y_u FROM route_pts),
rseg AS (SELECT a.route_id, a.x_u AS ax1, a.y_u AS ay1, b.x_u AS ax2, b.y_u AS ay2
         FROM rp a JOIN rp b ON b.rid = a.rid AND b.seq = a.seq + 1),
cseg AS (SELECT a.change_id, a.x_u AS bx1, a.y_u AS by1, b.x_u AS bx2, b.y_u AS by2
         FROM vc_pts a JOIN vc_pts b ON b.change_id = a.change_id AND b.pos = a.pos + 1),
hits AS (SELECT DISTINCT c.change_id, r.route_id FROM cseg c JOIN rseg r
         ON least(r.ax1, r.ax2) <= greatest(c.bx1, c.bx2) + 20 AND greatest(r.ax1, r.ax2) >= least(c.bx1, c.bx2) - 20
        AND least(r.ay1, r.ay2) <= greatest(c.by1, c.by2) + 20 AND greatest(r.ay1, r.ay2) >= least(c.by1, c.by2) - 20
         WHERE {segments_near_sql(("r.ax1", "r.ay1", "r.ax2", "r.ay2"), ("c.bx1", "c.by1", "c.bx2", "c.by2"))})"""
