"""Selections from clicks, in files of any split and order, with a stop in between."""

import os
import random

import pyarrow.parquet as pq
import pytest

from timecover.plans import road_jobs as rd
from timecover.sources.requests import request_points
from timecover.streaming import feeds


@pytest.mark.parametrize("seed", [1, 2])
def test_selection_feed_with_a_restart_gives_the_toggled_points(spark, data_root, scratch, seed):
    data_dir, src = os.path.join(data_root, "sf0.01"), os.path.join(scratch, "in")
    table = pq.read_table(os.path.join(data_dir, "selection_events.parquet"))
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    os.makedirs(src)
    for part in range(4):  # two files before the stop, two after it
        pq.write_table(table.take(order[part::4]), os.path.join(src, f"{part}.parquet"))
        if part % 2:
            got = feeds.selection_feed(spark, src, os.path.join(scratch, "out"), os.path.join(scratch, "ck"), max_files=1)
    want = {(r.session_id, r.x_u, r.y_u) for r in rd.toggle_selection(spark, data_dir).collect()}
    rows = got.withColumnRenamed("session_id", "request_id").withColumn("area_id", got.points)
    assert {(r.request_id, r.x_u, r.y_u) for r in request_points(rows).collect()} == want
    clicks = table.to_pylist()
    for row in rows.collect():  # replay each session click by click
        selected = []
        for c in sorted((c for c in clicks if c["session_id"] == row.request_id), key=lambda c: c["clicked_at"]):
            point = f"POINT({c['lon']:.6f} {c['lat']:.6f})"
            selected.remove(point) if point in selected else selected.append(point)
        assert row.body == ("GEOMETRYCOLLECTION(" + ",".join(selected) + ")" if selected else "GEOMETRYCOLLECTION EMPTY")
        assert row.points == len(selected)
