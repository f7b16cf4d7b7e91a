"""Jobs give the same rows over stored forms of the route store (a typed table, a cell index)
as over the route text they were built from."""

import os
import tempfile

import pytest
from timecover.plans import coverage_jobs as cov
from timecover.operators import spatial as SP
from timecover.plans import road_jobs as rd
from timecover.plans import store_jobs as sto
from timecover.plans import stream_jobs as stm
from timecover.plans.common import tables, usable_routes
from timecover.sources.routes import write_typed_store

_stores = {}


def _store(spark, data_dir):
    if data_dir not in _stores:
        path = os.path.join(tempfile.mkdtemp(prefix="timecover-typed-"), "routes")
        (routes,) = tables(spark, data_dir, "routes")
        write_typed_store(routes, path)
        _stores[data_dir] = path
    return _stores[data_dir]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_fetch_over_typed_store(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.01")
    text = cov.coverage_with_fetch(spark, d, store_dir=os.path.join(scratch, "a"))
    typed = cov.coverage_with_fetch(spark, d, store_dir=os.path.join(scratch, "b"), typed_store=_store(spark, d))
    assert _rows(typed) == _rows(text)


_indexes = {}


def _index(spark, data_dir):
    if data_dir not in _indexes:
        path = os.path.join(tempfile.mkdtemp(prefix="timecover-cells-"), "cells")
        SP.write_cell_index(usable_routes(spark, data_dir, geometry=True), path)
        _indexes[data_dir] = path
    return _indexes[data_dir]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_near_road_over_cell_index(spark, data_root, scale, scratch):
    d = os.path.join(data_root, scale)
    idx = _index(spark, d)
    near = rd.routes_near_road(spark, d, cell_index=idx)
    # the tile partitions of the index are pruned at run time by the tiles the roads touch
    assert "dynamicpruning" in near._sc._jvm.PythonSQLUtils.explainString(near._jdf.queryExecution(), "formatted")
    assert _rows(near) == _rows(rd.routes_near_road(spark, d))
    with_index = rd.road_impact(spark, d, dest=os.path.join(scratch, "a"), cell_index=idx)
    assert _rows(with_index) == _rows(rd.road_impact(spark, d, dest=os.path.join(scratch, "b")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_store_changes_over_stored_forms(spark, data_root, scale, scratch):
    d = os.path.join(data_root, scale)
    stored = {"typed_store": _store(spark, d), "cell_index": _index(spark, d)}
    assert _rows(sto.subtract_routes(spark, d, **stored)) == _rows(sto.subtract_routes(spark, d))
    a = sto.route_store_replace(spark, d, dest=os.path.join(scratch, "a"), **stored)
    b = sto.route_store_replace(spark, d, dest=os.path.join(scratch, "b"))
    assert _rows(a) == _rows(b)


def test_store_load_writes_whole_version(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.01")
    folder = os.path.join(scratch, "v1")
    sto.route_store_load(spark, d, dest=folder, cell_index=True)
    assert sorted(os.listdir(folder)) == ["cells", "quarantine", "routes"]
    near = rd.routes_near_road(spark, d, cell_index=os.path.join(folder, "cells"))
    assert _rows(near) == _rows(rd.routes_near_road(spark, d))
    maps = cov.coverage_map(spark, d, typed_store=os.path.join(folder, "routes"))
    assert _rows(maps) == _rows(cov.coverage_map(spark, d))


def test_road_feed_over_cell_index(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.01")
    fed = stm.road_change_feed(spark, d, dest=os.path.join(scratch, "feed"), cell_index=_index(spark, d))
    assert _rows(fed) == _rows(rd.routes_near_road(spark, d))
