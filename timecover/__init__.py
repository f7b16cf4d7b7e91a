"""Travel-time coverage analytics on Spark.

Stations, a lattice of target points, a road network and a store of driving
routes go in; time maps (the fastest stored travel time from a set of
stations to every reachable point), route-store maintenance and road-change
impact come out.  Every job is a DataFrame plan built from built-in Spark
expressions, so Catalyst prunes columns, pushes filters into the Parquet
scans and keeps the work inside whole-stage code generation.

Layout:
    functions/  column expressions (coordinates, WKT text, router JSON, display)
    sources/    table readers and cleaners (route store, requests, grid, roads)
    operators/  joins and aggregations (coverage, spatial, store, analysis)
    streaming/  Structured Streaming jobs (road-change and request feeds)
    plans/      one function per named job, taking (spark, data_dir)
"""

from timecover.session import build_session, workspace_dir

__all__ = ["build_session", "workspace_dir"]
