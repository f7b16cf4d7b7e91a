"""Bag comparison of a Spark result with rows from DuckDB."""

import math
from collections import Counter

import duckdb

from timecover.schema import TABLES


def norm(v, digits=6):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows, idx=None, digits=6):
    out = Counter()
    for r in rows:
        vals = r if idx is None else [r[i] for i in idx]
        out[tuple(norm(v, digits) for v in vals)] += 1
    return out


def spark_vs_sql(df, con, sql, digits=6):
    cols = df.columns
    got = bag(df.collect(), digits=digits)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = bag(cur.fetchall(), [names.index(c) for c in cols], digits)
    return got, want


def duck_for(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
