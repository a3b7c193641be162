"""Comparison helpers: order-free row comparison of Spark and DuckDB results."""

import math
from datetime import datetime, timezone

import duckdb


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    cols = df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr), cols


def duckdb_rows(sql, data_dir, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = res.fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr), cols


ALL_TABLES = ("departments", "communes", "commune_list", "fetch_archive", "poi_docs", "poi_feed", "activity_feed",
              "tourist_sites", "app_users", "itineraries", "itinerary_stops", "itinerary_requests")


def assert_same(df, sql, data_dir):
    got, gcols = spark_rows(df)
    want, wcols = duckdb_rows(sql, data_dir, ALL_TABLES)
    assert gcols == wcols, (gcols, wcols)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:3]
