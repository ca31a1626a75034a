"""Compare a Spark result with a DuckDB reference query as a multiset of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

TABLES = [
    "station_readings", "load_history", "departments", "regions", "school_holidays",
    "metro_stations", "forecast_slots", "forecast_template",
    "load_archive", "stored_models",
]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        f = float(v)
        if math.isnan(f):
            return ("n", None)
        return ("f", f)
    if v is None:
        return ("n", None)
    return ("s", str(v))


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-6):
    """Spark result equals the DuckDB reference as a multiset of rows."""
    cols, expected = duck_rows(sql, data_dir)
    got = spark_df.select(*cols).collect()
    got_n = [tuple(_norm(v) for v in r) for r in got]
    exp_n = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got_n) == len(exp_n), f"row count {len(got_n)} != {len(exp_n)}"

    def key(r):
        return tuple((t, round(v, 4) if t == "f" else (v if v is not None else "")) for t, v in r)

    got_n.sort(key=lambda r: repr(key(r)))
    exp_n.sort(key=lambda r: repr(key(r)))
    bad = 0
    first = None
    for g, e in zip(got_n, exp_n):
        if not all(_close(a, b, rel) for a, b in zip(g, e)):
            bad += 1
            first = first or (g, e)
    assert bad == 0, f"{bad} rows differ; first: spark={first[0]} duckdb={first[1]}"
