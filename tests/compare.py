"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import re

import duckdb

TABLES = ["conn_train", "conn_test", "conn_lines", "run_reports", "attack_types", "events", "embeddings", "lineitem"]


def connect(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path) and re.search(rf"\b{t}\b", sql):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str):
    cur = connect(folder, sql).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


class _Frame:
    def __init__(self, cols, rows):
        self.columns, self.rows = cols, rows

    def __getattr__(self, name):
        i = self.columns.index(name)
        return [r[i] for r in self.rows]

    @property
    def iloc(self):
        frame = self

        class _Row:
            def __getitem__(self, i):
                return type("R", (), dict(zip(frame.columns, frame.rows[i])))

        return _Row()


def duck(folder: str, sql: str) -> _Frame:
    return _Frame(*duck_rows(folder, sql))


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(sdf, folder: str, sql: str, digits: int = 6, rel: float = 1e-9):
    got_rows = [tuple(_norm(v, digits) for v in r) for r in sdf.collect()]
    cols, want = duck_rows(folder, sql)
    want_rows = [tuple(_norm(v, digits) for v in r) for r in want]
    assert list(sdf.columns) == cols, (list(sdf.columns), cols)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    g, w = sorted(got_rows, key=_key), sorted(want_rows, key=_key)
    mismatches = [(a, b) for a, b in zip(g, w) if not _close(a, b, rel)]
    assert not mismatches, mismatches[:3]


def _close(a, b, rel):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    return a == b
