"""The test-data folders, and a comparer of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

from landfall import schemas

TABLES = [*schemas.STORED, *schemas.FEEDS]


def data_dir(name: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_normal(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _normal(x)) for k, x in v.items()))
    return v


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def normal_rows(rows, idx: list[int]) -> list[tuple]:
    return sorted((tuple(_normal(r[i]) for i in idx) for r in rows), key=lambda r: repr(_coarse(r)))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, sql: str, root: str, ignore: tuple[str, ...] = ()):
    """The Spark result equals the DuckDB result of ``sql`` over the same tables, as multisets."""
    got = [tuple(r) for r in df.collect()]
    con = duck(root)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert names == list(df.columns), (names, df.columns)
    idx = [i for i, c in enumerate(names) if c not in ignore]
    g, w = normal_rows(got, idx), normal_rows(want, idx)
    assert len(g) == len(w), (len(g), len(w))
    mismatches = [(a, b) for a, b in zip(g, w) if not _close(a, b)]
    assert not mismatches, mismatches[:5]
