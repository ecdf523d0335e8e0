"""Row-set comparison of a Spark result with an expected result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ["provincias", "produccion_petroleo", "produccion_petroleo_empresa", "precio_brent",
              "precios_surtidor", "precios_historicos_raw", "lineas_csv"]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("o", v)


def _key(row):
    out = []
    for v in row:
        n = _norm(v)
        if n[0] == "f":
            out.append((1, round(n[1], 6)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(n)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    na, nb = _norm(a), _norm(b)
    if na[0] == "f" and nb[0] == "f":
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=abs_)
    return na == nb


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns: list[str],
                     ignore: tuple[str, ...] = ()) -> None:
    keep = [i for i, c in enumerate(columns) if c not in ignore]
    a = sorted((tuple(r[i] for i in keep) for r in actual), key=_key)
    e = sorted((tuple(r[i] for i in keep) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    for ra, re_ in zip(a, e):
        for i, (x, y) in enumerate(zip(ra, re_)):
            assert _close(x, y), f"column {columns[keep[i]]}: {x!r} != {y!r}\nrow {ra}\nexpected {re_}"
