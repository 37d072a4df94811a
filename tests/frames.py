"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("signal_messages", "export_lines", "export_files")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if v is None:
        return ("n", "")
    return ("s", str(v))


def _key(row):
    return tuple((k, "" if k == "f" else v) for k, v in row)


def rows_equal(a: list[tuple], b: list[tuple], ordered: bool = False, rel: float = 1e-9) -> tuple[bool, str]:
    na = [tuple(_norm(v) for v in r) for r in a]
    nb = [tuple(_norm(v) for v in r) for r in b]
    if len(na) != len(nb):
        return False, f"row counts differ: {len(na)} vs {len(nb)}"
    if not ordered:
        na.sort(key=lambda r: (_key(r), r))
        nb.sort(key=lambda r: (_key(r), r))
    for i, (x, y) in enumerate(zip(na, nb)):
        if len(x) != len(y):
            return False, f"row {i} widths differ"
        for (kx, vx), (ky, vy) in zip(x, y):
            if kx == "f" or ky == "f":
                fx, fy = float(vx), float(vy)
                if not math.isclose(fx, fy, rel_tol=rel, abs_tol=rel):
                    return False, f"row {i}: {x} vs {y}"
            elif (kx, vx) != (ky, vy):
                return False, f"row {i}: {x} vs {y}"
    return True, ""


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]
