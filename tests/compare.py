"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("subject_lines", "draft_subjects", "word_picks", "accounts")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "isoformat"):
        return ("d", v.isoformat())
    return ("v", v)


def _key(row):
    return tuple(repr(x) if not isinstance(x[1], float) else repr(round(x[1], 9)) for x in row)


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def mismatches(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two row lists compared as multisets (empty when equal)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    out = []
    if len(left) != len(right):
        out.append(f"row counts differ: spark {len(left)} vs sql {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            out.append(f"spark {a} != sql {b}")
            if len(out) >= limit:
                break
    return out


def compare(df, sql: str, data_dir: str, con=None) -> list[str]:
    con = con or duck(data_dir)
    spark_rows = [tuple(r) for r in df.collect()]
    duck_rows = con.sql(sql).fetchall()
    return mismatches(spark_rows, duck_rows)
