"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["firm_statements", "eps_estimates", "aaer_cases", "aaer_reasons", "aaer_name_links", "sic_industries"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "replace") and hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return round(float(v), 6)
    except ImportError:
        pass
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-6) -> None:
    names, expected = duckdb_rows(data_dir, sql)
    got_rows = spark_df.collect()
    got_names = spark_df.columns
    assert got_names == names, f"columns differ: {got_names} vs {names}"
    got = sorted(((tuple(_norm(v) for v in r), r) for r in got_rows), key=lambda row: _key(row[0]))
    exp = sorted(((tuple(_norm(v) for v in r), r) for r in expected), key=lambda row: _key(row[0]))
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    for (g, got_raw), (e, exp_raw) in zip(got, exp):
        for a, b, x, y in zip(g, e, got_raw, exp_raw):
            if isinstance(a, float) and isinstance(b, float):
                # Unrounded, as rounding can part two values that differ in their last bit.
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), f"{g} != {e}"
            else:
                assert a == b, f"{g} != {e}"
