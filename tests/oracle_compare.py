"""Compare a query's Spark result with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def normalise(value):
    """A comparable, hashable form of one result value."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, float) and value == 0.0:
        return 0.0
    return value


def duckdb_rows(data_dir: str, sql: str, tables):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(normalise(v) for v in row) for row in rel.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(normalise(v) for v in row) for row in df.collect()]


def compare(df, data_dir: str, sql: str, tables) -> list[str]:
    """Differences between the Spark and DuckDB results (empty when equal as multisets)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(data_dir, sql, tables)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: spark={s_cols} sql={d_cols}")
        return problems
    a, b = Counter(s_rows), Counter(d_rows)
    if a != b:
        only_s = list((a - b).elements())[:3]
        only_d = list((b - a).elements())[:3]
        problems.append(f"{sum((a - b).values())} rows only in spark, e.g. {only_s}; "
                        f"{sum((b - a).values())} only in sql, e.g. {only_d}")
    return problems
