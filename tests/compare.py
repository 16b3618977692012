"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("metric_messages", "scada_batches", "tag_rules", "device_records", "stat_partials",
          "stats_current", "stats_history")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    """Result of ``sql`` with the stored tables as views (NULLs kept as None)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return pd.DataFrame(rel.fetchall(), columns=rel.columns, dtype=object)


def spark_result(df) -> pd.DataFrame:
    """Rows of a Spark DataFrame as Python objects (NULL stays None, NaN stays NaN)."""
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns, dtype=object)


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return (3, v.isoformat())
    if hasattr(v, "isoformat"):
        return (3, pd.Timestamp(v).isoformat())
    if isinstance(v, bool):
        return (4, v)
    if isinstance(v, int):
        return (2, float(v))
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    return (5, str(v))


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns]
    return sorted((tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)),
                  key=lambda r: tuple((k, v if not isinstance(v, float) else round(v, 6)) if k != 2
                                      else (k, round(v, 6)) for k, v in r))


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    return a == b


def mismatches(spark_df: pd.DataFrame, sql_df: pd.DataFrame, rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two results, empty when they hold the same rows."""
    cols = list(spark_df.columns)
    problems = []
    if set(cols) != set(sql_df.columns):
        return [f"columns differ: {cols} vs {list(sql_df.columns)}"]
    if len(spark_df) != len(sql_df):
        problems.append(f"row count {len(spark_df)} vs {len(sql_df)}")
    a, b = _rows(spark_df, cols), _rows(sql_df, cols)
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            problems.append(f"row differs:\n  spark {ra}\n  sql   {rb}")
            if len(problems) >= limit:
                break
    return problems
