"""Compare a Spark result with DuckDB SQL run over the same source tables."""

from __future__ import annotations

import datetime
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

SOURCE_TABLES = (
    "customer_master",
    "ship_to_points",
    "materials",
    "material_hierarchy",
    "invoice_lines",
    "sales_source",
    "holiday_responses",
    "load_cursor",
)


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in SOURCE_TABLES:
        path = os.path.join(root, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def duckdb_sql(module_file: str, name: str) -> str:
    return (Path(module_file).parent / f"{name}.sql").read_text()


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for column in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[column]):
            series = out[column]
            if getattr(series.dt, "tz", None) is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            out[column] = series.astype("datetime64[us]")
    return out


def _missing(value) -> bool:
    if value is None:
        return True
    if isinstance(value, (list, tuple)) or hasattr(value, "__len__") and not isinstance(value, str):
        return False
    return bool(pd.isna(value))


def _plain(value):
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        return pd.Timestamp(value)
    if isinstance(value, datetime.datetime):
        return pd.Timestamp(value).tz_localize(None) if value.tzinfo is None else pd.Timestamp(value).tz_convert("UTC").tz_localize(None)
    return value


def _equal(a, b, rel: float) -> bool:
    a, b = _plain(a), _plain(b)
    a_missing = _missing(a)
    b_missing = _missing(b)
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if hasattr(a, "tolist") and not isinstance(a, str):
        return list(a) == list(b)
    return a == b


def assert_same_rows(spark_rows: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns, same multiset of rows (floats compared with a relative tolerance)."""
    assert list(spark_rows.columns) == list(expected.columns), (
        list(spark_rows.columns),
        list(expected.columns),
    )
    assert len(spark_rows) == len(expected), (len(spark_rows), len(expected))
    left = _normalise(spark_rows)
    right = _normalise(expected)
    keys = [c for c in left.columns if not pd.api.types.is_float_dtype(left[c])]
    sort = lambda f: f.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True) if keys else f
    left = sort(left.astype({k: "object" for k in keys}).map(_plain) if keys else left)
    right = sort(right.astype({k: "object" for k in keys}).map(_plain) if keys else right)
    for column in left.columns:
        for i, (a, b) in enumerate(zip(left[column].tolist(), right[column].tolist())):
            assert _equal(a, b, rel), (column, i, a, b, left.iloc[i].to_dict(), right.iloc[i].to_dict())
