"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb
import pandas as pd

TABLES = ["ventas_raw", "products", "customer_orders", "order_details", "forecast_requests"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x, digits) for x in seq)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return v
    if isinstance(v, (int, bool, str)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(records: list[dict], columns: list[str], digits: int) -> list[tuple]:
    out = [tuple(_norm(r[c], digits) for c in columns) for r in records]
    return sorted(out, key=lambda t: json.dumps(t, default=str))


def compare(spark_df, expected: pd.DataFrame, digits: int = 6) -> tuple[bool, str]:
    columns = spark_df.columns
    if list(expected.columns) != columns:
        return False, f"columns differ: {columns} vs {list(expected.columns)}"
    got = rows_of([r.asDict() for r in spark_df.collect()], columns, digits)
    expected = expected.copy()
    for field in spark_df.schema.fields:
        if field.dataType.typeName() == "date":
            expected[field.name] = pd.to_datetime(expected[field.name]).dt.date
    exp_records = expected.astype(object).where(pd.notna(expected), None).to_dict("records")
    want = rows_of(exp_records, columns, digits)
    if len(got) != len(want):
        return False, f"row count {len(got)} vs {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    if bad:
        return False, f"{len(bad)} rows differ, first: {bad[0]}"
    return True, f"{len(got)} rows equal"
