"""Helpers shared by the tests: DuckDB references and row-set comparison."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data folders."""
    return Path(os.environ["TEST_DATA_DIR"])


def data_dir(scale: str = "sf0.01") -> str:
    return str(data_root() / scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW \"{path.stem}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def reference_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    """Run reference SQL; values keep their Python types (dates stay dates)."""
    table = duck(tables_dir).sql(sql).to_arrow_table()
    return pd.DataFrame(table.to_pylist(), columns=table.column_names, dtype=object)


def _cell(value):
    if value is None:
        return None
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_cell(v) for v in value)
    if isinstance(value, float) or isinstance(value, np.floating):
        f = float(value)
        if math.isnan(f):
            return "NaN"
        return 0.0 if f == 0 else f
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        ts = value.tz_convert("UTC") if value.tzinfo else value.tz_localize("UTC")
        return ts.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        if value.tzinfo:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, np.datetime64):
        return _cell(pd.Timestamp(value))
    if value is pd.NaT:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def _canonical_json(text):
    """JSON text compared by value: spacing and number spelling do not matter."""
    if text is None:
        return None
    return json.dumps(json.loads(text, parse_int=float, parse_float=float), sort_keys=True)


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    pdf = pdf[columns].copy()
    for c in columns:
        if c.endswith("_json"):
            pdf[c] = pdf[c].map(_canonical_json)
    return Counter(tuple(_cell(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def spark_rows(df) -> pd.DataFrame:
    """Collect a Spark DataFrame keeping dates, timestamps and arrays as Python values."""
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=False) for r in rows], columns=df.columns, dtype=object)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    columns = columns or list(actual.columns)
    assert list(actual.columns) == columns or set(columns) <= set(actual.columns)
    a, e = rows_of(actual, columns), rows_of(expected, columns)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
