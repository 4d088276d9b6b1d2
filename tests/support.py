"""Shared test helpers: a local session, DuckDB views over the tables, and
order-insensitive comparison of results."""

from __future__ import annotations

import glob
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd


def tables_root() -> str:
    """The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` (from ``TEST_DATA_DIR``)."""
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(tables_root(), scale)


def local_session(cpus: int = 8, partitions: int = 8):
    """A local session for tests.

    The cluster's ``spark.checkpoint.dir`` is used when the defaults name
    one; otherwise the session gets a fresh scratch folder of its own.
    """
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark = (
        SparkSession.builder.master(f"local[{cpus}]")
        .appName("attrition-tests")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.local.dir", f"{scratch}/local")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getConf().get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(f"{scratch}/shared")
    return spark


def duckdb_views(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``sf_dir``, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s.dtype):
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
            s = s.astype(object)
        else:
            s = s.astype(object).map(_plain)
        out[c] = s
    return out


def _plain(v):
    import datetime as dt

    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return int(ts.value // 1000)
    if isinstance(v, dt.date):
        return int(pd.Timestamp(v).value // 1000)
    if isinstance(v, (list, np.ndarray)):
        return str([_plain(x) for x in v])
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 6):.6f}"))
        elif isinstance(v, bool):
            key.append((2, str(v)))
        elif isinstance(v, (int,)):
            key.append((1, f"{float(v):.6f}"))
        else:
            key.append((3, str(v)))
    return key


def _equal(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(actual: pd.DataFrame, expected: pd.DataFrame, max_report: int = 5) -> list[str]:
    """Differences between two results as bags of rows (empty when equal)."""
    problems = []
    if list(actual.columns) != list(expected.columns):
        return [f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"]
    if len(actual) != len(expected):
        problems.append(f"row counts differ: {len(actual)} vs {len(expected)}")
    a_rows = sorted((tuple(r) for r in _normalise(actual).itertuples(index=False)), key=_sort_key)
    e_rows = sorted((tuple(r) for r in _normalise(expected).itertuples(index=False)), key=_sort_key)
    bad = 0
    for ra, re in zip(a_rows, e_rows):
        if not all(_equal(x, y) for x, y in zip(ra, re)):
            bad += 1
            if bad <= max_report:
                problems.append(f"row differs: {ra} vs {re}")
    if bad > max_report:
        problems.append(f"... {bad} differing rows in all")
    return problems


def spark_result(df) -> pd.DataFrame:
    return df.toPandas()
