"""Shared test fixtures: one local Spark session and DuckDB comparisons."""

from __future__ import annotations

import decimal
import math
import os
import sys
import tempfile
from pathlib import Path

import pandas as pd
import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))
# Spark's Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(ROOT), os.environ.get("PYTHONPATH")]))

TABLES = [
    "listings", "export_files", "imports", "report_files", "local_files", "offer_responses",
    "offers", "run_events", "write_results", "listing_changes",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from sellside.session import prepare_session

    session = (
        SparkSession.builder.master("local[8]")
        .appName("sellside-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    prepare_session(session)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = f"{tables_dir}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.sql(sql).to_arrow_table().to_pandas()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if hasattr(v, "isoformat"):
        try:
            if getattr(v, "tzinfo", None) is not None:
                v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        except Exception:
            pass
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.01")), "f") if v == v else None
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows_of(actual), rows_of(expected)
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    diffs = [(x, y) for x, y in zip(a, e) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
