"""Loading the stored tables.

Each table is Parquet under ``<tables_dir>/<name>.parquet``. Reading through
``spark.read.parquet`` keeps projection and filter pushdown available to
Catalyst, so a job that touches two columns reads two columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sellside.session import prepare_session


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table by name (times are UTC, so the session is pinned to UTC)."""
    prepare_session(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def load_many(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, tables_dir, n) for n in names]


def load_if_present(spark: SparkSession, tables_dir: str, name: str) -> DataFrame | None:
    """Read a stored table, or None when it has not landed."""
    return read_if_present(lambda: load(spark, tables_dir, name))


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The result of ``read``, or None if its path does not exist."""
    try:
        return read()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
