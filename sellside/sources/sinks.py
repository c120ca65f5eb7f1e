"""Writers for job outputs: tables, CSV exports, JSON documents and logs.

Every writer takes an explicit folder. Tables are written as Parquet and read
back, which both persists the result and cuts the lineage of long jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellside.sources.tables import read_if_present

# CSV dialect of listing exports: header line, comma, double quotes doubled
# inside quoted fields, empty field for NULL, ISO dates and times.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Persist ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.options(**CSV_OPTIONS).mode(mode).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export written by :func:`write_csv` back with its exact values.

    An empty field is NULL and a quoted empty field is ''. Spark's reader folds
    both into NULL when the null marker is empty, so quoted empties are read
    through a marker character and turned back into ''.
    """
    marker = "\u0000"
    opts = dict(CSV_OPTIONS)
    opts.update({"multiLine": "true", "mode": "FAILFAST", "emptyValue": marker})
    df = spark.read.options(**opts).schema(schema).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == marker, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_json(df: DataFrame, path: str) -> None:
    """Add the rows of ``df`` to the folder ``path``, as files of their own."""
    df.write.mode("append").json(path)


def append_lines(df: DataFrame, path: str) -> None:
    """Add the lines of ``df`` (one string column) to the log ``path``, below those already there.

    Each call writes a folder of its own, numbered in order, so files by name, and
    the rows of ``df`` within them, give the log's lines from first to last.
    """
    earlier = read_lines(df.sparkSession, path)
    number = (earlier.agg(F.max("part")).first()[0] or 0) + 1 if earlier is not None else 1
    df.write.text(f"{path}/part={number:09d}")


def read_lines(spark: SparkSession, path: str) -> DataFrame | None:
    """Lines (``value``) written by :func:`append_lines`, with the ``part`` that added them; None before the first."""
    return read_if_present(lambda: spark.read.schema("value string, part int").text(path))
