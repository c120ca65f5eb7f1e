"""Small helpers shared by the corpus operators: stored steps, folds and text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellside.session import job_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored Parquet table."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage: what follows reads finished files, so a lost executor
    repeats tasks of the current step only.
    """
    folder = job_folder(df.sparkSession, f"llm-{step}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def fold_of(doc_id: Column, folds: int) -> Column:
    """Remainder of the CRC-32 of the id's text; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def text_of(column: Column) -> Column:
    """The text, null read as empty."""
    return F.coalesce(column, F.lit(""))


def as_text(column: str) -> Column:
    """An id as text, for functions that read pandas columns: those turn whole numbers beside a null into floats."""
    return F.col(column).cast("string").alias(column)


def bounded_rows(df: DataFrame, most: int, *keys: str) -> DataFrame:
    """At most ``most`` rows, picked by the hash of ``keys``: the same rows on every run."""
    return df.orderBy(F.xxhash64(*keys), *keys).limit(most)
