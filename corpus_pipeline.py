"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)``. Its result is written as Parquet,
and the next stage reads that. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellside.llm.decontamination import find_leaks
from sellside.llm.jobs import QUALITY_THRESHOLD
from sellside.llm.lines import repeated_lines, without_lines
from sellside.llm.near_duplicates import near_duplicates
from sellside.llm.packing import cut_documents, pack_pieces, read_vocabulary
from sellside.llm.quality import quality_score, train_quality
from sellside.llm.work import fold_of, stored, table, text_of


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; a fifth of the labels stays unseen for checks."""
    labels = table(spark, tables_dir, "labels").where(fold_of(F.col("doc_id"), 5) != 0)
    score = quality_score(train_quality(docs, labels), spark)
    return docs.where(score("text") >= QUALITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that occur earlier in the corpus, and documents of which nothing else is left.

    Rows with one doc_id but different texts are documents of their own; equal rows count as one.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text"))
    gone = stored(repeated_lines(docs.select(row.alias("doc_id"), "text")), "repeated-lines").alias("gone")
    # The lines to remove grow with the corpus, so they are never broadcast.
    joined = docs.withColumn("_row", row).alias("docs").join(gone.hint("merge"), F.col("docs._row") == F.col("gone.doc_id"), "left")
    text = without_lines(F.col("docs.text"), F.col("gone.lines"))
    left = joined.where(F.col("gone.lines").isNull() | (F.trim(text) != ""))
    return left.select(*[text.alias(c) if c == "text" else F.col(f"docs.{c}") for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    gone = stored(near_duplicates(docs).where("not kept").select("doc_id", "text_hash").distinct(), "near-duplicates").alias("gone")
    same = (F.col("docs.doc_id") == F.col("gone.doc_id")) & (F.xxhash64(text_of(F.col("docs.text"))) == F.col("gone.text_hash"))
    return docs.alias("docs").join(gone, same, "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    leaks = stored(find_leaks(docs, table(spark, tables_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, cut and placed in training sequences."""
    return pack_pieces(cut_documents(docs, read_vocabulary()))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
