"""The corpus jobs: each applies one operator to the stored tables of ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellside.llm.alignment import align_tokens, count_links, read_tokenizers
from sellside.llm.decontamination import find_leaks
from sellside.llm.language import language_of, train_profiles
from sellside.llm.licenses import find_licenses
from sellside.llm.lines import repeated_lines
from sellside.llm.near_duplicates import near_duplicates
from sellside.llm.packing import cut_documents, pack_pieces, read_vocabulary
from sellside.llm.personal import BASE_KINDS, find_personal_data, spans_text
from sellside.llm.quality import quality_score, train_quality
from sellside.llm.sharding import even_tree, grown, place, with_slots
from sellside.llm.toxicity import toxicity_score, train_toxicity
from sellside.llm.vectors import similar_vectors
from sellside.llm.whitening import fit_whitening, identity_error, usable, whiten
from sellside.llm.work import fold_of, stored, table, text_of

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    weights = train_quality(docs, labels.where(fold_of(F.col("doc_id"), 5) != 0))
    score = quality_score(weights, spark)
    return docs.select(
        "doc_id", (fold_of(F.col("doc_id"), 5) == 0).alias("held_out"), score("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    weights = train_toxicity(docs, labels.where(fold_of(F.col("doc_id"), 5) != 0))
    score = toxicity_score(weights, spark)
    return docs.select(
        "doc_id", (fold_of(F.col("doc_id"), 5) == 0).alias("held_out"), score("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    predict = language_of(train_profiles(docs.where(~held_out)), spark)
    found = docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their place in a training sequence and the CRC-32 of their ids."""
    pieces = cut_documents(table(spark, tables_dir, "documents"), read_vocabulary(tokenizer_dir))
    packed = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, copied or re-parameterised: one row per document and item."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def locate_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of rule-based spans, their digest, and all spans of every document."""
    found = find_personal_data(table(spark, tables_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    digest = F.sha2(spans_text(F.col("base")).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def find_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with lines that occur earlier in the corpus: doc_id, the lines' numbers and their count."""
    found = repeated_lines(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "lines", F.size("lines").cast("long").alias("n_lines"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with mostly the same five-word sequences."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with nearly the same direction."""
    return similar_vectors(table(spark, tables_dir, "embeddings"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a known licence text or notice."""
    return find_licenses(table(spark, tables_dir, "documents"))


def align_tokenizers(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are."""
    docs, files = table(spark, tables_dir, "documents"), read_tokenizers(tokenizer_dir)
    aligned = align_tokens(docs, *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    found = count_links(aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding along the 32 strongest components, one row per vector and component."""
    vectors = usable(table(spark, tables_dir, "embeddings"))
    rows = stored(whiten(vectors, fit_whitening(vectors)), "whitened")
    each = rows.select("vec_id", "n", "deviation", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "of"))
    number = lambda name: F.nullif(F.col(f"of.{name}"), F.lit(float("nan"))).alias(name)
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", number("whitened"), number("explained"),
        F.lit(identity_error(rows)).alias("identity_error"),
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document among 24 shards, and its shard among 25."""
    text = text_of(F.col("text"))
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law")
    )
    tree = even_tree(regions=2, racks=3, shards=4)
    placed = with_slots(place(place(docs, tree), grown(tree), "grown_shard"))
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
