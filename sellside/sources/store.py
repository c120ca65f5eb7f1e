"""A stored table in which a few rows can change without rewriting the rest.

Rows lie in parts by ranges of ``id``. A change adds a layer with its altered rows to the
parts that hold them, or writes a part anew once its layers have outgrown it, then adds one
manifest file that names the new folders. Readers follow the manifest and take the latest
row of each ``id``, so they see the table before or after a change and never between, and
files of a change that stopped halfway are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellside.sources.tables import read_if_present

PART_IDS = 100_000
# A part is written anew when its layers would hold this many times its own rows, or be this many.
LAYER_ROWS = 2
LAYERS = 64
_ENTRY = "version long, part long, folder string, part_ids long, label string, rows long, layer boolean"
_MARKS = [T.StructField("_version", T.LongType()), T.StructField("_removed", T.BooleanType())]


def part(part_ids: int) -> Column:
    """The part of the table in which a row lies."""
    return F.floor(F.col("id") / part_ids)


def manifest(spark: SparkSession, path: str) -> DataFrame | None:
    """Every change so far: version, part, folder (null if the part became empty), part_ids, label,
    the folder's rows, and whether it is a layer."""
    return read_if_present(lambda: spark.read.schema(_ENTRY).parquet(f"{path}/manifest"))


def _folders(spark: SparkSession, path: str) -> dict[int, list[Row]]:
    """What each part now consists of: the folder last written whole, then its layers."""
    entries = manifest(spark, path).where("part IS NOT NULL").withColumn("layer", F.coalesce("layer", F.lit(False)))
    whole = entries.where("NOT layer").groupBy("part").agg(F.max("version").alias("since"))
    held: dict[int, list[Row]] = {}
    for r in entries.join(whole, "part").where("version >= since").orderBy("version").collect():
        held.setdefault(r.part, []).append(r)
    return held


def _write(rows: DataFrame, path: str, version: int, part_ids: int) -> dict[int, tuple[str, int]]:
    """Write ``rows`` part by part; returns the folder and number of rows of each part."""
    folder = f"files/{version:09d}-{uuid.uuid4().hex}"
    marked = rows.withColumn("_version", F.lit(version).cast("long")).withColumn("_part", part(part_ids))
    marked.repartition("_part").write.partitionBy("_part").parquet(f"{path}/{folder}")
    written = rows.sparkSession.read.schema("id long, _part long").parquet(f"{path}/{folder}")
    return {r[0]: (f"{folder}/_part={r[0]}", r[1]) for r in written.groupBy("_part").count().collect()}


def _publish(spark: SparkSession, path: str, entries: list[tuple]) -> None:
    spark.createDataFrame(entries, _ENTRY).coalesce(1).write.mode("append").parquet(f"{path}/manifest")


def create(rows: DataFrame, path: str, part_ids: int = PART_IDS) -> None:
    """Store ``rows``, which have a unique ``id``, as the first version."""
    written = _write(rows, path, 0, part_ids)
    entries = [(0, p, folder, part_ids, None, n, False) for p, (folder, n) in written.items()]
    _publish(rows.sparkSession, path, entries or [(0, None, None, part_ids, None, 0, False)])


def _current(spark: SparkSession, path: str, schema: T.StructType, held: list[list[Row]]) -> DataFrame:
    """Rows of parts that consist of the folders ``held``."""
    plain = [f"{path}/{p[0].folder}" for p in held if len(p) == 1 and p[0].folder]
    layered = [f"{path}/{r.folder}" for p in held if len(p) > 1 for r in p if r.folder]
    rows = spark.read.schema(schema).parquet(*plain) if plain else spark.createDataFrame([], schema)
    if not layered:
        return rows
    every = spark.read.schema(T.StructType([*schema.fields, *_MARKS])).parquet(*layered)
    last = F.max_by(F.struct(*schema.names, "_removed"), F.coalesce("_version", F.lit(0))).alias("row")
    latest = every.groupBy(F.col("id").alias("_id")).agg(last).where(~F.coalesce("row._removed", F.lit(False)))
    latest = latest.select(*[F.col("row")[c].alias(c) for c in schema.names])
    return rows.unionByName(latest) if plain else latest


def read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table as the last finished change left it."""
    return _current(spark, path, schema, list(_folders(spark, path).values()))


def _outgrown(held: list[Row], more: int) -> bool:
    layers = held[1:]
    return not held or len(layers) >= LAYERS or more + sum(r.rows for r in layers) > LAYER_ROWS * (held[0].rows or 0)


def change(altered: DataFrame, path: str, schema: T.StructType, label: str | None = None) -> list[int]:
    """Replace, add or remove rows; returns the parts written.

    ``altered`` has the table's columns and a boolean ``removed``, one row per ``id``;
    it is read several times, so it should be a stored table. ``label`` names the change
    in the manifest, where a caller finds the changes it has finished.
    """
    spark = altered.sparkSession
    last = manifest(spark, path).agg(F.max("version").alias("version"), F.max("part_ids").alias("part_ids")).first()
    version, part_ids = last.version + 1, last.part_ids
    counts = {r[0]: r[1] for r in altered.groupBy(part(part_ids)).count().collect()}
    held = _folders(spark, path) if counts else {}
    anew = [p for p, n in counts.items() if _outgrown(held.get(p, []), n)]
    entries = []
    if len(anew) < len(counts):
        layer = altered.where(~part(part_ids).isin(anew)).select(*schema.names, F.col("removed").alias("_removed"))
        entries += [(version, p, folder, part_ids, label, n, True) for p, (folder, n) in _write(layer, path, version, part_ids).items()]
    if anew:
        fresh = altered.where(part(part_ids).isin(anew))
        kept = _current(spark, path, schema, [held[p] for p in anew if p in held]).join(fresh.select("id"), "id", "left_anti")
        rows = kept.select(*schema.names).unionByName(fresh.where(~F.col("removed")).select(*schema.names))
        written = _write(rows, path, version, part_ids)
        entries += [(version, p, *written.get(p, (None, 0))[:1], part_ids, label, written.get(p, (None, 0))[1], False) for p in anew]
    _publish(spark, path, entries or [(version, None, None, part_ids, label, 0, False)])
    return sorted(counts)
