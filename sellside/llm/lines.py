"""Near-duplicate lines by a segment-partition edit join, in DataFrame functions only.

The shorter of two lines says how many edits may lie between them: one for every
``CHARS_PER_EDIT`` characters, up to a limit, so the shortest lines must be equal.
Two lines within ``edits`` edits share at least one of ``edits + 1`` even segments,
at nearly the same place. Every distinct line that allows edits is indexed by its own
segments and probes the segments that lines of its length, or a little shorter, could
have. Lines that meet are verified by banded edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellside.llm.work import stored, text_of

EDITS = 2
CHARS_PER_EDIT = 15
BLOCK = 64
MAX_BROADCAST_ROWS = 1_000_000


def document_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line_no from 0, line (outer blanks removed) and its 128-bit hash, of all lines that are not blank."""
    lines = docs.select("doc_id", F.posexplode(F.split(text_of(F.col("text")), "\n")).alias("line_no", "line"))
    lines = lines.withColumn("line", F.trim("line")).where(F.col("line").rlike(r"(?U)\S"))
    return lines.withColumns({"h1": F.xxhash64("line"), "h2": F.xxhash64(F.lit(1), "line")})


def allowed_edits(length: Column, edits: int = EDITS) -> Column:
    """Edits that may lie between a line of this length and one that is as long or longer."""
    return F.least(F.floor(length / CHARS_PER_EDIT), F.lit(edits)).cast("int")


def _segments(length: Column, edits: int) -> list[tuple[Column, Column]]:
    """(start from 1, length) of each of the ``edits + 1`` segments of a line; later ones take the remainder."""
    parts = edits + 1
    size = F.floor(length / parts).cast("int")
    longer = length % parts
    out, start = [], F.lit(1)
    for i in range(parts):
        own = size + F.when(longer >= parts - i, 1).otherwise(0)
        out.append((start, own))
        start = start + own
    return out


def segment_keys(line: Column, edits: int = EDITS) -> tuple[Column, Column]:
    """Hashes of the line's own segments, and of the substrings it probes.

    A key holds the segment's number, the length of the line it belongs to and
    its text. Probes keep to the starts at which the edits before and after the
    segment can still add up to at most ``edits``.
    """
    length = F.length(line)
    own, probes = F.array().cast("array<bigint>"), []
    for allowed in range(1, edits + 1):
        keys = [F.xxhash64(F.lit(i), length, F.substring(line, s, n)) for i, (s, n) in enumerate(_segments(length, allowed))]
        own = F.when(allowed_edits(length, edits) == allowed, F.array(*keys)).otherwise(own)
        for shorter in range(allowed + 1):
            target, keys = length - shorter, []
            for i, (s, n) in enumerate(_segments(target, allowed)):
                low, high = max(-i, shorter - (allowed - i)), min(i, shorter + (allowed - i))
                keys += [F.xxhash64(F.lit(i), target, F.substring(line, s + shift, n)) for shift in range(low, high + 1)]
            probes.append(F.when(allowed_edits(target, edits) == allowed, F.array(*keys)).otherwise(F.array().cast("array<bigint>")))
    return own, F.concat(*probes)


def late_lines(lines: DataFrame, firsts: DataFrame, edits: int = EDITS) -> DataFrame:
    """Hashes ``h1`` of distinct lines that have another line within the allowed edits before them.

    ``firsts`` gives each line's first place. A popular key could pair all its lines
    with each other, so pairs are never listed: the lines of one side are gathered in
    blocks of about ``BLOCK``, and each line of the other side asks whole blocks for
    an earlier, similar line.
    """
    lines = lines.where(allowed_edits(F.length("line"), edits) > 0)
    own, probes = segment_keys(F.col("line"), edits)
    keyed = lines.select("h1", own.alias("own"), probes.alias("probes")).groupBy("h1").agg(
        F.first("own").alias("own"), F.first("probes").alias("probes")
    )
    keyed = stored(keyed, "line-keys")
    entries = keyed.select("h1", F.explode("own").alias("key"), F.lit(True).alias("indexed")).unionByName(
        keyed.select("h1", F.explode("probes").alias("key"), F.lit(False).alias("indexed"))
    )
    met = entries.groupBy("key").agg(F.min("h1").alias("low"), F.max("h1").alias("high"), F.max("indexed").alias("indexed"))
    met = stored(met.where("indexed and low < high").select("key"), "line-meetings")
    entries = stored(entries.join(_small(met), "key", "left_semi").distinct(), "line-entries")
    wanted = stored(entries.select("h1").distinct(), "met-lines")
    texts = lines.select("h1", "line").join(_small(wanted), "h1", "left_semi").dropDuplicates(["h1"])
    texts = stored(texts.join(firsts.select("h1", "first"), "h1"), "line-texts")

    late = []
    for side in (True, False):
        held, asking = (entries.where(F.col("indexed") == x).select("key", "h1") for x in (side, not side))
        blocks = held.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
        held = held.join(blocks, "key").join(texts, "h1").groupBy("key", F.pmod(F.xxhash64("h1"), "blocks").alias("block"))
        held = held.agg(F.collect_list(F.struct("first", "line")).alias("held"))
        earlier = F.exists("held", lambda x: (x["first"] < F.col("first")) & _similar(x["line"], F.col("line"), edits))
        late.append(asking.join(texts, "h1").join(held, "key").where(earlier).select("h1"))
    return late[0].unionByName(late[1]).distinct()


def _similar(a: Column, b: Column, edits: int) -> Column:
    """Whether at most the allowed edits lie between two lines."""
    return F.levenshtein(a, b, edits).between(0, allowed_edits(F.least(F.length(a), F.length(b)), edits))


def _small(keys: DataFrame) -> DataFrame:
    """Marked for broadcast if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys


def repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """Lines to remove: doc_id and ``lines``, the sorted numbers of its lines that occur earlier.

    Documents are read in the order of doc_id. A line goes if the same line, or one
    within the edits that their length allows (``edits`` at most), comes before it in
    the corpus. Blank lines stay; documents that keep all lines have no row here.
    Rows that share a doc_id count as one document.
    """
    lines = document_lines(docs)
    places = stored(lines.select("doc_id", "line_no", "h1", "h2"), "line-places")
    firsts = places.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = stored(firsts, "line-firsts")
    late = stored(late_lines(lines, firsts, edits), "late-lines").withColumn("late", F.lit(True))
    judged = firsts.join(late, "h1", "left").where("n > 1 or late")
    gone = places.join(judged, ["h1", "h2"]).where(F.col("late") | (F.struct("doc_id", "line_no") != F.col("first")))
    return gone.groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("lines"))


def without_lines(text: Column, lines: Column) -> Column:
    """The text without the numbered lines; null ``lines`` remove nothing."""
    kept = F.filter(F.split(text, "\n"), lambda line, k: ~F.array_contains(lines, k))
    return F.when(lines.isNull(), text).otherwise(F.array_join(kept, "\n"))
