"""Delimited text held in a table cell, parsed on the executors.

Landed files (exports, inventory reports, local item files) arrive as one row
per file with the whole text in a ``content`` column. Parsing happens inside
Spark with regular expressions, so no file passes through the driver and no
Python runs per row:

1. records: the content is cut into records by a regex that treats quoted
   fields as opaque, so quoted line breaks and doubled quotes survive. A quote
   opens a quoted field only as its first character (an inch mark does not). CRLF and
   LF both end a record; blank lines give no record.
2. fields: each record is cut into raw fields by a regex anchored with ``\\G``
   so fields are consumed left to right; quoted fields are then unquoted.

All quantifiers are possessive, so the JVM regex engine never backtracks or
recurses per character, even on very long fields.

A file is the natural unit of work: files are spread over tasks, and one
file's records are produced by one generator without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellside.functions.text import strip

_BOM = "^\ufeff"

DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t"}


def _field(sep: str, ends: str = "") -> str:
    """One raw field: quoted if its first character is a quote, which elsewhere is plain text.

    Text after the closing quote still belongs to the field; an unclosed quote runs to the end.
    """
    s = r"\t" if sep == "\t" else sep
    return f'(?:"(?:[^"]++|"")*+"?+[^{s}{ends}]*+|[^{s}{ends}]*+)'


def record_pattern(sep: str = ",") -> str:
    """One record: fields and separators up to a line break outside quotes."""
    s = r"\t" if sep == "\t" else sep
    field = _field(sep, r"\r\n")
    return f"({field}(?:{s}{field})*+)"


def _field_pattern(sep: str) -> str:
    # Matched against the record with one separator prepended, so every field
    # starts with a separator and the end of the record gives no empty match.
    s = r"\t" if sep == "\t" else sep
    return rf"\G{s}({_field(sep)})"


def _unquote(f: Column) -> Column:
    inner = F.regexp_extract(f, r'^"((?:[^"]++|"")*+)', 1)
    after = F.regexp_extract(f, r'(?s)^"(?:[^"]++|"")*+"(.*)$', 1)
    text = F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after)
    return F.when(f.startswith('"'), text).otherwise(f)


def _raw_fields(record: Column, sep: str) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(sep), record), F.lit(_field_pattern(sep)), 1)


def split_fields(record: Column, sep: str) -> Column:
    """Field texts of one record, unquoted; '' for empty fields."""
    return F.transform(_raw_fields(record, sep), _unquote)


def strip_bom(content: Column) -> Column:
    return F.regexp_replace(content, _BOM, "")


def split_records(content: Column, sep: str = ",") -> Column:
    """Non-blank records of a text, in order, still quoted."""
    recs = F.regexp_extract_all(strip_bom(content), F.lit(record_pattern(sep)), 1)
    return F.filter(recs, lambda r: r != "")


def first_record(content: Column, sep: str = ",") -> Column:
    """The first non-blank record of a text, still quoted; '' if there is none."""
    return F.regexp_extract(strip_bom(content), r"^[\r\n]*+" + record_pattern(sep), 1)


def lead(content: Column) -> Column:
    """What stands before the header record: a byte-order mark, blank lines or nothing."""
    return F.regexp_extract(content, _BOM + r"?[\r\n]*+", 0)


def written_records(content: Column, sep: str = ",") -> Column:
    """(record, breaks) pairs from the header on, still quoted; with :func:`lead` before them they join to the text."""
    rest = F.substr(content, F.length(lead(content)) + 1)
    pattern = F.lit(record_pattern(sep) + r"([\r\n]*+)")
    return F.arrays_zip(F.regexp_extract_all(rest, pattern, 1).alias("record"), F.regexp_extract_all(rest, pattern, 2).alias("breaks"))


def with_empty_fields(record: Column, positions: Column, sep: str = ",") -> Column:
    """The record with nothing in the fields at ``positions`` (from 0), all others as written.

    A record of one field becomes a quoted empty field, since a blank line is no record.
    """
    fields = F.transform(_raw_fields(record, sep), lambda f, i: F.when(F.array_contains(positions, i), F.lit("")).otherwise(f))
    text = F.array_join(fields, sep)
    return F.when(text == "", F.lit('""')).otherwise(text)


def data_record_count(content: Column) -> Column:
    """Number of data records (records after the header) without splitting fields."""
    return F.greatest(F.size(split_records(content)) - 1, F.lit(0)).cast("long")


def sniff_delimiter(content: Column) -> Column:
    """Tab, semicolon or comma: whichever splits the header line into most fields.

    Ties prefer tab, then semicolon, then comma; a header without any of them
    is comma-separated.
    """
    def count(ch: str) -> Column:
        return F.size(_raw_fields(first_record(content, ch), ch)) - 1

    tabs, semis, commas = count("\t"), count(";"), count(",")
    return (
        F.when((tabs > 0) & (tabs >= semis) & (tabs >= commas), F.lit("\t"))
        .when((semis > 0) & (semis >= commas), F.lit(";"))
        .otherwise(F.lit(","))
    )


def _records_by(sep_col: Column, sep: str | None) -> Column:
    content = F.col("content")
    if sep is not None:
        return split_records(content, sep)
    by_sep = F.when(sep_col == "\t", split_records(content, "\t")).when(sep_col == ";", split_records(content, ";"))
    return by_sep.otherwise(split_records(content, ","))


def _split_by(record: Column, sep_col: Column, sep: str | None) -> Column:
    if sep is not None:
        return split_fields(record, sep)
    return (
        F.when(sep_col == "\t", split_fields(record, "\t"))
        .when(sep_col == ";", split_fields(record, ";"))
        .otherwise(split_fields(record, ","))
    )


def spread_files(df: DataFrame, file_col: str) -> DataFrame:
    """Spread file rows over the cluster by file, whatever splits the table arrives in.

    A landed table stored as one file would otherwise parse every file in one task.
    """
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(tasks, F.col(file_col))


def parse_records(
    df: DataFrame,
    keep: list[str],
    sep: str | None = ",",
    per_file: dict[str, Callable[[Column], Column]] | None = None,
    spread: bool = False,
) -> DataFrame:
    """One row per data record of each file in ``df.content``.

    Columns: ``keep`` columns, ``row_no`` (1-based record ordinal after the
    header), ``header`` (array of header texts as written, mark removed),
    ``fields`` (array of field texts; '' for an empty field) and one column per
    ``per_file`` entry, computed from the header once per file (header
    positions, file kinds). ``sep=None`` sniffs each file's own delimiter.

    Files are spread over the cluster (see :func:`spread_files`) and records
    are cut per file in one linear pass. With ``spread`` the records are then
    hash-distributed by (file, record) so that field splitting and everything
    downstream runs in parallel even when a few large files hold most of the
    data. The first ``keep`` column must identify the file.
    """
    df = spread_files(df, keep[0])
    content = F.col("content")
    sep_col = sniff_delimiter(content) if sep is None else F.lit(sep)
    staged = df.select(*keep, "content", sep_col.alias("_sep"))
    staged = staged.select(*keep, "_sep", _records_by(F.col("_sep"), sep).alias("_recs"))
    header = _split_by(F.try_element_at("_recs", F.lit(1)), F.col("_sep"), sep)
    staged = staged.select(*keep, "_recs", "_sep", header.alias("header")).select(
        "*", F.reverse(F.transform("header", lambda h: F.lower(strip(h)))).alias(HEADER_KEYS)
    )
    extra = list((per_file or {}).items())
    if extra:
        staged = staged.select("*", *[fn(F.col("header")).alias(name) for name, fn in extra])
    names = [name for name, _ in extra]
    recs = staged.select(
        *keep, "_sep", "header", *names, F.posexplode(F.col("_recs")).alias("row_no", "_raw")
    ).where(F.col("row_no") > 0)
    if spread:
        recs = recs.repartition(F.col(keep[0]), F.col("row_no"))
    return recs.select(
        *keep, "header", *names, F.col("row_no").cast("long").alias("row_no"),
        _split_by(F.col("_raw"), F.col("_sep"), sep).alias("fields"),
    )


def explode_cells(records: DataFrame, keep: list[str]) -> DataFrame:
    """One row per record and header column: ``col_no``, ``header``, ``value``.

    Fields beyond the header are dropped; a field missing from a short record
    gives NULL; an empty field gives ''.
    """
    return records.select(
        *keep,
        "row_no",
        "fields",
        F.posexplode("header").alias("_pos", "header"),
    ).select(
        *keep,
        "row_no",
        (F.col("_pos") + 1).cast("int").alias("col_no"),
        "header",
        F.try_element_at("fields", (F.col("_pos") + 1).cast("int")).alias("value"),
    )


# Per-file column: the header texts stripped and lower-cased, last first.
HEADER_KEYS = "_header_keys"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def header_index(header: Column, aliases: list[str]) -> Column:
    """1-based position of the first alias present among the headers.

    Headers are compared stripped and without case; when two headers match
    the same alias, the later one wins. NULL when no alias is present. Use it
    in a ``per_file`` lookup of :func:`parse_records`, which provides the
    normalised header (computed once per file). The lookup is one SQL
    expression, so building it costs one call into the JVM.
    """
    del header
    picks = ", ".join(
        f"size(header) + 1 - nullif(array_position({HEADER_KEYS}, {_sql_text(a.lower())}), 0)" for a in aliases
    )
    return F.expr(f"CAST(coalesce({picks}) AS INT)")


def exact_header_index(header: Column, name: str) -> Column:
    """1-based position of the last header exactly equal to ``name``, or NULL."""
    del header
    return F.expr(f"CAST(size(header) + 1 - nullif(array_position(reverse(header), {_sql_text(name)}), 0) AS INT)")


def field_at(fields: Column, index: Column) -> Column:
    """Field text at a 1-based index, NULL when the index is NULL or beyond the record."""
    return F.when(index.isNotNull(), F.try_element_at(fields, index))
