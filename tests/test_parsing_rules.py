"""Parsing rules on hand-made texts: quotes, snapshots, JSON bodies, ISO times, report numbers."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from sellside.functions.dates import iso_timestamp
from sellside.operators import  reconcile
from sellside.sources import delimited as D

# Made-up file texts with quotes in every place.
TEXTS = [
    'size,kind\n1,5" screen,A\n2,6" screen,B\n',
    'a,b\n"x ""y"" z",2\r\n3," line\nbreak "\n',
    'a,b\n"closed"tail,1\n,\n"",""\n\n5,6"',
    'a,b\n7,"never closed\n8,9',
]


@pytest.mark.parametrize("sep", [",", ";", "\t"])
def test_records_and_fields_match_the_csv_module(spark, sep):
    texts = [t.replace(",", sep) for t in TEXTS]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "file_id int, content string")
    got: dict[int, list] = {}
    for r in D.parse_records(df, ["file_id"], sep).orderBy("file_id", "row_no").collect():
        got.setdefault(r.file_id, []).append(r.fields)
    for i, text in enumerate(texts):
        want = [row for row in csv.reader(io.StringIO(text, newline=""), delimiter=sep) if row]
        assert got[i] == want[1:], text


def test_delimiter_counts_fields_not_quoted_text(spark):
    df = spark.createDataFrame([('"Item, ID, x";SKU\n1;2',), ("\na\tb;c\n",), ("plain",)], "content string")
    assert [r[0] for r in df.select(D.sniff_delimiter(F.col("content"))).collect()] == [";", "\t", ","]


def test_latest_snapshot_counts_even_if_it_has_only_a_header(spark):
    rows = [(1, "a", dt.date(2025, 1, 1), "Item ID,SKU\n11,s\n"), (2, "b", dt.date(2025, 2, 1), "Item ID,SKU\n")]
    files = spark.createDataFrame(rows, "report_id long, file_name string, snapshot_date date, content string")
    assert reconcile.remote_items(reconcile.snapshot(files, None)).count() == 0
    assert reconcile.remote_items(reconcile.snapshot(files, "2025-01-01")).count() == 1
    assert reconcile.snapshot(files.where("false"), None).count() == 0


def test_iso_forms(spark):
    texts = ["20251002T101112Z", "2025-10-02T101112", "2025-10-02T10:11:12,5Z", "20251002", "2025-10-02T12:11+02:00", "1759399872", "2025"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.date_format(iso_timestamp(F.col("t")), "yyyy-MM-dd HH:mm:ss.S")).collect()]
    assert got == ["2025-10-02 10:11:12.0", "2025-10-02 10:11:12.0", "2025-10-02 10:11:12.5", "2025-10-02 00:00:00.0", "2025-10-02 10:11:00.0", None, None]


def test_report_numbers_from_every_alias_and_without_overflow(spark):
    content = "Price,Current price,Quantity\n1.5,2.5,123456789012345678\n"
    files = spark.createDataFrame([(1, content)], "report_id long, content string")
    got = {(r.raw, r.kind): r.number and float(r.number) for r in reconcile.report_number_texts(files).collect()}
    assert got == {("1.5", "price"): 1.5, ("2.5", "price"): 2.5, ("123456789012345678", "quantity"): None}
