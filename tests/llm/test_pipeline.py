"""The corpus pipeline on the small stored tables: stages filter, keep columns, and pack what is left."""

from __future__ import annotations

import corpus_pipeline
from sellside.llm.work import stored, table


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = table(spark, sf001, "documents")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stored(stage(spark, docs, sf001), "test-stage")
        assert after.columns == docs.columns, name
        left = {r.doc_id for r in after.select("doc_id").collect()}
        assert left <= ids and len(left) > 0.8 * len(ids), name
        docs, ids = after, left
    packed = corpus_pipeline.pack_sequences(spark, docs, sf001)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids


def test_line_stage_takes_further_columns_with_any_name(spark, sf001):
    line = "a line that is long enough to count as repeated"
    rows = [(1, f"{line}\nfirst", "x", 5), (2, f"{line}\nsecond", None, 6), (3, line, "y", 7), (4, None, "z", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string, gone long")
    got = corpus_pipeline.drop_repeated_lines(spark, docs, sf001).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [rows[0], (2, "second", None, 6), rows[3]]


def test_line_stage_keeps_lines_of_texts_that_share_an_id(spark, sf001):
    rows = [(1, "a repeated line that is long enough"), (2, "only here and nowhere else\na repeated line that is long enough"), (2, "the first line of another text\nits own second line")]
    got = corpus_pipeline.drop_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string"), sf001).collect()
    assert sorted(tuple(r) for r in got) == [rows[0], (2, "only here and nowhere else"), rows[2]]
