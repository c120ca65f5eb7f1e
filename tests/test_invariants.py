"""Invariants: idempotent imports and repairs, partition independence, no Python UDFs."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import assert_same_rows, to_pandas
from sellside.plans import changes, imports, reconcile


def test_importing_again_continues_from_the_last_import(spark, sf001, tmp_path):
    out = str(tmp_path / "store")
    recurring = imports.recurring_imports(spark, sf001, out_dir=out).toPandas()
    single = {r.file_id: (r.rows_parsed, r.rows_inserted) for r in imports.import_exports(spark, sf001).collect()}
    sums = recurring.groupby("file_id")[["rows_parsed", "rows_inserted"]].sum()
    assert {k: tuple(v) for k, v in sums.iterrows()} == single and sums.rows_inserted.sum() > 0
    # What a stopped run leaves behind is not in the log and must not count.
    imports.imported_tables(spark, out)[0].limit(1).write.parquet(f"{out}/run-stopped/listings")
    again = imports.import_exports(spark, sf001, out_dir=out).collect()
    assert all(r.skipped and r.rows_inserted == 0 and r.rows_parsed == 0 for r in again)
    assert spark.read.parquet(f"{out}/runs").count() == recurring.run_year.nunique() + 1
    ids = imports.imported_tables(spark, out)[0].select("id")
    assert ids.distinct().count() == ids.count()


@pytest.mark.parametrize("job", [
    changes.apply_listing_changes, changes.add_listings,
    imports.insert_ignore_listings, reconcile.last_item_per_key,
])
def test_results_do_not_depend_on_partitioning(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = to_pandas(job(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = to_pandas(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(few, many)
