"""Streaming loads equal the batch loads when the feed arrives in several files, repeated or late."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from roastline.functions.parse import month_label
from roastline.operators import load as L
from roastline.operators.sales import UNIFIED_COLUMNS, sales_lines_unified
from roastline.sources.staging import read_staging
from roastline.sources.store import SnapshotStore
from roastline.streaming.feeds import latest, start_monthly_item_units, start_sales_ingest, stored_rows
from tests.compare import normalise

def _first_part(source_dir: str) -> str:
    """A feed folder with the later two thirds of the sales rows."""
    table = pq.ParquetFile(os.path.join(source_dir, "trolley.parquet")).read()
    folder = tempfile.mkdtemp(prefix="roastline-feed-")
    pq.write_table(table.slice(table.num_rows // 3), os.path.join(folder, "trolley.parquet"))
    return folder


def _add_late_part(source_dir: str, folder: str) -> None:
    """A second file: the oldest rows, and some that the first file has too."""
    table = pq.ParquetFile(os.path.join(source_dir, "trolley.parquet")).read()
    pq.write_table(table.slice(0, table.num_rows // 3 + 50), os.path.join(folder, "trolley.parquet-late"))


def _whole(spark, folder: str):
    raw = read_staging(spark, folder, "trolley")
    return L.sales_lines(L.typed_trolley(raw.unionByName(spark.read.schema(raw.schema).parquet(f"{folder}/trolley.parquet-late"))))


def _rows(df):
    return normalise(tuple(r) for r in df.select(*UNIFIED_COLUMNS).collect())


def test_sales_stream_goes_on_with_new_files_and_equals_batch_load(spark, odd_dir):
    folder = _first_part(odd_dir)
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="roastline-stream-out-"))
    start_sales_ingest(spark, folder, store, "sales").awaitTermination()
    _add_late_part(odd_dir, folder)
    other = spark.newSession()
    for _ in range(2):  # the second start finds nothing new
        start_sales_ingest(other, folder, SnapshotStore(other, store.root), "sales").awaitTermination()
    tables = {t: stored_rows(store, "sales", t) for t in ("client_lines", "lines_anonym")}
    assert {r.batch for r in tables["client_lines"].select("batch").distinct().collect()} == {0, 1}
    assert _rows(sales_lines_unified(tables)) == _rows(_whole(spark, folder))


def test_running_item_units_equal_batch_totals(spark, odd_dir):
    """Late and repeated lines in a second file, then a third file with nothing new."""
    folder = _first_part(odd_dir)
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="roastline-stream-store-"))
    checkpoint = f"{store.root}/ck"
    start_monthly_item_units(spark, folder, store, "units", checkpoint).awaitTermination()
    _add_late_part(odd_dir, folder)
    start_monthly_item_units(spark, folder, store, "units", checkpoint).awaitTermination()
    pq.write_table(pq.ParquetFile(os.path.join(odd_dir, "trolley.parquet")).read().slice(0, 20), os.path.join(folder, "trolley.parquet-repeats"))
    query = start_monthly_item_units(spark, folder, store, "units", checkpoint)
    query.awaitTermination()
    final = store.read(latest(store, "units"), "item_month_units")
    expected = _whole(spark, folder).groupBy(month_label("orderdate").alias("month"), "barcode").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("u"))
    got = {(r.month, r.barcode): (r.n_lines, r.units) for r in final.collect()}
    want = {(r.month, r.barcode): (r.n, r.u) for r in expected.collect()}
    assert got == want
    assert all(state.numRowsTotal <= len(want) for p in query.recentProgress for state in p.stateOperators)
