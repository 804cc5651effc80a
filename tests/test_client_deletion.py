"""Deleting clients whose stored details vary, in one go and as a stream in parts. All data are made up."""

from __future__ import annotations

import shutil
import tempfile
from decimal import Decimal
from itertools import count
from pathlib import Path

from pyspark.sql import functions as F

from roastline.functions.parse import rounded_int
from roastline.operators import clients as C
from roastline.operators import providers as P
from roastline.plans.publish import DELETION_FEEDS, input_version, stream_name
from roastline.schema import CLIENT_DELETIONS_SCHEMA, MODEL_TABLES
from roastline.sources.store import SnapshotStore
from roastline.streaming.deletions import start_client_deletions
from roastline.streaming.feeds import latest
from tests.model_builder import make_model, money, ts


def _variants(spark):
    """Two clients with two e-mails, two addresses in one town and a shared card; both use one guest key."""
    clients = [dict(username=u, name=u, surn1="S", email=e, preference="EMAIL", voucher=0)
               for u, e in (("ann", "b@example.com"), ("ann", "a@example.com"), ("bob", "a@example.com"))]
    addresses = [dict(username=u, waytype="Road", wayname=w, zip="1", town="T", country="ES")
                 for u, w in (("ann", "First"), ("ann", "Second"), ("bob", "Third"))]
    orders = [dict(orderdate=ts(d), username=u, town="T", country="ES", bill_town="T", bill_country="ES", discount=0)
              for u, d in (("ann", "2023-01-01"), ("ann", "2023-01-02"), ("bob", "2023-01-01"))]
    lines = [dict(orderdate=ts(d), username=u, town="T", country="ES", barcode="B", price=money("2.00"), quantity=q,
                  pay_type="credit card", cardnum=Decimal("4000"))
             for u, d, q in (("ann", "2023-01-01", 2), ("ann", "2023-01-02", 3), ("bob", "2023-01-01", 4))]
    cards = [dict(cardnum=Decimal("4000"), username=u, card_comp=c, card_holder=u) for u, c in (("ann", "X"), ("ann", "W"), ("bob", "Y"))]
    return make_model(spark, clients=clients, client_addresses=addresses, orders_clients=orders, client_lines=lines, client_cards=cards)


def _units(*tables):
    return sum(t.agg(F.coalesce(F.sum("quantity"), F.lit(0))).first()[0] for t in tables)


def test_each_order_and_line_moves_once_despite_variants(spark):
    out = C.delete_clients(_variants(spark), spark.createDataFrame([("ann",), ("bob",)], "username string"))
    assert out["orders_anonym"].count() == 2 and [r.username for r in out["quarantined_orders"].collect()] == ["bob"]
    kept = out["lines_anonym"].orderBy("orderdate").collect()
    assert [(r.quantity, r.contact, r.card_comp) for r in kept] == [(2, "a@example.com", "W"), (3, "a@example.com", "W")]
    assert [r.quantity for r in out["quarantined_lines"].collect()] == [4]


def test_streamed_deletions_do_not_depend_on_batches(spark):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="roastline-deletions-"))
    store.publish("base", _variants(spark))
    results = []
    for number, parts in enumerate(([["ann", "bob"]], [["ann"], ["bob"]], [["bob"], ["ann"]])):
        ids = count()
        folder, checkpoint = (tempfile.mkdtemp(prefix="roastline-feed-") for _ in range(2))
        for names in parts:
            rows = [(next(ids), name, ts("2024-01-01")) for name in names]
            spark.createDataFrame(rows, CLIENT_DELETIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/client_deletions.parquet")
            start_client_deletions(spark, folder, store, "base", f"run{number}", checkpoint).awaitTermination()
        model = store.read_all(latest(store, f"run{number}"), MODEL_TABLES)
        results.append({t: sorted(map(str, df.collect())) for t, df in model.items()})
    assert results[0] == results[1] == results[2]
    assert len(results[0]["lines_anonym"]) == 2


def test_new_requests_do_not_reload_the_model_but_new_sales_do(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="roastline-feeds-")
    for name in ("catalogue", "trolley", "posts", "replacements", "client_deletions"):
        Path(folder, f"{name}.parquet").mkdir()
        shutil.copyfile(f"{small_dir}/{name}.parquet", f"{folder}/{name}.parquet/first.parquet")
    versions = [(input_version(spark, folder, "load"), input_version(spark, folder, "delete", feeds=DELETION_FEEDS))]
    for changed in ("client_deletions", "trolley"):
        spark.read.parquet(f"{small_dir}/{changed}.parquet").limit(5).toPandas().to_parquet(f"{folder}/{changed}.parquet/second.parquet")
        versions.append((input_version(spark, folder, "load"), input_version(spark, folder, "delete", feeds=DELETION_FEEDS)))
    (load, delete), (load_after, delete_after), (reload, _) = versions
    assert load == load_after != reload and delete != delete_after
    assert stream_name(spark, folder, "deletions", load) != stream_name(spark, folder, "deletions", reload)


def test_draft_dated_at_the_placing_instant_is_placed(spark):
    item = dict(barcode="LOW", product="P", format="G", cur_stock=1, min_stock=5, max_stock=20)
    draft = dict(taxid="T", barcode="LOW", orderdate=ts("2024-07-01 12:00:00"), status="D", units=3, payment=money("1.00"))
    after, unchanged = P.place_replacement_orders(make_model(spark, references=[item], replacements=[draft]), "2024-07-01 12:00:00")
    assert [(r.status, r.units) for r in after.collect()] == [("P", 19)] and unchanged.count() == 0


def test_numbers_are_rounded_once(spark):
    rows = spark.createDataFrame([("1.4999999",), ("1.5",), ("-0.5",), ("x",)], "n string")
    assert [r[0] for r in rows.select(rounded_int("n")).collect()] == [1, 2, -1, None]
