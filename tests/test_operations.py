"""Restocking, provider deletion, client deletion laws, endorsement and snapshot publishing."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roastline.operators import clients as C
from roastline.operators import providers as P
from roastline.sources.store import SnapshotStore
from tests.model_builder import make_model, money, ts

AS_OF = "2024-07-01 12:00:00"


def _ref(barcode, cur, mn, mx):
    return dict(barcode=barcode, product="P1", format="G", pack_type="t", pack_unit="u", quantity=1,
                price=money("1.00"), cur_stock=cur, min_stock=mn, max_stock=mx)


def _repl(taxid, barcode, when, status, units=3):
    return dict(taxid=taxid, barcode=barcode, orderdate=ts(when), status=status, units=units, deldate=None,
                payment=money("9.99"))


def test_restocking_places_drafts_and_is_idempotent(spark):
    model = make_model(
        spark,
        references=[_ref("LOW", 1, 5, 20), _ref("EQUAL", 5, 5, 20), _ref("NULLSTOCK", None, 5, 20),
                    _ref("TWICE", 0, 5, 10)],
        replacements=[_repl("T1", "LOW", "2024-01-01 00:00:00", "D"), _repl("T2", "LOW", "2024-02-01 00:00:00", "D"),
                      _repl("T1", "EQUAL", "2024-01-01 00:00:00", "D"),
                      _repl("T1", "NULLSTOCK", "2024-01-01 00:00:00", "D"),
                      _repl("T1", "TWICE", "2024-01-01 00:00:00", "D"), _repl("T1", "TWICE", "2024-03-01 00:00:00", "D"),
                      _repl("T3", "LOW", "2024-01-05 00:00:00", "d")])
    after, collisions = P.place_replacement_orders(model, AS_OF)
    placed = {(r.taxid, r.barcode): r for r in after.where(F.col("status") == "P").collect()}
    assert set(placed) == {("T1", "LOW"), ("T2", "LOW")}
    assert placed[("T1", "LOW")].units == 19 and placed[("T1", "LOW")].orderdate == ts("2024-07-01 12:00:00")
    assert placed[("T1", "LOW")].payment == Decimal("9.99")
    assert sorted(r.barcode for r in collisions.collect()) == ["TWICE", "TWICE"]
    assert after.count() == 7
    again, _ = P.place_replacement_orders(dict(model, replacements=after), AS_OF)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, after.collect()))


def test_provider_cascade_refuses_referenced_providers(spark):
    providers = [dict(taxid=t, name=t, person="p", email="e", mobile=1, address="a", country="c")
                 for t in ("TA", "TB", "TC")]
    supply = [dict(taxid="TA", barcode="B1", cost=money("1.00")), dict(taxid="TA", barcode="B2", cost=money("1.00")),
              dict(taxid="TB", barcode="B1", cost=money("2.00"))]
    repl = [_repl("TB", "B1", "2024-01-01 00:00:00", "F"), _repl("TA", "B9", "2024-01-01 00:00:00", "F")]
    model = make_model(spark, providers=providers, supply_lines=supply, replacements=repl)
    asked = spark.createDataFrame([("TA",), ("TB",), ("TZ",), ("TA",)], "taxid string")
    out = P.cascade_delete_providers(model, asked)
    got = {r.taxid: tuple(r)[1:] for r in out["result"].collect()}
    assert got == {"TA": (True, 2, 0), "TB": (False, 0, 1), "TZ": (False, 0, 0)}
    assert sorted(r.taxid for r in out["providers"].collect()) == ["TB", "TC"]
    assert [r.taxid for r in out["supply_lines"].collect()] == ["TB"]


def _client_model(spark):
    clients = [dict(username=u, reg_datetime=ts("2020-01-01"), user_passw="pw", name=u.upper(), surn1="S",
                    email=e, mobile=m, preference="EMAIL", voucher=0)
               for u, e, m in (("ann", "ann@example.com", 600000001), ("bob", None, 600000002),
                               ("cat", "cat@example.com", None))]
    addresses = [dict(username=u, waytype="Road", wayname="Main", zip="00001", town=t, country="ES")
                 for u, t in (("ann", "Bill"), ("ann", "Home"), ("bob", "Bill"), ("cat", "Bill"))]
    orders = [dict(orderdate=ts(d), username=u, town=t, country="ES", bill_town="Bill", bill_country="ES", discount=0)
              for u, d, t in (("ann", "2023-01-01 10:00:00", "Home"), ("bob", "2023-01-02 10:00:00", "Bill"),
                              ("cat", "2023-01-03 10:00:00", "Bill"))]
    lines = [dict(orderdate=ts(d), username=u, town=t, country="ES", barcode=b, price=money("2.00"), quantity=q,
                  pay_type="credit card", cardnum=Decimal(c) if c else None)
             for u, d, t, b, q, c in (("ann", "2023-01-01 10:00:00", "Home", "B1", 2, "4000"),
                                      ("ann", "2023-01-01 10:00:00", "Home", "B2", 1, None),
                                      ("bob", "2023-01-02 10:00:00", "Bill", "B1", 5, None),
                                      ("cat", "2023-01-03 10:00:00", "Bill", "B1", 7, None))]
    cards = [dict(cardnum=Decimal("4000"), username="ann", card_comp="Orbis", card_holder="ANN",
                  card_expir=ts("2027-07-01"))]
    # the existing guest order below takes cat's guest key, so cat's order must be quarantined
    guest_orders = [dict(orderdate=ts("2023-01-03 10:00:00"), contact="cat@example.com", name="G", surn1="S",
                         bill_waytype="w", bill_wayname="w", bill_zip="1", bill_town="Bill", bill_country="ES",
                         dliv_waytype="w", dliv_wayname="w", dliv_zip="1", dliv_town="Bill", dliv_country="ES")]
    posts = [dict(username=u, postdate=ts(d), barcode="B1", product="P1", score=4, text=f"review by {u}", likes=0)
             for u, d in (("ann", "2023-02-01 00:00:00"), ("bob", "2023-02-01 00:00:00"), ("cat", "2023-03-01 00:00:00"))]
    return make_model(spark, clients=clients, client_addresses=addresses, orders_clients=orders,
                      client_lines=lines, client_cards=cards, orders_anonym=guest_orders, posts=posts)


def _totals(model, extra):
    def units(df):
        return df.agg(F.sum("quantity"), F.sum(F.col("price") * F.col("quantity"))).first()
    parts = [units(model["client_lines"]), units(model["lines_anonym"]), units(extra)]
    return (sum(p[0] or 0 for p in parts), sum(p[1] or 0 for p in parts))


def test_delete_clients_conserves_sales_and_posts_and_is_idempotent(spark):
    model = _client_model(spark)
    requests = spark.createDataFrame([("ann  ",), ("bob",), ("bob",), ("nobody",), ("cat",)], "username string")
    out = C.delete_clients(model, requests)
    empty_lines = out["quarantined_lines"].limit(0)
    assert _totals(model, empty_lines) == _totals(out, out["quarantined_lines"])
    n_posts = model["posts"].count() + model["anonyposts"].count()
    assert out["posts"].count() + out["anonyposts"].count() + out["quarantined_posts"].count() == n_posts
    for table in C.CLIENT_TABLES:
        assert out[table].where(F.col("username").isin("ann", "bob", "cat")).count() == 0
    assert [r.username for r in out["quarantined_orders"].collect()] == ["cat"]
    assert [r.username for r in out["quarantined_lines"].collect()] == ["cat"]
    assert [r.username for r in out["quarantined_posts"].collect()] == ["bob"]
    ann_line = out["lines_anonym"].where(F.col("barcode") == "B1").where(F.col("contact") == "ann@example.com").first()
    assert ann_line.card_comp == "Orbis" and ann_line.card_num == Decimal("4000")
    bob_order = out["orders_anonym"].where(F.col("contact") == "600000002").first()
    assert bob_order.name == "BOB" and bob_order.contact2 is None and bob_order.bill_wayname == "Main"
    again = C.delete_clients({k: v for k, v in out.items() if not k.startswith("quarantined_")}, requests)
    for table in ("orders_anonym", "lines_anonym", "anonyposts", "posts", "clients"):
        assert again[table].count() == out[table].count()


def test_endorsement_takes_last_purchase_at_or_before_review(spark):
    lines = [dict(orderdate=ts(d), username="ann", town="t", country="c", barcode="B1", price=money("1.00"),
                  quantity=1, pay_type="COD") for d in ("2023-01-01 00:00:00", "2023-02-01 00:00:00", "2023-03-01 00:00:00")]
    posts = [dict(username="ann", postdate=ts(d), barcode=b, product="P", score=3, text="t", likes=0)
             for d, b in (("2023-02-01 00:00:00", "B1"), ("2022-12-01 00:00:00", "B1"), ("2023-06-01 00:00:00", None))]
    model = make_model(spark, client_lines=lines, posts=posts)
    got = {(r.postdate, r.barcode): r.endorsed for r in C.endorse_posts(model).collect()}
    assert got == {(ts("2023-02-01 00:00:00"), "B1"): ts("2023-02-01 00:00:00"),
                   (ts("2022-12-01 00:00:00"), "B1"): None, (ts("2023-06-01 00:00:00"), None): None}


def test_snapshot_publish_is_atomic_and_resumable(spark):
    root = tempfile.mkdtemp(prefix="roastline-store-test-")
    store = SnapshotStore(spark, root)
    df = spark.createDataFrame([(1,), (2,)], "x int")
    store.write_table("v1", "a", df)
    assert not store.is_published("v1") and store.list_versions() == []
    store.publish("v1", {"a": df, "b": df})
    assert store.is_published("v1") and store.list_versions() == ["v1"]
    assert sorted(map(tuple, store.counts("v1").collect())) == [("a", 2), ("b", 2)]
    store.publish("v1", {"a": df.limit(0), "b": df.limit(0)})
    assert sorted(map(tuple, store.counts("v1").collect())) == [("a", 2), ("b", 2)]


def test_snapshot_links_unchanged_tables_instead_of_copying(spark):
    root = tempfile.mkdtemp(prefix="roastline-store-links-")
    store = SnapshotStore(spark, root)
    one = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    store.publish("v1", {"kept": one, "changed": one})
    store.publish("v2", {"changed": one.where("x > 1")}, linked={"kept": "v1"})
    store.publish("v3", {"changed": one.where("x > 2")}, linked={"kept": "v2"})
    assert sorted(map(tuple, store.counts("v3").collect())) == [("changed", 1), ("kept", 3)]
    assert sorted(r.x for r in store.read("v3", "kept").collect()) == [1, 2, 3]
    assert not store.exists(f"{root}/v3/kept") and not store.exists(f"{root}/v2/kept")
