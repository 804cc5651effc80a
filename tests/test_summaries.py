"""Summaries over a small made-up model, against figures worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roastline.operators import clients as C
from roastline.operators import providers as P
from roastline.operators import quality as Q
from roastline.operators import reports as R
from roastline.operators import sales as S
from tests.model_builder import make_model, money, ts

AS_OF = "2024-07-01 12:00:00"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def shop(spark):
    """Four items (two low on stock), two providers, three clients and a guest who is also client ann."""
    references = [dict(barcode=b, product=p, format="G", pack_type="t", pack_unit="u", quantity=1, price=money("5.00"),
                       cur_stock=cur, min_stock=5, max_stock=20)
                  for b, p, cur in (("B1", "P1", 1), ("B2", "P1", 9), ("B3", "P2", 0), ("B4", "P2", 2))]
    providers = [dict(taxid=t, name=f"N{t}", person="x", email="x", mobile=1, address="Street", country="ES") for t in ("T1", "T2")]
    supply = [dict(taxid=t, barcode=b, cost=money(c)) for t, b, c in (("T1", "B1", "3.00"), ("T2", "B1", "2.00"), ("T1", "B3", "4.00"))]
    replacements = [dict(taxid="T1", barcode=b, orderdate=ts(o), status=s, units=2, deldate=ts(d) if d else None, payment=money("1.00"))
                    for b, o, s, d in (("B1", "2024-05-01 00:00:00", "F", "2024-05-03 12:00:00"), ("B3", "2024-05-02 00:00:00", "P", None),
                                       ("B1", "2022-05-02 00:00:00", "F", "2022-05-03 00:00:00"))]
    clients = [dict(username=u, reg_datetime=ts("2020-01-01"), user_passw="p", name=u, surn1="S", email=e, mobile=m, preference="EMAIL",
                    voucher=0) for u, e, m in (("ann", "Ann@example.com", None), ("bob", None, 600000001), ("cat", None, 600000002))]
    orders = [dict(orderdate=ts(d), username=u, town="T", country="ES", bill_town="T", bill_country="ES", discount=0)
              for u, d in (("ann", "2024-01-31 23:00:00"), ("bob", "2024-01-02 00:00:00"), ("ann", "2024-03-01 00:00:00"),
                           ("ann", "2024-03-09 00:00:00"), ("cat", "2024-03-05 00:00:00"))]
    lines = [dict(orderdate=ts(d), username=u, town="T", country="ES", barcode=b, price=money("5.00"), quantity=q, pay_type="COD")
             for u, d, b, q in (("ann", "2024-01-31 23:00:00", "B1", 2), ("ann", "2024-01-31 23:00:00", "B2", 1),
                                ("ann", "2024-01-31 23:00:00", "B2", 7), ("bob", "2024-01-02 00:00:00", "B1", 1))]
    guest_orders = [dict(orderdate=ts("2024-02-01 00:00:00"), contact="ann@example.com", name="G", surn1="S", bill_town="T",
                         bill_country="FR", dliv_town="T", dliv_country="FR")]
    guest_lines = [dict(orderdate=ts("2024-02-01 00:00:00"), contact="ann@example.com", dliv_town="T", dliv_country="FR", barcode=b,
                        price=money("5.00"), quantity=1, pay_type="COD") for b in ("B2", "B1", "B3")]
    posts = [dict(username=u, postdate=ts(d), barcode="B1", product="P1", score=s, text="t", likes=n)
             for u, d, s, n in (("ann", "2024-02-01 00:00:00", 4, 2), ("bob", "2024-02-03 00:00:00", 1, None))]
    return make_model(spark, references=references, providers=providers, supply_lines=supply, replacements=replacements, clients=clients,
                      orders_clients=orders, client_lines=lines, orders_anonym=guest_orders, lines_anonym=guest_lines, posts=posts,
                      products=[dict(product=p, coffea="A", varietal="V", origin="O", roast="N", decaf="N") for p in ("P1", "P2")])


def test_stock_and_costs(shop):
    assert _rows(P.low_stock_items(shop)) == [("B1", 1, 5, 20), ("B3", 0, 5, 20), ("B4", 2, 5, 20)]
    assert _rows(P.unordered_low_stock(shop)) == [("B1", 1, 5, 20, 19, 2), ("B4", 2, 5, 20, 18, 0)]
    assert _rows(P.item_cost_range(shop)) == [("B1", Decimal("2.00"), Decimal("3.00"), 2), ("B3", Decimal("4.00"), Decimal("4.00"), 1)]
    assert _rows(P.item_providers(shop))[1] == ("B1", "T2", "NT2", "ES", Decimal("2.00"))


def test_deliveries_of_providers(shop):
    assert [(r.barcode, r.delivery_days) for r in P.replacement_delivery_days(shop).orderBy("orderdate").collect()] == [("B1", 1.0), ("B1", 2.5)]
    assert _rows(P.provider_monthly_delivery(shop)) == [("T1", "2022-05", 1, 1, 1.0), ("T1", "2024-05", 2, 1, 2.5)]
    assert _rows(P.provider_order_summary(shop, AS_OF)) == [("T1", "NT1", "Street", "ES", 2, 1, 2.5), ("T2", "NT2", "Street", "ES", 0, 0, None)]
    report = {r.line_no: r.line for r in P.provider_report_lines(shop, AS_OF, "T1").collect()}
    assert sorted(report) == list(range(1, 9))
    assert report[6] == "Average Delivery Period for Fulfilled Orders: 2.50 days"
    assert report[7] == "Product: P1, Barcode: B1, Current Cost: 3.00, Min Cost: 2.00, Max Cost: 3.00, Avg Cost Diff: 0.50"


def test_report_numbers_every_header_of_a_tax_id(shop):
    twice = shop["providers"].unionByName(shop["providers"].where("taxid = 'T1'").withColumn("address", F.lit("Avenue")))
    report = {r.line_no: r.line for r in P.provider_report_lines(dict(shop, providers=twice), AS_OF, "T1").collect()}
    assert sorted(report) == list(range(1, 15))
    assert (report[2], report[8]) == ("Address: Avenue", "Address: Street") and report[13].startswith("Product: P1, Barcode: B1")


def test_drafts_go_to_the_cheapest_provider_once(shop):
    drafts, left_out = P.draft_replacement_orders(shop, AS_OF)
    assert _rows(drafts) == [("T2", "B1", ts(AS_OF), "D", 19, None, Decimal("38.00"))]
    assert _rows(left_out) == [("B4", "no provider has a cost")]
    again, _ = P.draft_replacement_orders(dict(shop, replacements=shop["replacements"].unionByName(drafts)), AS_OF)
    assert again.isEmpty()


def test_sales_summaries(shop):
    assert _rows(S.country_monthly_sales(shop)) == [("ES", "2024-01", 4, 11, Decimal("55.00"), 2), ("FR", "2024-02", 3, 3, Decimal("15.00"), 1)]
    assert dict(_rows(S.catalogue_distinct_counts(shop))) == {"client_barcodes": 2, "guest_barcodes": 3, "client_countries": 1,
                                                               "guest_countries": 1, "varietals": 1, "origins": 1, "products": 2}
    margins = {r.barcode: (r.units, r.margin) for r in R.item_margins(shop, AS_OF).collect()}
    assert margins == {"B1": (4, Decimal("12.00")), "B2": (9, None), "B3": (1, Decimal("1.00"))}


def test_reviews_and_guests_of_clients(shop):
    assert _rows(C.product_review_summary(shop)) == [("P1", 2, 2.5, 2, ts("2024-02-03 00:00:00"))]
    day = ts("2024-02-01 00:00:00")
    assert _rows(C.guest_client_matches(shop)) == [("ann@example.com", "ann", 1, day, day)]


def test_cohorts_count_calendar_months(shop):
    assert _rows(S.client_cohorts(shop)) == [("2024-01", 0, 2, 2, 1.0), ("2024-01", 2, 2, 1, 0.5), ("2024-03", 0, 1, 1, 1.0)]


def test_pairs_count_orders_not_lines(shop):
    assert _rows(S.bought_together(shop)) == [("B1", "B2", 2, 3, 2, 1.0), ("B1", "B3", 1, 3, 1, 1.0), ("B2", "B3", 1, 2, 1, 1.5)]


def test_profile_counts_null_as_a_value(shop):
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in Q.profile_tables(shop).collect()}
    assert found["clients", "mobile"][1:] == (8, 3, 1, 3)
    assert found["anonyposts", "score"][2:] == (0, 0, 0)


def test_single_audits_are_parts_of_the_whole(shop):
    parts = [Q.audit_keys, Q.audit_not_null, Q.audit_foreign_keys, Q.audit_composite_keys, Q.audit_code_domains, Q.audit_score_range,
             Q.audit_client_contact, Q.audit_card_payments, Q.audit_widths]
    found = [_rows(audit(shop)) for audit in parts]
    assert sorted(sum(found, []), key=str) == _rows(Q.audit_snapshot(shop))
    assert found[0] == [("client_lines", "pk", "2024-01-31 23:00:00|ann|T|ES|B2", 2)]
    assert ("products", "fk:products.varietal", "P1", 1) in found[2]
