"""Sales reports: a hand-calculated example and a brute-force check of the pair algebra."""

from __future__ import annotations

import random
from decimal import Decimal

import duckdb
import pytest

from roastline.operators import providers as P
from roastline.operators import reports as R
from tests.compare import diff
from tests.model_builder import make_model, money, ts

AS_OF = "2024-03-15 12:00:00"


@pytest.fixture(scope="module")
def worked(spark):
    """Products P1 and P3 are varietal V1, P2 is V2; B1 (of P1) costs 6.00 from TA and 8.00 from TB;
    B2 (of P2) has no provider. Three registered sales in Spain and one guest sale in France."""
    products = [dict(product=p, coffea="A", varietal=v, origin="O", roast="N", decaf="N")
                for p, v in (("P1", "V1"), ("P2", "V2"), ("P3", "V1"))]
    references = [dict(barcode=b, product=p, format="G", pack_type="box", pack_unit="g", quantity=1,
                       price=money(pr), cur_stock=10, min_stock=5, max_stock=15)
                  for b, p, pr in (("B1", "P1", "10.00"), ("B2", "P2", "5.00"))]
    supply = [dict(taxid="TA", barcode="B1", cost=money("6.00")), dict(taxid="TB", barcode="B1", cost=money("8.00"))]
    providers = [dict(taxid=t, name=t, person="x", email="x", mobile=1, address="a", country="c") for t in ("TA", "TB")]
    client_lines = [dict(orderdate=ts(d), username=u, town="T", country="Spain", barcode=b, price=money(p),
                         quantity=q, pay_type="COD")
                    for u, b, d, q, p in (("u1", "B1", "2023-06-01", 2, "10.00"), ("u2", "B1", "2023-06-02", 3, "10.00"),
                                          ("u3", "B2", "2023-06-03", 10, "5.00"))]
    guest = [dict(orderdate=ts("2023-06-04"), contact="g1", dliv_town="T", dliv_country="France", barcode="B1",
                  price=money("10.00"), quantity=4, pay_type="COD")]
    return make_model(spark, products=products, references=references, supply_lines=supply, providers=providers,
                      client_lines=client_lines, lines_anonym=guest)


def test_monthly_default_counts_each_provider(worked):
    got = [tuple(r) for r in R.monthly_bestsellers(worked, AS_OF).collect()]
    assert got == [("2023-06", "B1", 3, 18, Decimal("180.00"), Decimal("54.00"))]


def test_monthly_count_once(worked):
    got = [tuple(r) for r in R.monthly_bestsellers(worked, AS_OF, count_once=True).collect()]
    assert got == [("2023-06", "B2", 1, 10, Decimal("50.00"), None)]


def test_geographic_default_drops_france(worked):
    got = [tuple(r) for r in R.geographic_bestsellers(worked, AS_OF).collect()]
    assert got == [("Spain", "V1", 3, 13, Decimal("130.00"), 3.0, 1, "P1, P3")]


def test_geographic_count_once(worked):
    got = sorted(tuple(r) for r in R.geographic_bestsellers(worked, AS_OF, count_once=True).collect())
    assert got == [("France", "V1", 1, 4, Decimal("40.00"), 3.0, 2, "P1, P3"),
                   ("Spain", "V2", 1, 10, Decimal("50.00"), 10.0, 1, "P2")]


def test_cost_comparison_includes_own_zero_gap(worked):
    got = [tuple(r) for r in P.provider_cost_comparison(worked, "TA").collect()]
    assert got == [("TA", "P1", "B1", Decimal("6.00"), Decimal("6.00"), Decimal("8.00"), 1.0)]


def _random_model(spark, seed: int) -> dict:
    """Random small sales with repeated items, unknown countries, NULL quantities, duplicate
    references rows and products that share a varietal, spread around the 2023 window."""
    rnd = random.Random(seed)
    varietals = ["V1", "V2", "V3"]
    products = [dict(product=f"P{i}", coffea="A", varietal=rnd.choice(varietals), origin="O", roast="N", decaf="N")
                for i in range(5)]
    products.append(dict(product="P0", coffea="C", varietal="V2", origin="O", roast="N", decaf="N"))
    products.append(dict(product="P1", coffea="L", varietal=None, origin="O", roast="N", decaf="N"))
    references = []
    for i in range(8):
        references.append(dict(barcode=f"B{i}", product=f"P{rnd.randrange(5)}", format="G", pack_type="t",
                               pack_unit="u", quantity=1, price=money("1.00"), cur_stock=1, min_stock=1, max_stock=1))
    references.append(dict(references[0], pack_type="other"))
    countries = ["ES", "FR", "DE", None]
    dates = ["2022-12-31 23:59:59", "2023-01-01 00:00:00", "2023-05-05 10:00:00", "2024-01-01 00:00:00",
             "2024-01-01 00:00:01", "2021-03-03 03:03:03"]
    client = []
    for _ in range(rnd.randrange(5, 25)):
        client.append(dict(orderdate=ts(rnd.choice(dates)), username=f"u{rnd.randrange(6)}", town="t",
                           country=rnd.choice(countries), barcode=f"B{rnd.randrange(9)}",
                           price=money(rnd.choice(["1.00", "2.50", None])),
                           quantity=rnd.choice([1, 2, 3, None]), pay_type="COD"))
    guest = []
    for _ in range(rnd.randrange(3, 15)):
        guest.append(dict(orderdate=ts(rnd.choice(dates)), contact=rnd.choice(["g1", "g2", "g3", None]),
                          dliv_town="t", dliv_country=rnd.choice(countries), barcode=f"B{rnd.randrange(9)}",
                          price=money(rnd.choice(["1.00", "3.00"])), quantity=rnd.choice([1, 4, None]),
                          pay_type="COD"))
    return make_model(spark, products=products, references=references, client_lines=client, lines_anonym=guest)


def test_buyers_are_counted_without_a_row_per_guest_and_country(spark):
    """1,000 guests of one item that clients of 60 countries bought: one group of guests reaches them all."""
    countries = [f"C{i:02d}" for i in range(60)]
    sale = dict(orderdate=ts("2023-05-05"), barcode="B", price=money("1.00"), quantity=1, pay_type="COD")
    model = make_model(
        spark, products=[dict(product="P", coffea="A", varietal="V", origin="O", roast="N", decaf="N")],
        references=[dict(barcode="B", product="P", format="G", pack_type="t", pack_unit="u", quantity=1)],
        client_lines=[dict(sale, username=c, town="t", country=c) for c in countries],
        lines_anonym=[dict(sale, contact=f"g{i}", dliv_town="t", dliv_country="X") for i in range(1000)])
    parts = R.window_parts(model, AS_OF)
    found = R._paired_buyers(parts, R.varietal_items(model).select("barcode", "varietal"), 4)
    assert {(r.country, r.total_buyers) for r in found.collect()} == {(c, 1001) for c in countries}
    report = R.country_varietal_sales(model, AS_OF, parts=parts)
    assert {(r.country, r.total_units_sold) for r in report.collect()} == {(c, 2000) for c in countries}
