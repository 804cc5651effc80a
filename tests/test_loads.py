"""Loaders and the staging format check on a few hand-made odd feed rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from roastline.operators import load as L
from roastline.operators import quality as Q
from roastline.schema import STAGING_SCHEMAS, TROLLEY_COLUMNS


def _trolley(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(c) for c in TROLLEY_COLUMNS) for r in rows], STAGING_SCHEMAS["trolley"])


# Invented sales rows: one registered client, one guest with only a mobile, and an
# exact repeat of the client row; values are padded and partly malformed on purpose.
BASE = dict(product="Teli Gold ", coffea="Arabica", varietal="Orco  ", origin="Cosol", roasting="natural",
            dcafprocess="-", barcode="EW 0000000208GD", prodtype="raw bean   ", packaging="box 25 fl oz",
            base_price="32.36 EUR", orderdate="2023 / 06 / 01", ordertime="8:05:00 pm", quantity="1.5",
            payment_type="credit card", card_number="4000000000000178", card_company="Orbis",
            card_holder="Ann Example", card_expiratn="13/27", client_name="Ann", client_surn1="Example",
            bill_waytype="Way", bill_wayname="Main", bill_zip="00001", bill_town="Town", bill_country="Land",
            dliv_waytype="Way", dliv_wayname="Main", dliv_zip="00001", dliv_town="Town", dliv_country="Land")
CLIENT = dict(BASE, username="ann_1 ", reg_date="2020/01/02", reg_time="09:00:00 AM", user_passw="pw",
              client_email="ann@example.com  ", client_mobile="600000001   ")
GUEST = dict(BASE, username="    ", client_email=None, client_mobile="600000002", base_price="n/a",
             quantity="abc", card_expiratn="07/27", dliv_time=None, dliv_date="2023/06/03")


def test_loaders_clean_parse_and_collapse_repeats(spark):
    typed = L.typed_trolley(_trolley(spark, [CLIENT, GUEST, CLIENT]))
    client_lines = L.client_lines(L.sales_lines(typed)).collect()
    assert len(client_lines) == 1
    line = client_lines[0]
    assert (line.username, line.quantity, line.price) == ("ann_1", 2, Decimal("32.36"))
    assert line.orderdate == dt.datetime(2023, 6, 1, 20, 5)
    guest = L.lines_anonym(L.sales_lines(typed)).collect()
    assert len(guest) == 1 and guest[0].contact == "600000002" and guest[0].price is None
    assert guest[0].quantity is None and guest[0].card_expir == dt.datetime(2027, 7, 1)
    header = L.load_orders_anonym(typed).collect()[0]
    assert header.contact2 is None and header.dliv_datetime == dt.datetime(2023, 6, 3)
    client = L.load_clients(typed).collect()[0]
    assert (client.email, client.mobile, client.preference) == ("ann@example.com", 600000001, "EMAIL")
    cards = L.load_client_cards(typed).collect()
    assert len(cards) == 1 and cards[0].card_expir is None


def test_staging_format_check_counts_present_but_malformed_values(spark):
    feeds = {
        "trolley": _trolley(spark, [CLIENT, GUEST, CLIENT]),
        "catalogue": spark.createDataFrame([], STAGING_SCHEMAS["catalogue"]),
        "posts": spark.createDataFrame([], STAGING_SCHEMAS["posts"]),
    }
    got = {(r.table_name, r.column_name): (r.n_failed, r.example)
           for r in Q.staging_parse_failures(feeds).collect()}
    assert got == {
        ("trolley", "base_price"): (1, "n/a"),
        ("trolley", "quantity"): (1, "abc"),
        ("trolley", "card_expiratn"): (2, "13/27"),
    }
