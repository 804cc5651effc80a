"""Pseudonymous copies of the model, and forecasts of demand. All buyers are made up."""

from __future__ import annotations

import hashlib
import hmac
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roastline.operators.privacy import LEFT_OUT, keyed_digest, pseudonymous_lines, pseudonymous_model
from roastline.operators.sales import item_demand_forecast
from tests.model_builder import make_model, money, ts


def _shop(spark):
    sale = dict(orderdate=ts("2023-01-01"), barcode="B", price=money("1.00"), quantity=1, pay_type="COD")
    return make_model(
        spark, clients=[dict(username=u, name="N", email="n@example.com", mobile=1, user_passw="p") for u in ("ann", "Ann", "ann ")],
        client_cards=[dict(cardnum=Decimal(7), username="ann", card_holder="N")],
        client_lines=[dict(sale, username="ann", town="T", country="C", cardnum=Decimal(7))] * 2 + [dict(sale, username="Ann")],
        lines_anonym=[dict(sale, contact="ann", dliv_town="T", card_num=Decimal(7), card_holder="N"), dict(sale)])


def test_digest_is_the_standard_one(spark):
    for secret in ("short", "x" * 100):
        rows = spark.createDataFrame([("é",), ("",), (None,)], "v string").select("v", keyed_digest(F.col("v"), secret).alias("d"))
        assert all(r.d == (None if r.v is None else hmac.new(secret.encode(), r.v.encode(), hashlib.sha256).hexdigest()) for r in rows.collect())


def test_copy_joins_like_the_model_without_telling_buyers(spark):
    model = _shop(spark)
    copy, other = pseudonymous_model(model, "one"), pseudonymous_model(model, "two")
    assert copy["clients"].select("username").distinct().count() == 3
    assert not any(c in copy[t].columns for t, gone in LEFT_OUT.items() for c in gone)
    for left, right, on in (("client_lines", "clients", "username"), ("client_lines", "client_cards", "cardnum")):
        assert copy[left].join(copy[right], on).count() == model[left].join(model[right], on).count() > 0
    lines = pseudonymous_lines(copy).collect()
    assert len(lines) == 5 and len({r.card for r in lines if r.card}) == 1 and [r.buyer for r in lines].count(None) == 1
    assert not {r.buyer for r in lines if r.buyer} & {r.buyer for r in pseudonymous_lines(other).collect()}
    with pytest.raises(ValueError):
        pseudonymous_model(model, "")


def test_forecast_ignores_later_lines_and_lists_unsold_items(spark):
    item = dict(product="P", format="G", pack_type="t", pack_unit="u", quantity=1)
    sale = dict(username="u", barcode="A", price=money("1.00"), pay_type="COD")
    past = [dict(sale, orderdate=ts(d), quantity=q) for d, q in (("2023-05-01", 4), ("2024-03-31", 4), ("2024-01-05", None))]
    later = [dict(sale, orderdate=ts("2024-04-01"), quantity=50), dict(sale, orderdate=None, quantity=9)]
    found = [{r.barcode: r.units_forecast for r in item_demand_forecast(make_model(
        spark, references=[dict(item, barcode=b) for b in ("A", "A", "B")], client_lines=lines), ts("2024-04-01")).collect()}
        for lines in (past, past + later, [])]
    assert found[0] == found[1] == {"A": 4.0, "B": 0.0} and found[2] == {"A": 0.0, "B": 0.0}
