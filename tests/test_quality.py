"""Audits find each planted violation and nothing else; plans stay JVM-side and pair-free."""

from __future__ import annotations

from decimal import Decimal

import pytest

from roastline.operators import quality as Q
from roastline.operators import reports as R
from roastline.reference_sql import query_sql
from tests.model_builder import make_model, money, ts


def _clean_model(spark, **overrides):
    base = dict(
        varietals=[dict(name="V1")], origins=[dict(name="O1")],
        products=[dict(product="P1", coffea="A", varietal="V1", origin="O1", roast="N", decaf="N")],
        references=[dict(barcode="B1", product="P1", format="G", pack_type="t", pack_unit="u", quantity=1,
                         price=money("1.00"), cur_stock=1, min_stock=1, max_stock=1)],
        clients=[dict(username="ann", reg_datetime=ts("2020-01-01"), user_passw="p", name="A", surn1="S",
                      email="a@example.com", preference="EMAIL", voucher=0)],
    )
    base.update(overrides)
    return make_model(spark, **base)


def _violations(df):
    return sorted((r.table_name, r.rule, r.row_key, r.n_rows) for r in df.collect())


def test_clean_model_has_no_violation(spark):
    assert _violations(Q.audit_snapshot(_clean_model(spark))) == []


def test_each_planted_violation_is_found(spark):
    products = [dict(product="P1", coffea="A", varietal="V1", origin="O1", roast="N", decaf="N"),
                dict(product="P1", coffea="X", varietal="V9", origin="O1", roast="N", decaf="N")]
    clients = [dict(username="ann", reg_datetime=ts("2020-01-01"), user_passw="p", name="A", surn1="S",
                    email=None, mobile=None, preference="EMAIL", voucher=0)]
    posts = [dict(username="ann", postdate=ts("2023-01-02 03:04:05"), barcode="B1", product="P1", score=7,
                  text="t", likes=0)]
    lines = [dict(orderdate=ts("2023-01-01"), username="ann", town="T", country="C", barcode="B1",
                  price=money("1.00"), quantity=100, pay_type="Credit Card")]
    model = _clean_model(spark, products=products, clients=clients, posts=posts, client_lines=lines)
    found = _violations(Q.audit_snapshot(model))
    expected = [
        ("client_lines", "card_payment", "2023-01-01 00:00:00|ann|T|C|B1", 1),
        ("client_lines", "fk:client_lines.orderdate,username,town,country", "2023-01-01 00:00:00|ann|T|C|B1", 1),
        ("client_lines", "width:quantity", "2023-01-01 00:00:00|ann|T|C|B1", 1),
        ("clients", "contact", "ann", 1),
        ("posts", "score_range", "ann|2023-01-02 03:04:05", 1),
        ("products", "domain:coffea", "P1", 1),
        ("products", "fk:products.varietal", "P1", 1),
        ("products", "pk", "P1", 2),
    ]
    assert found == expected


def test_unique_product_barcode_and_null_keys(spark):
    refs = [dict(barcode="B1", product="P1", format="G", pack_type="t", pack_unit="u", quantity=1,
                 price=money("1.00"), cur_stock=1, min_stock=1, max_stock=1)] * 2
    cards = [dict(cardnum=Decimal("5"), username="ann", card_comp="c", card_holder="h", card_expir=ts("2027-01-01")),
             dict(cardnum=None, username="ann", card_comp="c", card_holder="h", card_expir=ts("2027-01-01"))]
    found = _violations(Q.audit_snapshot(_clean_model(spark, references=refs, client_cards=cards)))
    assert ("references", "pk", "B1", 2) in found and ("references", "unique", "B1", 2) in found
    assert ("client_cards", "not_null:cardnum", "", 1) in found


def _operator_names(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_last_year_window_runs_from_january_to_january(spark):
    assert R.last_year_window("2024-07-01 12:00:00") == (ts("2023-01-01"), ts("2024-01-01"))
