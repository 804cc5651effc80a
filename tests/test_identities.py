"""Persons behind buyers. All buyers, cards and contacts are made up for the test."""

from __future__ import annotations

import random
from decimal import Decimal

from roastline.operators.identities import buyer_identities
from tests.model_builder import make_model


def _found(model) -> dict:
    rows = buyer_identities(model).collect()
    out = {(r.channel, r.buyer): (r.person, r.n_buyers) for r in rows}
    assert len(out) == len(rows)
    return out


def test_identifiers_match_by_kind(spark):
    found = _found(make_model(
        spark,
        clients=[dict(username="a:x", email=" Ann@example.com"), dict(username="b", mobile=600), dict(username="c", mobile=7),
                 dict(username="d"), dict(username="d"), dict(username="D"), dict(email="ann@example.com")],
        client_cards=[dict(username="c", cardnum=Decimal(600)), dict(username="nobody", cardnum=Decimal(9)), dict(username="d", cardnum=Decimal(9))],
        orders_anonym=[dict(contact="ANN@EXAMPLE.COM"), dict(contact="0600"), dict(contact="x@example.com"), dict(contact2=7), dict(contact="x@example.com")],
        lines_anonym=[dict(contact="x@example.com", card_num=Decimal(600)), dict(card_num=Decimal(9))]))
    assert found == {
        ("client", "a:x"): ("client:a:x", 2), ("guest", "ANN@EXAMPLE.COM"): ("client:a:x", 2),
        ("client", "b"): ("client:b", 2), ("guest", "0600"): ("client:b", 2),
        ("client", "c"): ("client:c", 2), ("guest", "x@example.com"): ("client:c", 2),
        ("client", "d"): ("client:d", 1), ("client", "D"): ("client:D", 1)}


def test_chains_and_widely_shared_identifiers(spark):
    rng = random.Random(5)
    chain = list(range(60))
    rng.shuffle(chain)  # neighbours share a card
    names = [f"u{i:03}" for i in chain]
    cards = [dict(username=name, cardnum=Decimal(i + k)) for i, name in enumerate(names) for k in (1, 2)]
    crowd = [dict(username=f"v{i}", email="shop@example.com") for i in range(300)]
    some = [dict(username=f"w{i}", email=f"{rng.randrange(60)}@example.com", mobile=rng.randrange(60)) for i in range(50)]
    found = _found(make_model(spark, clients=[*(dict(username=n) for n in names), *crowd, *some], client_cards=cards))
    assert {found["client", n] for n in names} == {("client:u000", 60)}
    assert {found["client", r["username"]] for r in crowd} == {("client:v0", 300)}
    person = {r["username"]: r["username"] for r in some}
    for _ in some:
        for a in some:
            for b in some:
                if a["email"] == b["email"] or a["mobile"] == b["mobile"]:
                    person[a["username"]] = min(person[a["username"]], person[b["username"]])
    sizes = list(person.values())
    assert all(found["client", name] == (f"client:{low}", sizes.count(low)) for name, low in person.items())


def test_no_buyers(spark):
    assert _found(make_model(spark)) == {}
