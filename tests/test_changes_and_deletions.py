"""Cascading deletions and snapshot differences against row-by-row versions on random small models."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from roastline.operators.changes import snapshot_changes
from roastline.operators.deletions import cascade_delete, edges_from
from roastline.schema import MODEL_TABLES, PRIMARY_KEYS
from tests.model_builder import make_model, money, ts

DAYS = [None, *[ts(f"2021-01-0{i}") for i in range(1, 5)]]
ORDER = {"orders_anonym": ["orderdate", "contact", "dliv_town", "dliv_country"], "orders_clients": ["orderdate", "username", "town", "country"]}
LINES = {"orders_anonym": "lines_anonym", "orders_clients": "client_lines"}


def _random_model(rng):
    pick = lambda letter, n=6: rng.choice([None, *[f"{letter}{i}" for i in range(n)]])
    model = defaultdict(list)
    model["products"] = [dict(product=pick("P"), roast=rng.choice("NH")) for _ in range(9)]
    model["references"] = [dict(product=pick("P"), barcode=pick("B", 9)) for _ in range(12)]
    model["supply_lines"] = [dict(taxid=pick("T", 2), barcode=pick("B", 9), cost=money(f"{rng.randint(1, 3)}.00")) for _ in range(6)]
    model["replacements"] = [dict(taxid=pick("T", 2), barcode=pick("B", 9), orderdate=rng.choice(DAYS)) for _ in range(3)]
    model["posts"] = [dict(product=pick("P"), barcode=pick("B", 9), username="u", score=rng.randint(0, 2)) for _ in range(3)]
    for orders, key in ORDER.items():
        new = lambda: dict(zip(key, (rng.choice(DAYS), rng.choice("ab"), "T", rng.choice(["C", None]))))
        model[orders] = [new() | {"dliv_datetime": rng.choice(DAYS)} for _ in range(8)]
        model[LINES[orders]] = [new() | {"barcode": pick("B", 40), "quantity": rng.randint(1, 2)} for _ in range(10)]
    return {t: list({str(r): r for r in rows}.values()) for t, rows in model.items()}


def _delete_by_hand(model, table, key):
    """The rows that go with one request, and those that would lose what they name."""
    has = lambda row, names, values: tuple(row.get(n) for n in names) == values
    rest = {t: list(rows) for t, rows in model.items()}
    rest[table] = [r for r in model[table] if not has(r, PRIMARY_KEYS[table], key)]
    lost = []

    def orphans(child, columns, parent, named):
        values = lambda rows, names: {tuple(r.get(n) for n in names) for r in rows}
        gone = values(model[parent], named) - values(rest[parent], named)
        return [r for r in rest[child] if None not in (v := tuple(r.get(c) for c in columns)) and v in gone]

    cascades = [("references", ["product"], "products", ["product"]), ("supply_lines", ["barcode"], "references", ["barcode"]),
                *[(LINES[o], k, o, k) for o, k in ORDER.items()]]
    for fk in cascades:
        going = orphans(*fk)
        rest[fk[0]] = [r for r in rest[fk[0]] if r not in going]
    for fk in [("client_lines", ["barcode"], "references", ["barcode"]), ("lines_anonym", ["barcode"], "references", ["barcode"]),
               ("posts", ["product", "barcode"], "references", ["product", "barcode"]),
               ("replacements", ["taxid", "barcode"], "supply_lines", ["taxid", "barcode"])]:
        lost += orphans(*fk)
    return rest, sum(len(model[t]) - len(rest[t]) for t in model), len(lost)


def test_deletions_equal_one_request_after_the_other(spark):
    rows = _random_model(random.Random(40))
    model = make_model(spark, **rows)
    tables = ["products", *ORDER]
    expected, going = {}, []
    for t in tables:
        for key in {tuple(r.get(c) for c in PRIMARY_KEYS[t]) for r in rows[t]}:
            if None not in key:
                rest, taken, blocking = _delete_by_hand(rows, t, key)
                expected[t, "|".join(map(str, key))] = (not blocking, 0 if blocking else taken, blocking)
                going += [] if blocking else [rest]
    assert {(t, deleted) for (t, _), (deleted, _, _) in expected.items()} == {("products", False), *[(t, True) for t in tables]}
    found, changed = cascade_delete(model, {t: model[t] for t in tables})
    result = {(r.table_name, r.row_key): (r.deleted, r.rows_removed, r.blocking_rows) for r in found.collect()}
    assert result == expected and found.count() == len(expected)
    for t in changed:
        assert changed[t].count() == sum(all(r in rest[t] for rest in going) for r in rows[t]), t


def test_deleted_keys_reach_only_what_depends_on_them():
    assert {e.child for e in edges_from("orders_clients")} == {"client_lines"}
    assert {e.child for e in edges_from("products") if e.cascades} == {"references", "supply_lines"}


@pytest.fixture(scope="module")
def two_models(spark):
    rng = random.Random(2)
    old, new = _random_model(rng), _random_model(rng)
    new = {t: [r for r in rows if rng.random() < 0.8] + new[t][:3] for t, rows in old.items()}
    new["products"] += new["products"][:2]  # exact repeats
    return old, new


def _changes_by_hand(old, new):
    out = {}
    for t in old:
        sides = []
        for rows in (old[t], new[t]):
            keyed = defaultdict(list)
            for r in rows:
                keyed[tuple(r.get(c) for c in PRIMARY_KEYS[t])].append(str(sorted((k, str(v)) for k, v in r.items() if v is not None)))
            sides.append(keyed)
        for key in sides[0].keys() | sides[1].keys():
            a, b = sides[0].get(key, []), sides[1].get(key, [])
            if set(a) != set(b):
                out[t, "|".join("" if v is None else str(v) for v in key)] = ("added" if not a else "removed" if not b else "changed", len(a), len(b))
    return out


def test_changes_equal_a_comparison_of_all_rows(spark, two_models):
    old, new = two_models
    first, second = make_model(spark, **old), make_model(spark, **new)
    there = {(r.table_name, r.row_key): (r.change, r.n_old, r.n_new) for r in snapshot_changes(first, second).collect()}
    assert there == _changes_by_hand(old, new) and {v[0] for v in there.values()} == {"added", "removed", "changed"}
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    back = {(r.table_name, r.row_key): (swapped[r.change], r.n_new, r.n_old) for r in snapshot_changes(second, first).collect()}
    assert back == there
    assert snapshot_changes(first, {t: first[t].repartition(3) for t in MODEL_TABLES}).isEmpty()
