"""Only rows that keep every constraint are admitted; children of rejected rows go with them."""

from __future__ import annotations

from collections import Counter

import pytest

from roastline.operators import constraints as K
from roastline.operators import quality as Q
from roastline.plans.admission import SUMMARY_TABLE, publish_valid
from roastline.plans.publish import read_model, store
from roastline.schema import MODEL_SCHEMAS, MODEL_TABLES, PRIMARY_KEYS
from tests.model_builder import make_model, money, ts


def _counts(st, version):
    return {r.table_name: tuple(r)[1:] for r in st.read(version, SUMMARY_TABLE).collect()}


def test_rejected_parents_reject_their_children(spark):
    item = dict(format="G", pack_type="t", pack_unit="u", quantity=1, price=money("1.00"), cur_stock=1, min_stock=1, max_stock=1)
    product = dict(coffea="A", varietal="V1", origin="O1", roast="N", decaf="N")
    provider = dict(name="N", person="P", email="e", mobile=1, address="a", country="C")
    model = make_model(
        spark, varietals=[dict(name="V1")], origins=[dict(name="O1"), dict(name=None)],
        products=[dict(product="P1", **product), dict(product="P2", **product | {"coffea": "X"}), dict(product="P3", **product | {"varietal": "V9"}),
                  dict(product="P1", **product | {"roast": "H"})],
        references=[dict(barcode="B1", product="P1", **item), dict(barcode="B2", product="P2", **item),
                    dict(barcode="B3", product="P3", **item), dict(barcode="B1", product="P1", **item | {"cur_stock": 0})],
        providers=[dict(taxid="T1", **provider)],
        supply_lines=[dict(taxid="T1", barcode="B1", cost=money("1.00")), dict(taxid="T1", barcode="B2", cost=money("1.00"))],
        replacements=[dict(taxid="T1", barcode=b, orderdate=ts("2024-01-01"), status="D", units=1, payment=money("1.00")) for b in ("B1", "B2")])
    st = store(spark)
    publish_valid(st, "hand-made", model)
    found = _counts(st, "hand-made")
    assert found["origins"] == (1, 1, 0, 0)
    assert found["products"] == (1, 1, 1, 1)
    assert found["references"] == (1, 0, 2, 1)
    assert found["supply_lines"] == found["replacements"] == (1, 0, 1, 0)
    assert found["client_lines"] == (0, 0, 0, 0) and list(sorted(found)) == sorted(MODEL_TABLES)
    kept = read_model(st, "hand-made")
    assert [r.roast for r in kept["products"].collect()] == ["H"]  # the lower row of P1
    assert [r.cur_stock for r in kept["references"].collect()] == [0]
    reasons = {(r.product, r.reason) for r in st.read("hand-made", K.rejected_table("products")).collect()}
    assert reasons == {("P1", "pk"), ("P2", "domain:coffea"), ("P3", "fk:products.varietal")}


def test_parents_come_before_their_children():
    step = {t: i for i, tables in enumerate(K.parents_first()) for t in tables}
    assert set(step) == set(MODEL_TABLES)
    assert all(step[parent] < step[t] for t in MODEL_TABLES for _, parent, _ in K.foreign_keys(t))


def _admit_by_hand(model):
    """The same decisions, row by row over collected tables; rules of single rows come from the audits."""
    kept, reasons = {}, {}
    for table in [t for step in K.parents_first() for t in step]:
        names = MODEL_SCHEMAS[table].names
        flags = [broken.alias(f"_r{i}") for i, (_, broken) in enumerate(Q.row_rules(table))]
        lowest, count = {}, Counter()
        for r in model[table].select(*names, *flags).collect():
            row = r.asDict()
            orphan = any(all(row[c] is not None for c in columns)
                         and tuple(row[c] for c in columns) not in {tuple(p[c] for c in named) for p in kept[parent]}
                         for columns, parent, named in K.foreign_keys(table)) if not any(r[len(names):]) else False
            if any(r[len(names):]) or orphan:
                count["parent" if orphan else "row"] += 1
                continue
            key = tuple(row[c] for c in PRIMARY_KEYS[table])
            order = tuple((row[c] is not None, row[c].encode() if isinstance(row[c], str) else row[c] or 0) if row[c] is not None else (False,) for c in names)
            count["repeated"] += key in lowest
            lowest[key] = min(lowest.get(key, (order, row)), (order, row), key=lambda x: x[0])
        kept[table] = [row for _, row in lowest.values()]
        reasons[table] = (len(lowest), count["row"], count["parent"], count["repeated"])
    return kept, reasons
