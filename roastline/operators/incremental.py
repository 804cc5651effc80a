"""Incremental load: append a new batch of sales rows to an existing model.

The batch is loaded by the same rules as a full load, and a built row is
appended only when no existing row has its primary key (NULL key parts
compare as values). Existing rows never change. Rows of the batch that share
a key with each other are all appended, for the audits to report. Appending
the same batch again adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.operators import load as L
from roastline.schema import PRIMARY_KEYS

APPENDED_TABLES = ["products", "references", "clients", "orders_anonym", "lines_anonym", "client_addresses",
                   "client_cards", "orders_clients", "client_lines"]


def batch_tables(catalogue: DataFrame, batch_trolley: DataFrame) -> dict[str, DataFrame]:
    """The batch's rows of every table a sales batch can add to (``batch_trolley`` is typed)."""
    sales = L.sales_lines(batch_trolley)
    return {
        "products": L.load_products(catalogue, batch_trolley),
        "references": L.load_references(catalogue, batch_trolley),
        "clients": L.load_clients(batch_trolley),
        "orders_anonym": L.load_orders_anonym(batch_trolley),
        "lines_anonym": L.lines_anonym(sales),
        "client_addresses": L.load_client_addresses(batch_trolley),
        "client_cards": L.load_client_cards(batch_trolley),
        "orders_clients": L.load_orders_clients(batch_trolley),
        "client_lines": L.client_lines(sales),
    }


def new_rows(existing: DataFrame, built: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``built`` whose key no ``existing`` row has (NULL-safe key comparison)."""
    taken = existing.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct().hint("merge")  # all keys of a table: too many to broadcast
    cond = reduce(lambda a, b: a & b, [built[k].eqNullSafe(taken[f"_k_{k}"]) for k in keys])
    return built.join(taken, cond, "left_anti")


def append_batch(model: dict[str, DataFrame], catalogue: DataFrame,
                 batch_trolley: DataFrame) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Return the appended model and, per table, the rows added."""
    built = batch_tables(catalogue, batch_trolley)
    added = {t: new_rows(model[t], built[t], PRIMARY_KEYS[t]) for t in APPENDED_TABLES}
    out = dict(model)
    out.pop("sales_lines", None)
    for t in APPENDED_TABLES:
        out[t] = model[t].unionByName(added[t])
    return out, added


def append_summary(before: dict[str, DataFrame], added: dict[str, DataFrame]) -> DataFrame:
    """Per appended table: rows added and rows after the append."""
    parts = []
    for t in APPENDED_TABLES:
        n_added = added[t].agg(F.count(F.lit(1)).alias("rows_added"))
        n_before = before[t].agg(F.count(F.lit(1)).alias("_before"))
        parts.append(n_added.select(F.lit(t).alias("table_name"), "rows_added").join(
            n_before.select(F.lit(t).alias("table_name"), "_before"), "table_name"))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", F.col("rows_added").cast("bigint"),
        (F.col("rows_added") + F.col("_before")).cast("bigint").alias("n_rows"))
