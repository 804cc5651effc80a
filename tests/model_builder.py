"""Build small typed model tables by hand for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from roastline.schema import MODEL_SCHEMAS, MODEL_TABLES


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def rows_for(table: str, records: list[dict]) -> list[tuple]:
    names = [f.name for f in MODEL_SCHEMAS[table].fields]
    return [tuple(r.get(n) for n in names) for r in records]


def make_model(spark, **tables: list[dict]) -> dict:
    """A model whose tables hold the given records; unnamed tables are empty."""
    return {t: spark.createDataFrame(rows_for(t, tables.get(t, [])), MODEL_SCHEMAS[t]) for t in MODEL_TABLES}


def to_duckdb(con, model: dict) -> None:
    """Register model tables in DuckDB under the names the statements use."""
    aliases = {"references": "refs", "posts": "posts_m", "replacements": "repl"}
    for table in MODEL_TABLES:
        pdf = model[table].toPandas()
        con.register(aliases.get(table, table), pdf)
