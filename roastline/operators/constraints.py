"""Admission of rows to the model: only rows that keep every declared constraint.

A row is rejected for the first of these that applies: it breaks a rule of its
own table (a missing value, an unknown code, a width), a foreign key of it
names no admitted row, or a lower row has the same primary key. Tables are
judged parents first, so a rejected row takes its children with it.

Violations are few next to rows. So missing parents and repeated keys are
found among distinct keys, kept as small tables, and only these are joined to
the rows: a table of sales lines is not shuffled by an item that a tenth of
them name.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastline.operators.common import staged
from roastline.operators.quality import row_rules
from roastline.schema import COMPOSITE_KEYS, FOREIGN_KEYS, MODEL_SCHEMAS, MODEL_TABLES, PRIMARY_KEYS

REASON = "reason"
REPEATED_KEY = "pk"


def foreign_keys(table: str) -> list[tuple[list[str], str, list[str]]]:
    """The foreign keys of a table: its columns, the parent table and the parent's columns."""
    single = [([column], parent, [named]) for child, column, parent, named in FOREIGN_KEYS if child == table]
    return single + [(columns, parent, named) for child, columns, parent, named in COMPOSITE_KEYS if child == table]


def parents_first() -> list[list[str]]:
    """The model's tables in steps; all parents of a table are in earlier steps."""
    steps: list[list[str]] = []
    done: set[str] = set()
    while len(done) < len(MODEL_TABLES):
        ready = [t for t in MODEL_TABLES if t not in done and all(p in done for _, p, _ in foreign_keys(t))]
        steps.append(ready)
        done.update(ready)
    return steps


def _missing(rows: DataFrame, columns: list[str], parent: DataFrame, named: list[str], is_batch: bool, stages: ExitStack) -> DataFrame:
    """Complete keys of ``rows`` that no ``parent`` row has."""
    keys = rows.select(*columns).dropna().distinct()
    held = parent.select(*[F.col(p).alias(c) for p, c in zip(named, columns)])
    if is_batch:  # its few keys are sent to the parents, which then aren't shuffled
        keys = stages.enter_context(staged(keys))
        held = held.join(keys, columns, "left_semi")
    return stages.enter_context(staged(keys.join(held.distinct(), columns, "left_anti")))


def judge(table: str, rows: DataFrame, parents: dict[str, DataFrame], stages: ExitStack, is_batch: bool = False) -> DataFrame:
    """The distinct ``rows`` of a table with the ``reason`` for rejection, NULL for admitted ones.

    ``parents`` holds the admitted rows of the parent tables; next to them a
    batch has few rows. ``rows`` are read several times, so they should be
    stored. The result reads small tables that ``stages`` removes when it is
    closed.
    """
    names = MODEL_SCHEMAS[table].names
    judged = rows.select(*names, F.coalesce(*[F.when(broken, F.lit(rule)) for rule, broken in row_rules(table)]).alias(REASON))
    for columns, parent, named in foreign_keys(table):
        missing = _missing(judged.where(f"{REASON} is null"), columns, parents[parent], named, is_batch, stages)
        orphan = missing.withColumn("_orphan", F.lit(f"fk:{table}.{','.join(columns)}"))
        judged = judged.join(orphan, columns, "left").select(*names, F.coalesce(REASON, "_orphan").alias(REASON))
    key, row = PRIMARY_KEYS[table], F.struct(*names)
    repeated = stages.enter_context(staged(judged.where(f"{REASON} is null").groupBy(*key).agg(
        F.min(row).alias("_lowest"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")))
    higher = F.when(row != F.col("_lowest"), F.lit(REPEATED_KEY))
    return judged.join(repeated, key, "left").select(*names, F.coalesce(REASON, higher).alias(REASON))


def rejected_table(table: str) -> str:
    """Name of the quarantine table for a model table."""
    return f"rejected_{table}"


def count_reasons() -> list[Column]:
    """Aggregates over ``reason``: admitted rows, and rejected ones by kind."""
    reason = F.col(REASON)
    parent, repeated = reason.startswith("fk:"), reason == REPEATED_KEY
    return [F.count_if(reason.isNull()).alias("n_kept"), F.count_if(~parent & ~repeated).alias("n_bad_row"),
            F.count_if(parent).alias("n_bad_parent"), F.count_if(repeated).alias("n_repeated_key")]
