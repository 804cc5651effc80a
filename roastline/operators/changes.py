"""Differences between two snapshots of the model, for systems that follow it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastline.operators.quality import row_key
from roastline.schema import MODEL_SCHEMAS, MODEL_TABLES, PRIMARY_KEYS


def _digest(names: list[str], seed: int) -> Column:
    """A 64-bit digest of some columns; it tells a NULL from every value and from a NULL elsewhere."""
    return F.xxhash64(F.lit(seed), *[part for c in names for part in (F.col(c), F.col(c).isNull())])


def snapshot_changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Every primary key that was added, removed or whose set of rows changed.

    Returns ``table_name, row_key, change, n_old, n_new``, with the number of
    rows of the key in each snapshot. NULL is a value of a key like any other.
    Rows are compared by 128-bit digests of all their columns, so only keys and
    digests are shuffled, for all tables in one job. The order and exact
    repeats of rows don't make a difference between sets.
    """
    sides = []
    for table in MODEL_TABLES:
        names = MODEL_SCHEMAS[table].names
        for model, n_old, n_new in ((old, 1, 0), (new, 0, 1)):
            df = model[table]
            sides.append(df.select(F.lit(table).alias("table_name"), row_key(table, df).alias("row_key"), _digest(PRIMARY_KEYS[table], 0).alias("_key"),
                                   _digest(names, 1).alias("_a"), _digest(names, 2).alias("_b"), F.lit(n_old).alias("n_old"), F.lit(n_new).alias("n_new")))
    count = [F.sum(n).alias(n) for n in ("n_old", "n_new")]
    rows = reduce(DataFrame.unionByName, sides).groupBy("table_name", "row_key", "_key", "_a", "_b").agg(*count)
    differs = F.bool_or((F.col("n_old") == 0) | (F.col("n_new") == 0)).alias("_differs")
    change = F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "removed").otherwise("changed")
    return rows.groupBy("table_name", "row_key", "_key").agg(*count, differs).where("_differs").select(
        "table_name", "row_key", change.alias("change"), "n_old", "n_new")
