"""Deletion of rows by key, with all that depends on them.

Foreign keys form a graph of tables. A request takes all rows with its key.
From there the effect is followed along the graph, for all requests at once: a
value that a foreign key names is lost when the request takes every row that
has it. Rows that name a lost value go as well if their key cascades;
otherwise they block the request.

Rows are counted in groups of equal key values, so a product that a tenth of all
sales lines name is a few groups, not a tenth of all lines.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.operators.common import materialize
from roastline.operators.constraints import foreign_keys, parents_first
from roastline.operators.quality import row_key
from roastline.schema import CASCADING_KEYS, PRIMARY_KEYS


class Edge(NamedTuple):
    """A foreign key on the way of a deletion."""

    child: str
    columns: list[str]
    parent: str
    named: list[str]
    cascades: bool


def edges_from(table: str) -> list[Edge]:
    """The foreign keys that a deletion in ``table`` can reach, parents first."""
    reached, out = {table}, []
    for child in [t for step in parents_first() for t in step]:
        for columns, parent, named in foreign_keys(child):
            if parent in reached:
                out.append(Edge(child, columns, parent, named, (child, columns) in CASCADING_KEYS))
                if out[-1].cascades:
                    reached.add(child)
    return out


def _grouped(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))


def judge_deletions(model: dict[str, DataFrame], table: str, requests: DataFrame) -> tuple[DataFrame, dict[str, list[DataFrame]]]:
    """Judge each requested primary key of ``table`` alone, against the unchanged model.

    Returns a row per distinct key that some row has (``table_name, row_key,
    deleted, rows_removed, blocking_rows``), and per table the keys whose rows go
    with the accepted requests. Keys with a NULL part are left out. Foreign
    keys with a NULL part, or that named nothing before, never block.
    """
    key, edges = PRIMARY_KEYS[table], edges_from(table)
    used = {table: set(key)}  # the columns by which the rows of a table are told apart
    for e in edges:
        used.setdefault(e.child, set()).update(e.columns)
        used.setdefault(e.parent, set()).update(e.named)
    request = F.struct(*key).alias("request")
    asked = requests.select(*key).dropna().distinct()
    taken = {table: _grouped(model[table], sorted(used[table])).join(asked, key, "left_semi").select(request, "*")}
    lost, blocking = {}, []
    for child in dict.fromkeys(e.child for e in edges):
        columns = sorted(used[child])
        groups = _grouped(model[child], columns)
        hits = {True: [], False: []}
        for i, e in enumerate(edges):
            if e.child == child:
                gone = taken[e.parent].groupBy("request", *e.named).agg(F.sum("n").alias("_gone"))
                held = _grouped(model[e.parent], e.named).withColumnRenamed("n", "_held")
                lost[i] = materialize(gone.join(held, e.named).where("_gone = _held").select(
                    "request", *[F.col(p).alias(c) for p, c in zip(e.named, e.columns)]))
                hits[e.cascades].append(groups.join(lost[i], e.columns).select("request", *columns, "n"))
        if hits[True]:
            taken[child] = materialize(reduce(DataFrame.unionByName, hits[True]).distinct())
        if hits[False]:
            left = reduce(DataFrame.unionByName, hits[False]).distinct()
            if child in taken:
                left = left.exceptAll(taken[child].select(left.columns))
            blocking.append(left.select("request", "n"))

    def total(parts: list[DataFrame], name: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [p.select("request", "n") for p in parts]).groupBy("request").agg(F.sum("n").alias(name))

    judged = total(list(taken.values()), "_taken")
    judged = judged.join(total(blocking, "blocking_rows"), "request", "left") if blocking else judged.withColumn("blocking_rows", F.lit(None))
    judged = materialize(judged.select("request", "_taken", F.coalesce("blocking_rows", F.lit(0)).cast("bigint").alias("blocking_rows"))
                         .withColumn("deleted", F.col("blocking_rows") == 0))
    accepted = judged.where("deleted").select("request")
    going = {table: [accepted.select("request.*")]}
    for i, e in enumerate(edges):
        if e.cascades:
            going.setdefault(e.child, []).append(lost[i].join(accepted, "request", "left_semi").select(*e.columns).distinct())
    keys = judged.select("request.*", "*")
    result = keys.select(F.lit(table).alias("table_name"), row_key(table, keys).alias("row_key"), "deleted",
                         F.when(F.col("deleted"), F.col("_taken")).otherwise(0).cast("bigint").alias("rows_removed"), "blocking_rows")
    return result, going


def cascade_delete(model: dict[str, DataFrame], requests: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete requested primary keys of several tables; returns the verdicts and the changed tables.

    As each request is judged alone, two accepted ones may together take the last
    row that a third names. Such rows stay, and the audits report them.
    """
    verdicts, changed = [], {}
    for table, keys in requests.items():
        result, going = judge_deletions(model, table, keys)
        verdicts.append(result)
        for name, parts in going.items():
            changed[name] = reduce(lambda rows, gone: rows.join(gone, gone.columns, "left_anti").select(*model[name].columns),
                                   parts, changed.get(name, model[name]))
    return reduce(DataFrame.unionByName, verdicts), changed
