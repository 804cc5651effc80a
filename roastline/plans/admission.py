"""Publishing snapshots that keep every declared constraint."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.functions.parse import month_label
from roastline.operators import constraints as K
from roastline.operators.common import staged
from roastline.operators.incremental import APPENDED_TABLES, batch_tables
from roastline.plans.publish import read_model
from roastline.schema import MODEL_SCHEMAS, MODEL_TABLES, PRIMARY_KEYS
from roastline.sources.store import WRITE_THREADS, SnapshotStore

LINE_TABLES = ("client_lines", "lines_anonym")
SUMMARY_TABLE = "admission_summary"


def by_month(lines: DataFrame) -> DataFrame:
    """Sales lines with their order month, dealt so that files of a month follow its amount of data."""
    return lines.withColumn("order_month", month_label("orderdate")).hint("rebalance", F.col("order_month"))


def _admit(st: SnapshotStore, version: str, rows: dict[str, DataFrame], base: dict[str, DataFrame]) -> None:
    """Judge tables parents first, and write admitted and rejected rows as tables of ``version``.

    Rows of ``base`` are parents as well, but aren't judged. Tables that don't
    depend on each other are judged at the same time.
    """
    admitted = dict(base)

    def run(table: str) -> None:
        with ExitStack() as stages:
            judged = K.judge(table, rows[table], admitted, stages, is_batch=bool(base))
            kept = judged.where(f"{K.REASON} is null").drop(K.REASON)
            months = ["order_month"] if table in LINE_TABLES else None
            st.write_table(version, table, by_month(kept) if months else kept, months)
            st.write_table(version, K.rejected_table(table), judged.where(f"{K.REASON} is not null"))

    with ThreadPoolExecutor(WRITE_THREADS) as pool:
        for step in K.parents_first():
            tables = [t for t in step if t in rows]
            list(pool.map(run, tables))
            for t in tables:
                new = st.read_part(version, t, MODEL_SCHEMAS[t])
                admitted[t] = base[t].unionByName(new) if t in base else new


def _reasons(st: SnapshotStore, version: str, tables: list[str]) -> DataFrame:
    """Rows of each written table by the kind of their rejection; empty tables have zeros."""
    none = st.spark.createDataFrame([(t,) for t in tables], "table_name string")
    reasons = [part for t in tables for part in (
        st.read_part(version, t, MODEL_SCHEMAS[t]).select(F.lit(t).alias("table_name"), F.lit(None).cast("string").alias(K.REASON)),
        st.read(version, K.rejected_table(t)).select(F.lit(t).alias("table_name"), K.REASON))]
    counts = reduce(DataFrame.unionByName, reasons).groupBy("table_name").agg(*K.count_reasons())
    return none.join(counts, "table_name", "left").fillna(0)


def publish_valid(st: SnapshotStore, version: str, model: dict[str, DataFrame]) -> None:
    """Publish the rows of a stored ``model`` that keep every constraint, with the others beside them in quarantine."""
    _admit(st, version, {t: model[t] for t in MODEL_TABLES}, {})
    st.publish(version, {t: model[t] for t in MODEL_TABLES}, {SUMMARY_TABLE: _reasons(st, version, MODEL_TABLES)})


def append_valid(st: SnapshotStore, version: str, base_version: str, catalogue: DataFrame, trolley: DataFrame) -> None:
    """Add a batch of sales to a valid snapshot and publish the result as a new one.

    The batch is loaded by the rules of a full load. A row whose primary key
    the base holds is skipped, the others are judged; their parents may be base
    rows or new ones. Only new rows are written: the new snapshot shares the
    base's files. Adding the same batch again adds nothing.
    """
    base = read_model(st, base_version)
    with ExitStack() as stages:
        built = {t: stages.enter_context(staged(df)) for t, df in batch_tables(catalogue, stages.enter_context(staged(trolley))).items()}
        new = {}
        for t, rows in built.items():
            key = PRIMARY_KEYS[t]  # no part of it is NULL in a valid base
            held = stages.enter_context(staged(base[t].select(*key).join(rows.select(*key), key, "left_semi").distinct()))
            new[t] = rows.join(held, key, "left_anti")
        _admit(st, version, new, base)
        n_built = reduce(DataFrame.unionByName, [df.agg(F.count(F.lit(1)).alias("n_built")).withColumn("table_name", F.lit(t)) for t, df in built.items()])
        n_base = st.counts(base_version).withColumnRenamed("n_rows", "n_base")
        n_rejected = F.col("n_bad_row") + F.col("n_bad_parent") + F.col("n_repeated_key")
        summary = _reasons(st, version, APPENDED_TABLES).join(n_built, "table_name").join(n_base, "table_name").select(
            "table_name", (F.col("n_built") - F.col("n_kept") - n_rejected).alias("n_skipped"), F.col("n_kept").alias("n_added"),
            n_rejected.alias("n_rejected"), (F.col("n_base") + F.col("n_kept")).alias("n_rows"))
        st.publish(version, new, {SUMMARY_TABLE: summary}, linked={t: base_version for t in MODEL_TABLES})
