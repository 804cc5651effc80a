"""Continuous loads from the sales and review feeds.

A load appends to model tables below ``<store>/<stream>/``, one folder per
micro-batch, and keeps its progress beside them. Started again, also by another
process, it goes on with the files that it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from roastline.functions.parse import month_label
from roastline.operators import load as L
from roastline.schema import MODEL_SCHEMAS, STAGING_SCHEMAS
from roastline.sources.store import SnapshotStore


def read_feed_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A raw feed (``<base_dir>/<name>.parquet`` and any later files matching it) as a stream.

    Files are taken whatever their age; by default Spark would skip those a
    week older than the newest.
    """
    base = base_dir.rstrip("/")
    return (spark.readStream.schema(STAGING_SCHEMAS[name]).option("basePath", base).option("maxFileAge", "36500d")
            .parquet(f"{base}/{name}.parquet*"))


def stored_rows(store: SnapshotStore, stream: str, table: str) -> DataFrame:
    """What a stream has appended to ``table``, with the ``batch`` and ``month`` of each row."""
    schema = StructType([*MODEL_SCHEMAS[table].fields, StructField("batch", LongType()), StructField("month", StringType())])
    return store.spark.read.schema(schema).parquet(store.table_path(stream, table))


def append_new_rows(store: SnapshotStore, stream: str, table: str, rows: DataFrame, date: str, batch_id: int) -> None:
    """Append the distinct ``rows`` that no earlier batch has stored.

    Only stored months that the batch touches are read, so no state grows with
    the feed. A replayed batch finds its folder complete and writes nothing.
    """
    columns = MODEL_SCHEMAS[table].names
    rows = rows.distinct().withColumn("month", F.coalesce(month_label(date), F.lit("none")))
    if batch_id > 0:
        months = [r.month for r in rows.select("month").distinct().collect()]  # at most one per calendar month
        earlier = stored_rows(store, stream, table).where((F.col("batch") < batch_id) & F.col("month").isin(months))
        rows = rows.join(earlier, [rows[c].eqNullSafe(earlier[c]) for c in columns], "left_anti")
    store.write_table(stream, f"{table}/batch={batch_id}", rows, ["month"])


def _start(stream: DataFrame, store: SnapshotStore, name: str, append) -> StreamingQuery:
    return (stream.writeStream.option("checkpointLocation", store.table_path(name, "checkpoint"))
            .foreachBatch(append).trigger(availableNow=True).start())


def start_sales_ingest(spark: SparkSession, base_dir: str, store: SnapshotStore, stream: str) -> StreamingQuery:
    """Append the trolley feed's lines to ``client_lines`` and ``lines_anonym`` until the feed is drained."""

    def append(batch: DataFrame, batch_id: int) -> None:
        lines = L.sales_lines(L.typed_trolley(batch)).persist()
        append_new_rows(store, stream, "client_lines", L.client_lines(lines), "orderdate", batch_id)
        append_new_rows(store, stream, "lines_anonym", L.lines_anonym(lines), "orderdate", batch_id)
        lines.unpersist()

    return _start(read_feed_stream(spark, base_dir, "trolley"), store, stream, append)


def start_posts_ingest(spark: SparkSession, base_dir: str, references: DataFrame, store: SnapshotStore,
                       stream: str) -> StreamingQuery:
    """Append reviews of products that have an item to ``posts``, each distinct review once."""

    def append(batch: DataFrame, batch_id: int) -> None:
        append_new_rows(store, stream, "posts", L.load_posts(batch, references), "postdate", batch_id)

    return _start(read_feed_stream(spark, base_dir, "posts"), store, stream, append)


def start_monthly_item_units(spark: SparkSession, base_dir: str, store: SnapshotStore, prefix: str,
                             checkpoint: str) -> StreamingQuery:
    """Keep running lines, units and income per month and item from the trolley feed.

    The feed is first drained into stored lines, each distinct line once and
    however late (:func:`start_sales_ingest`). A second stream adds up the newly
    stored lines, so its state in the checkpoint has one row per month and item,
    not one per line. After each batch the whole result is published as snapshot
    ``<prefix>-<batch>``: readers always see a complete table, and a replayed
    batch republishes nothing.
    """
    source = f"lines-of-{prefix}"
    start_sales_ingest(spark, base_dir, store, source).awaitTermination()
    added = [spark.readStream.schema(MODEL_SCHEMAS[t]).option("maxFileAge", "36500d")
             .parquet(f"{store.table_path(source, t)}/batch=*/month=*").select("orderdate", "barcode", "quantity", "price")
             for t in ("client_lines", "lines_anonym")]
    agg = added[0].unionByName(added[1]).groupBy(month_label("orderdate").alias("month"), "barcode").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("price") * F.col("quantity")).cast("decimal(38,2)").alias("income"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = f"{prefix}-{batch_id:012d}"
        if not store.is_published(version):
            store.publish(version, {"item_month_units": batch})

    return (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(publish).trigger(availableNow=True).start())


def latest(store: SnapshotStore, prefix: str) -> str | None:
    versions = [v for v in store.list_versions() if v.startswith(prefix + "-")]
    return versions[-1] if versions else None
