"""Client deletions applied continuously as requests arrive on a stream."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roastline.operators.clients import CHANGED_BY_DELETION, delete_clients
from roastline.plans.publish import read_model
from roastline.schema import CLIENT_DELETIONS_SCHEMA, MODEL_TABLES
from roastline.sources.store import SnapshotStore
from roastline.streaming.feeds import latest

#: Beside each snapshot: the usernames that it and all earlier ones were asked to delete.
REQUESTS_TABLE = "deletion_requests"


def start_client_deletions(spark: SparkSession, base_dir: str, store: SnapshotStore, base_version: str,
                           prefix: str, checkpoint: str) -> StreamingQuery:
    """Publish, for each micro-batch, the model without all clients requested so far.

    Batch ``n`` deletes from ``base_version`` the clients of this and all
    earlier batches and publishes ``<prefix>-<n>``, with the requests beside
    it. Which guest rows are kept depends on all clients that are deleted, so
    starting from the base each time makes the result independent of how
    requests are divided into batches, and of their order. A batch whose
    snapshot is already published (a replay after a restart) is skipped.
    """
    base = base_dir.rstrip("/")
    requests = (spark.readStream.schema(CLIENT_DELETIONS_SCHEMA).option("basePath", base).option("maxFileAge", "36500d")
                .parquet(f"{base}/client_deletions.parquet*"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = f"{prefix}-{batch_id:012d}"
        if store.is_published(version):
            return
        asked, before = batch.select("username"), latest(store, prefix)
        if before:
            asked = asked.union(store.read(before, REQUESTS_TABLE))
        asked = asked.distinct()
        with ExitStack() as stages:
            out = delete_clients(read_model(store, base_version), asked, stages)
            store.publish(version, {t: out[t] for t in CHANGED_BY_DELETION},
                          {k: v for k, v in out.items() if k.startswith("quarantined_")} | {REQUESTS_TABLE: asked},
                          linked={t: base_version for t in MODEL_TABLES if t not in CHANGED_BY_DELETION})

    return (requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
            .trigger(availableNow=True).start())
