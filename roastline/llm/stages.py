"""Helpers for jobs that run in several steps: stage tables, counters, checked joins."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.session import checkpoint_dir

#: A table is broadcast only if its counted rows times its row width stay below this.
BROADCAST_BYTES = 48 << 20

#: Bytes that pass at once between Spark and Python while a stage table is written; a longer row passes alone.
BATCH_BYTES = 4 << 20


def shared_path(spark: SparkSession, kind: str) -> str:
    """A new folder name below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


@contextmanager
def arrow_rows(spark: SparkSession, rows: int | None) -> Iterator[None]:
    """Let jobs inside the block pass at most ``rows`` rows and ``BATCH_BYTES`` at once between Spark and Python.

    Texts are long, so batches of the usual 10,000 rows take much memory on both sides.
    """
    names = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.execution.arrow.maxBytesPerBatch")
    before = {name: spark.conf.get(name) for name in names}
    if rows and not 0 < int(before[names[0]]) <= rows:
        spark.conf.set(names[0], rows)
    spark.conf.set(names[1], f"{BATCH_BYTES}b")
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


class Stages:
    """Tables that one run writes to the shared checkpoint folder and reads again.

    Writing cuts the lineage, so a lost executor costs only its own tasks.
    ``drop`` deletes tables of this run that no later step reads; the others
    stay for the returned DataFrame. With ``batch_rows``, jobs that write tables
    pass no more rows at once to Python.
    """

    def __init__(self, spark: SparkSession, batch_rows: int | None = None):
        self.spark = spark
        self._batch_rows = batch_rows
        self._paths: dict[int, str] = {}

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        path = shared_path(self.spark, "stage")
        with arrow_rows(self.spark, self._batch_rows):
            df.write.partitionBy(*partition_by).parquet(path)
        read = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(read)] = path
        self._held = [*getattr(self, "_held", []), read]
        return read

    def drop(self, *tables: DataFrame) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(table)))
            path.getFileSystem(conf).delete(path, True)


def join_checked(large: DataFrame, small: DataFrame, on, how: str = "inner", row_bytes: int = 64) -> DataFrame:
    """Join with a stored table, broadcast only if its counted size allows it."""
    fits = small.count() * row_bytes <= BROADCAST_BYTES
    return large.join(F.broadcast(small) if fits else small, on, how)


def add_counters(df: DataFrame, count: Callable[[Iterable[pa.RecordBatch]], np.ndarray], size: int,
                 dtype: str = "int64") -> np.ndarray:
    """Sum over all rows of ``df`` an array of ``size`` counters that ``count`` makes per task.

    The array has a fixed size, whatever the input. Tasks send it in blocks;
    each block is added up as a stream, so no task holds more than one array.
    """
    blocks = max(1, min(32, size >> 12))
    cuts = np.linspace(0, size, blocks + 1).astype(int)

    def per_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = count(batches).astype(dtype, copy=False)
        data = [zlib.compress(total[a:b].tobytes(), 1) for a, b in zip(cuts, cuts[1:])]
        yield pa.record_batch({"block": pa.array(range(blocks), pa.int32()), "data": pa.array(data, pa.binary())})

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(batch["block"].to_pylist(), batch["data"]):
                part = np.frombuffer(zlib.decompress(data.as_buffer()), dtype)
                totals[block] = totals[block] + part if block in totals else part
        yield pa.record_batch({"block": pa.array(totals, pa.int32()),
                               "data": pa.array([zlib.compress(x.tobytes(), 1) for x in totals.values()], pa.binary())})

    sent = df.mapInArrow(per_task, "block int, data binary")
    summed = sent.repartition(min(blocks, 8), "block").mapInArrow(add, "block int, data binary")
    out = np.zeros(size, dtype)
    for row in summed.collect():
        out[cuts[row.block]:cuts[row.block + 1]] = np.frombuffer(zlib.decompress(row.data), dtype)
    return out
