"""Small DataFrame building blocks shared by the reports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of salt buckets used to spread one hot join key over several tasks.
DEFAULT_SALT_BUCKETS = 32


def top_per_group(df: DataFrame, keys: list[str], order: list[Column], payload: list[str]) -> DataFrame:
    """Keep one row per group: the smallest by ``order`` (a list of ascending sort keys).

    This is an ordinary aggregate (``min`` of a struct), so it combines
    partially on the map side and never gathers a whole group in one task,
    unlike a window over a group that may hold millions of rows.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c).alias(c) for c in payload]
    best = F.min(F.struct(*fields)).alias("_best")
    grouped = df.groupBy(*keys).agg(best) if keys else df.agg(best)
    out = grouped.where(F.col("_best").isNotNull())
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def desc_key(col: str | Column, nulls_last: bool = True) -> Column:
    """An ascending sort key that orders a bigint column descending, NULL last."""
    c = F.col(col) if isinstance(col, str) else col
    neg = -c.cast("bigint")
    return F.coalesce(neg, F.lit(2**63 - 1)) if nulls_last else neg


def salted_join(big: DataFrame, small: DataFrame, on: list[str], spread_by: Column,
                buckets: int = DEFAULT_SALT_BUCKETS, how: str = "inner") -> DataFrame:
    """Equi-join where one key of ``big`` may hold a large share of its rows.

    ``big`` rows get a salt from a hash of ``spread_by``; every ``small`` row is
    replicated once per salt value. A hot key is then processed by
    ``buckets`` tasks instead of one, at the cost of copying the small side.
    """
    salt = F.pmod(F.xxhash64(spread_by), F.lit(buckets)).cast("int")
    left = big.withColumn("_salt", salt)
    right = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return left.join(right, on + ["_salt"], how).drop("_salt")


def exact_share_above(part: Column, total: Column, percent: int = 1) -> Column:
    """``part > percent/100 * total`` compared exactly on integers."""
    return part.cast("decimal(38,0)") * F.lit(100) > total.cast("decimal(38,0)") * F.lit(percent)


def as_double_mean(total: Column, count: Column) -> Column:
    """A mean computed as an exact sum divided by a count, returned as double."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def rank_within_key(df: DataFrame, key: str, order: list[str], partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each ``key`` value in ``order`` (``pos`` column).

    A plain window would sort all rows of one key in a single task. Here the
    rows are range-partitioned on (key, order), which splits a hot key over
    several partitions; each partition numbers its own rows, and a small
    table of per-partition counts gives every partition its starting offset.
    ``order`` must make the order total for the numbering to be deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(key), *[F.col(c) for c in order]).withColumn(
        "_pid", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", key).orderBy(*order)))
    counts = local.groupBy(key, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.partitionBy(key).orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_n")
    return local.join(offsets, [key, "_pid"]).withColumn(
        "pos", (F.col("_offset") + F.col("_local")).cast("int")).drop("_pid", "_local", "_offset")


def spread(df: DataFrame) -> DataFrame:
    """Stored rows dealt over all cores, if they are read by fewer tasks than that.

    One task reads a whole Parquet row group, so a large file of few row
    groups would leave costly work on its rows to a few tasks.
    """
    readers = df.select(F.spark_partition_id().alias("task")).distinct().count()
    return df if readers >= df.sparkSession.sparkContext.defaultParallelism else df.hint("rebalance")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a stage that several branches of a job read, once.

    Catalyst pushes each consumer's filters into a shared subplan, so the
    copies diverge and Spark would recompute (and rescan) it per consumer.
    Writing it once as a table in the cluster's shared checkpoint folder and
    reading it back also cuts the lineage, so a lost executor does not force
    the stage to be recomputed.
    """
    return _write_stage(df)[0]


def _write_stage(df: DataFrame) -> tuple[DataFrame, str]:
    from roastline.session import checkpoint_dir
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/roastline-stages/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, for jobs that finish inside the ``with`` block; the files are removed after it."""
    stage, path = _write_stage(df)
    try:
        yield stage
    finally:
        context = df.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
