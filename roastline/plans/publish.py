"""Publishing job results as snapshots.

A job's snapshot version is derived from the job name and the identity of its
inputs (paths, sizes and modification times), so running the same job on the
same inputs again finds its snapshot already published, or resumes the tables
a stopped run had not finished. A new release of the library starts anew.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from roastline import __version__
from roastline.operators.sales import union_lines
from roastline.schema import MODEL_SCHEMAS, MODEL_TABLES
from roastline.session import store_dir
from roastline.sources.staging import table_path
from roastline.sources.store import SnapshotStore

MODEL_FEEDS = ("catalogue", "trolley", "posts", "replacements")
DELETION_FEEDS = (*MODEL_FEEDS, "client_deletions")


def _fingerprint(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return f"{path}:missing"
    parts = []
    for status in fs.listStatus(p):
        parts.append(f"{status.getPath().getName()}:{status.getLen()}:{status.getModificationTime()}")
    return f"{fs.makeQualified(p).toString()}|" + ",".join(sorted(parts))


def input_version(spark: SparkSession, base_dir: str, job: str, extra: str = "", feeds: tuple[str, ...] = MODEL_FEEDS) -> str:
    """A stable snapshot version name for ``job`` over the ``feeds`` that it reads in ``base_dir``."""
    digest = hashlib.sha256(__version__.encode())
    for name in feeds:
        digest.update(_fingerprint(spark, table_path(base_dir, name)).encode())
    digest.update(extra.encode())
    return f"{job}-{digest.hexdigest()[:16]}"


def stream_name(spark: SparkSession, base_dir: str, job: str, base_version: str = "") -> str:
    """The name of a continuous job over a folder; new or changed files don't change it, another base version does."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base_dir)
    whole = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return f"{job}-{hashlib.sha256((whole + base_version).encode()).hexdigest()[:16]}"


def read_model(snapshots: SnapshotStore, version: str, names: list[str] = MODEL_TABLES) -> dict[str, DataFrame]:
    """The model's tables of a snapshot, or some of them, and both line tables as one under ``sales_lines``."""
    stored = snapshots.read_all(version, names)
    tables = {t: df.select(*MODEL_SCHEMAS[t].names) for t, df in stored.items()}
    if "client_lines" in stored and "lines_anonym" in stored:
        tables["sales_lines"] = union_lines(stored["client_lines"], stored["lines_anonym"])
    return tables


def store(spark: SparkSession) -> SnapshotStore:
    return SnapshotStore(spark, store_dir(spark))
