"""Published snapshots of the retail model on shared storage.

A snapshot is a folder ``<root>/<version>/`` holding one Parquet folder per
table and a ``_PUBLISHED`` marker written last. Readers only look at versions
that carry the marker, so they never see a half-written snapshot. Writing is
idempotent: a table folder that Spark already completed (it holds
``_SUCCESS``) is kept when a stopped job is run again, and any other table is
overwritten, so a restart resumes without duplicating rows.

A snapshot may also *link* a table to an earlier version instead of copying
it: a derived snapshot rewrites only the tables it changed. A linked table that
the new version writes too has the rows of both, so an append writes only its
new rows. Links are listed in a small ``_links`` table and resolved on read.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

MARKER = "_PUBLISHED"
# Independent tables of a snapshot are written by concurrent Spark jobs; the
# scheduler interleaves their tasks, so small tables do not wait for big ones.
WRITE_THREADS = 6
COUNTS_TABLE = "_counts"
LINKS_TABLE = "_links"
LINKS_SCHEMA = StructType([StructField("table_name", StringType(), False),
                           StructField("source_version", StringType(), False)])
COUNTS_SCHEMA = StructType([StructField("table_name", StringType(), False),
                            StructField("n_rows", LongType(), False)])


class SnapshotStore:
    """Versioned, marker-published table folders under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers (Hadoop API, so any shared file system works) --
    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def _has_folders(self, path: str) -> bool:
        fs, p = self._path(path)
        return any(s.isDirectory() for s in fs.listStatus(p))

    def _touch(self, path: str) -> None:
        fs, p = self._path(path)
        fs.create(p, True).close()

    def list_versions(self) -> list[str]:
        fs, p = self._path(self.root)
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        return sorted(n for n in names if self.is_published(n))

    # -- snapshot API --
    def table_path(self, version: str, table: str) -> str:
        return f"{self.root}/{version}/{table}"

    def is_published(self, version: str) -> bool:
        return self.exists(f"{self.root}/{version}/{MARKER}")

    def is_written(self, version: str, table: str) -> bool:
        """Whether a snapshot, published or not, has a completed copy of a table."""
        return self.exists(f"{self.table_path(version, table)}/_SUCCESS")

    def write_table(self, version: str, table: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Write one table of a snapshot unless a completed copy is already there."""
        path = self.table_path(version, table)
        if self.is_written(version, table):
            return
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if partition_by and not self._has_folders(path):  # without rows there is no file that tells the schema
            df.limit(0).write.mode("overwrite").parquet(path)

    def write_tables(self, version: str, tables: dict[str, DataFrame],
                     partition_by: dict[str, list[str]] | None = None) -> None:
        """Write several tables of a snapshot concurrently (each skipped when already complete)."""
        parts = partition_by or {}
        with ThreadPoolExecutor(WRITE_THREADS) as pool:
            futures = [pool.submit(self.write_table, version, name, df, parts.get(name)) for name, df in tables.items()]
            for f in futures:
                f.result()

    def publish(self, version: str, tables: dict[str, DataFrame],
                extra: dict[str, DataFrame] | None = None, linked: dict[str, str] | None = None) -> DataFrame:
        """Write all tables, record their row counts, then write the marker.

        ``extra`` tables (audit results, quarantined rows) are written beside
        the model tables but are not counted as part of it. ``linked`` maps
        table names to the published version that holds them; they are counted
        but not copied. Of a table in both, ``tables`` has the added rows.
        Returns the counts.
        """
        if not self.is_published(version):
            self.write_tables(version, {**tables, **(extra or {})})
            if linked:
                rows = [(name, part) for name, src in linked.items() for part in self._sources(src, name)]
                self.write_table(version, LINKS_TABLE, self.spark.createDataFrame(rows, LINKS_SCHEMA).coalesce(1))
            names = list(dict.fromkeys([*tables, *(linked or {})]))
            with ThreadPoolExecutor(WRITE_THREADS) as pool:
                sizes = list(pool.map(lambda n: self.read(version, n).count(), names))
            counts = list(zip(names, sizes))
            self.write_table(version, COUNTS_TABLE,
                             self.spark.createDataFrame(counts, COUNTS_SCHEMA).coalesce(1))
            self._touch(f"{self.root}/{version}/{MARKER}")
        return self.counts(version)

    def mark(self, version: str, name: str) -> None:
        """Write an empty flag file (for example ``_FAILED_AUDIT``) into a snapshot."""
        self._touch(f"{self.root}/{version}/{name}")

    def has_mark(self, version: str, name: str) -> bool:
        return self.exists(f"{self.root}/{version}/{name}")

    def _links(self, version: str) -> list[tuple[str, str]]:
        """Tables of a snapshot that other versions hold, with each such version."""
        path = self.table_path(version, LINKS_TABLE)
        if not self.exists(f"{path}/_SUCCESS"):
            return []
        return [(r.table_name, r.source_version) for r in self.spark.read.parquet(path).collect()]

    def _sources(self, version: str, table: str) -> list[str]:
        """The versions whose folders hold the rows of ``table``, oldest first."""
        links = [source for name, source in self._links(version) if name == table]
        own = not links or self.exists(f"{self.table_path(version, table)}/_SUCCESS")
        return links + [version] * own

    def read(self, version: str, table: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [self.spark.read.parquet(self.table_path(v, table)) for v in self._sources(version, table)])

    def read_part(self, version: str, table: str, schema: StructType) -> DataFrame:
        """The rows of a table that ``version`` itself has written, perhaps none."""
        return self.spark.read.schema(schema).parquet(self.table_path(version, table)).select(*schema.names)

    def counts(self, version: str) -> DataFrame:
        return self.read(version, COUNTS_TABLE)

    def read_all(self, version: str, names: list[str]) -> dict[str, DataFrame]:
        return {n: self.read(version, n) for n in names}
