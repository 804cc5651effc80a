"""Read the raw feeds with declared schemas (never inferred).

``catalogue``, ``trolley`` and ``posts`` are wide text tables; every column is
read as a nullable string. ``replacements`` and ``client_deletions`` are typed.
Each reader selects only the declared columns, so Catalyst prunes the Parquet
scan to whatever the downstream plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.schema import CLIENT_DELETIONS_SCHEMA, REPLACEMENTS_SCHEMA, STAGING_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_staging(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``catalogue``, ``trolley`` or ``posts`` as all-text columns."""
    schema = STAGING_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(base_dir, name))
    return df.select([F.col(f.name).cast("string").alias(f.name) for f in schema.fields])


def _read_typed(spark: SparkSession, path: str, schema) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_replacements(spark: SparkSession, base_dir: str) -> DataFrame:
    """The restocking orders feed, typed as the model's ``replacements`` table."""
    return _read_typed(spark, table_path(base_dir, "replacements"), REPLACEMENTS_SCHEMA)


def read_client_deletions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client deletion requests: ``event_id``, ``username``, ``requested_at``."""
    return _read_typed(spark, table_path(base_dir, "client_deletions"), CLIENT_DELETIONS_SCHEMA)
