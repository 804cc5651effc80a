"""Readers of the raw feeds and the published snapshot store."""

from roastline.sources.staging import read_client_deletions, read_replacements, read_staging
from roastline.sources.store import SnapshotStore

__all__ = ["read_staging", "read_replacements", "read_client_deletions", "SnapshotStore"]
