"""Files that tasks write to and read from a shared folder.

Paths are URIs of any store that Arrow opens (file, s3, gs, abfs, hdfs). A
task writes under a name of its own attempt; only files named in the written
table of contents count, so a repeated attempt leaves no double data.
"""

from __future__ import annotations

import re
import uuid

import pyarrow.fs as fs


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"file:/(?!//)", uri):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def create(folder: str, suffix: str):
    """A new output stream in ``folder`` and its URI."""
    uri = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    store, path = _open(uri)
    if isinstance(store, fs.LocalFileSystem):
        store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None), uri


def read_at(uri: str, offset: int, size: int) -> bytes:
    store, path = _open(uri)
    with store.open_input_file(path) as f:
        return f.read_at(size, offset)


def open_at(uri: str, offset: int = 0):
    store, path = _open(uri)
    f = store.open_input_file(path)
    f.seek(offset)
    return f
