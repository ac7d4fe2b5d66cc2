"""Streaming file I/O on shared storage for tasks that cannot use Spark's readers and writers."""

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@contextmanager
def creating(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``path`` on success, making task retries safe."""
    file_system, final_path = _locate(path)
    temp_path = posixpath.join(
        posixpath.dirname(final_path), f".draft-{uuid.uuid4().hex}"
    )
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, final_path)


def open_input_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, fs_path = _locate(path)
    return file_system.open_input_file(fs_path)


def open_input_stream(path: str) -> pa.NativeFile:
    """Open a file for sequential reads, decompressing it based on its extension."""
    file_system, fs_path = _locate(path)
    return file_system.open_input_stream(fs_path)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
