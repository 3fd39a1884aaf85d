"""Streaming I/O for custom file formats inside Spark tasks, on any filesystem PyArrow supports."""

import io
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import SparkSession

from cellweave.sources.folders import to_absolute_uri, list_names, resolve

BUFFER_BYTES = 1 << 20
# Maps Hadoop URI schemes to their PyArrow equivalents.
SCHEMES = {"s3a": "s3", "s3n": "s3"}


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output ``folder`` and return its absolute URI. An existing folder must be empty."""
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem, path = resolve(spark, folder)
    filesystem.mkdirs(path)
    return to_absolute_uri(spark, folder)


def open_file(address: str) -> BinaryIO:
    """Open a file for buffered, seekable reading."""
    filesystem, path = _resolve_filesystem(address)
    return io.BufferedReader(filesystem.open_input_file(path), BUFFER_BYTES)


@contextmanager
def create_file(address: str) -> Iterator[BinaryIO]:
    """Open a file for atomic writing.

    Data goes to a hidden temporary file that is renamed on success, so failed or duplicate task
    attempts are safe.
    """
    filesystem, path = _resolve_filesystem(address)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = posixpath.join(folder, f".draft-{uuid4().hex}")
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped, Hadoop-style URI to a PyArrow filesystem and path."""
    scheme, _, rest = address.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, posixpath.join(root, path)
