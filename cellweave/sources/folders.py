"""Directory listing and small-file I/O on any Hadoop file system available to the session."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join ``parts`` onto ``folder``, which is a path or an object store URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve(spark: SparkSession, address: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``address``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(address))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def to_absolute_uri(spark: SparkSession, address: str) -> str:
    """Return ``address`` as an absolute URI."""
    fs, path = resolve(spark, address)
    return fs.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, path = resolve(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def exists(spark: SparkSession, address: str) -> bool:
    """Return whether a file or directory exists at ``address``."""
    fs, path = resolve(spark, address)
    return fs.exists(path)


def read_text(spark: SparkSession, address: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = resolve(spark, address)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small UTF-8 file atomically by writing a temp file and renaming it."""
    fs, temp_path = resolve(spark, join_path(folder, f".draft-{uuid4().hex}"))
    _, target_path = resolve(spark, join_path(folder, name))
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise OSError(f"could not create {join_path(folder, name)}")
