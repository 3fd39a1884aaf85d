"""Intermediate results in the cluster's shared folder, ``spark.checkpoint.dir``.

Writing a result as Parquet cuts its lineage, survives the loss of any executor, and tells the
planner its true size. Each application works in a new subfolder of its own, which is removed when
the application ends. What is made inside a :func:`scratch_scope` goes as soon as that is left.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cellweave.sources.folders import join_path, to_absolute_uri, resolve

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# A thread-local Spark property, so that concurrently submitted jobs inherit the scope.
_SCOPE_PROPERTY = "cellweave.scratchScope"

_app_scratch_dirs: dict[tuple[str, str], str] = {}
_app_scratch_dirs_lock = Lock()


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame materialized in scratch space, with one metric observed during the write."""

    rows: DataFrame
    measure: int | None
    _folder: str

    def discard(self) -> None:
        """Delete the underlying files. ``rows`` must not be read afterwards."""
        fs, path = resolve(self.rows.sparkSession, self._folder)
        fs.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch space and return a DataFrame that reads them back."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession))


def snapshot(rows: DataFrame, measure: Column | None = None) -> Snapshot:
    """Materialize ``rows`` and observe the aggregate ``measure``, by default the row count."""
    observation = Observation()
    measure = F.count("*") if measure is None else measure
    folder = new_scratch_path(rows.sparkSession)
    materialized_df = _write_and_read(
        rows.observe(observation, measure.alias("measure")), folder
    )
    return Snapshot(materialized_df, observation.get["measure"], folder)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in scratch space."""
    scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    return join_path(scope_dir or get_app_scratch_dir(spark), uuid4().hex)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch data written inside the block on exit."""
    sc = spark.sparkContext
    folder = new_scratch_path(spark)
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        fs, path = resolve(spark, folder)
        fs.delete(path, True)


def run_with_scratch_cleanup(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``job``, materialize its result, and delete its intermediate scratch data."""
    folder = new_scratch_path(spark)
    with scratch_scope(spark):
        return _write_and_read(job(), folder)


def get_app_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path that is retained until the application ends."""
    shared_dir = get_shared_scratch_dir(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    with _app_scratch_dirs_lock:
        if key not in _app_scratch_dirs:
            folder = join_path(shared_dir, f"cellweave-{uuid4().hex}")
            fs, path = resolve(spark, folder)
            fs.mkdirs(path)
            fs.deleteOnExit(path)
            _app_scratch_dirs[key] = to_absolute_uri(spark, folder)
    return join_path(_app_scratch_dirs[key], uuid4().hex)


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir():
        return folder
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
    )


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
