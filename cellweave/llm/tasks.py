"""Helpers for running vectorised code in Spark tasks on size-bounded slices of Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellweave.sources.folders import join_path, resolve
from cellweave.sources.scratch import get_app_scratch_dir

# Intermediate arrays are tens of times larger than a slice. A text is never split across slices.
SLICE_BYTES = 1 << 20
# Arrow batch size limit, used unless the session sets one. Spark's default 64 MB batch is buffered
# several times off-heap, by the JVM and by each Python worker.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * SLICE_BYTES

Batches = Iterable[pa.RecordBatch]

_shipped_app_ids: set[str] = set()
_shipping_lock = Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and cast the output to ``schema``."""
    _prepare_session(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)

    def process_partition(batches: Batches) -> Batches:
        yield from (batch.cast(arrow_schema) for batch in func(batches))
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame,
    compute: Callable[..., dict],
    output_schema: str,
    inputs: Iterable[str] = ("text",),
) -> DataFrame:
    """Apply ``compute`` to arrays of ``inputs``, returning ``doc_id`` plus ``output_schema``."""

    def process_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **compute(*batch.columns[1:])}
            )

    schema = StructType(
        [docs.schema["doc_id"], *StructType.fromDDL(output_schema)]
    ).toNullable()
    return map_batches(docs.select("doc_id", *inputs), process_partition, schema)


def text_column(
    compute: Callable[[pa.Array], np.ndarray], return_type: str, text: Column | str
) -> Column:
    """Apply ``compute`` to a text column as an Arrow UDF with the given ``return_type``."""
    _prepare_session(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slices = slice_batches([pa.record_batch({"text": texts})])
            yield pa.concat_arrays(
                [pa.array(compute(batch["text"])) for batch in slices]
            )
        _release_memory()

    return F.arrow_udf(apply, return_type)(text)


def slice_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about ``SLICE_BYTES`` bytes or list items."""
    for batch in batches:
        row_sizes = sum(map(_sizes, batch.columns))
        starts = np.flatnonzero(
            np.diff((np.cumsum(row_sizes) - row_sizes) // SLICE_BYTES, prepend=-1)
        )
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    package_dir = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    with _shipping_lock:
        # If the library is running from an archive, it was already distributed at submit time.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        archive_uri = join_path(
            get_app_scratch_dir(spark), f"{package_dir.name}-tasks.zip"
        )
        filesystem, path = resolve(spark, archive_uri)
        stream = filesystem.create(path, False)
        try:
            stream.write(bytearray(buffer.getvalue()))
        finally:
            stream.close()
        sc.addPyFile(archive_uri)
        _shipped_app_ids.add(sc.applicationId)


def _prepare_session(spark: SparkSession) -> None:
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def _release_memory() -> None:
    """Release unused memory so reused workers do not retain earlier stages' peak allocations."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(column.type) or pa.types.is_decimal(column.type):
        return np.ones(len(column), np.int64)
    length_func = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_func(column).fill_null(0).to_numpy().astype(np.int64)
