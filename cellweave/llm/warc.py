"""Write WARC archives, make monolithic ones seekable, and read them in parallel.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. Normalising pays that cost once by rewriting each record as a separate gzip member and
listing the members in a JSON Lines sidecar, ``<archive>.idx``. Any task can then seek to any record.
"""

import gzip
import io
import json
import posixpath
import re
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from cellweave.llm import warc_format
from cellweave.llm.joins import join_groups, text_digest
from cellweave.llm.storage import (
    BUFFER_BYTES,
    create_file,
    open_file,
    create_output_folder,
)
from cellweave.llm.tasks import SLICE_BYTES, Batches, map_batches, slice_batches
from cellweave.llm.warc_format import (
    RECORD_END,
    CorruptArchiveError,
    parse_header,
    format_header,
    read_header,
)
from cellweave.operators.skew import get_shuffle_partitions
from cellweave.sources.folders import join_path, to_absolute_uri
from cellweave.sources.scratch import materialize, snapshot

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".idx"
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for pages without a URL.
DEFAULT_URL = "about:blank"
DEFAULT_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)

INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, url string"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
    "payload_digest string, payload binary"
)

_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Return ``page_id, url, html, refers_to``, linking duplicate payloads to their canonical page.

    Among pages with the same payload of at least ``min_bytes``, the one with the largest id is
    canonical. Null ids rank last, and all rows tied for the largest id store the payload.
    ``refers_to`` is null for pages that store their own payload.
    """
    digest = F.when(F.octet_length("html") >= min_bytes, text_digest("html")).alias(
        "digest"
    )
    hashed_df = pages.select(F.col("page_id").cast("bigint"), "url", "html", digest)
    duplicate_groups = snapshot(
        hashed_df.groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("digest").alias("n_rows"))
        .filter("n_rows > 1")
    )
    # Small pages have a null digest and never match. Key them by page id to avoid null-key skew.
    join_key = F.coalesce("digest", F.col("page_id").cast("string").cast("binary"))
    joined_df = join_groups(
        hashed_df.withColumn("digest", join_key),
        duplicate_groups,
        ["digest"],
        "page_id",
        "left",
    )
    return joined_df.select(
        "page_id", "url", "html", F.nullif("holder", "page_id").alias("refers_to")
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    capture_time: datetime = DEFAULT_CAPTURE_TIME,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write a record for each row of ``page_id, url, html`` to monolithic archives in a new folder.

    The payload is the UTF-8 encoded HTML, or empty if null. :func:`with_revisits` determines which
    records are revisits. A null URL is written as ``DEFAULT_URL``, and invalid URL characters are
    percent-encoded. Each partition produces one archive, which a task retry fully overwrites.
    Returns ``archive, n_records``.
    """
    folder = create_output_folder(pages.sparkSession, folder)
    warc_date = capture_time.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Batches) -> Batches:
        rows = _iter_rows(batches)
        if (first_row := next(rows, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():07d}{ARCHIVE_SUFFIX}"
        compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WINDOW)
        n_records = 0
        with create_file(join_path(folder, name)) as stream:
            for page in chain([first_row], rows):
                stream.write(compressor.compress(_build_record(page, warc_date)))
                n_records += 1
            stream.write(compressor.flush())
        yield pa.RecordBatch.from_pylist([{"archive": name, "n_records": n_records}])

    records_df = with_revisits(pages, min_revisit_bytes)
    return materialize(
        map_batches(records_df, write_partition, "archive string, n_records bigint")
    )


def normalise(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> DataFrame:
    """Rewrite each ``*.warc.gz`` under ``source`` into the new folder ``target``, with its index.

    Archives are named by their path relative to ``source``, which preserves subfolders and avoids
    file name collisions. Each is decompressed once, in constant memory, regardless of its gzip
    member layout. Headers and content blocks are preserved byte for byte. Returns
    ``archive, n_records, error``. A corrupt archive produces no output file and is reported in
    ``error`` instead of failing the whole job.
    """
    source, target = to_absolute_uri(spark, source), create_output_folder(spark, target)

    def normalise_partition(batches: Batches) -> Batches:
        for path in map(itemgetter("path"), _iter_rows(batches)):
            report = {
                "archive": _relative_path(source, path),
                "n_records": 0,
                "error": None,
            }
            try:
                report["n_records"] = _normalise_archive(
                    path, target, report["archive"], level
                )
            except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                report["error"] = str(exc)
            yield pa.RecordBatch.from_pylist([report])

    files_df = (
        _recursive_reader(spark, ARCHIVE_SUFFIX)
        .load(source, "binaryFile")
        .select("path")
    )
    partitioned_df = files_df.repartitionByRange(max(files_df.count(), 1), "path")
    reports_df = map_batches(
        partitioned_df,
        normalise_partition,
        "archive string, n_records bigint, error string",
    )
    return materialize(reports_df)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read all sidecar index entries from a folder of normalised archives."""
    return _recursive_reader(spark, INDEX_SUFFIX).json(
        folder, INDEX_SCHEMA, mode="FAILFAST"
    )


def read_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by :func:`read_index` entries as ``RECORD_SCHEMA`` rows.

    Entries are evenly range-partitioned, so a large archive is read in parallel. ``payload_digest``
    is the hex SHA-1. A revisit has no payload and reports the size and digest of its original.
    Malformed numbers and digests in headers are read as null.
    """
    spark = index_df.sparkSession
    folder = to_absolute_uri(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for archive, entries in groupby(_iter_rows(batches), itemgetter("archive")):
            with open_file(join_path(folder, archive)) as stream:
                for entry in entries:
                    stream.seek(entry["offset"])
                    record = zlib.decompress(stream.read(entry["length"]), _GZIP_WINDOW)
                    buffer.append(_parse_record(record))
                    if (buffered_bytes := buffered_bytes + len(record)) >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer)
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    partitioned_df = index_df.select("archive", "offset", "length").repartitionByRange(
        get_shuffle_partitions(spark), "archive", "offset"
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("archive", "offset"),
        read_partition,
        RECORD_SCHEMA,
    )


def _recursive_reader(spark: SparkSession, suffix: str) -> DataFrameReader:
    return spark.read.options(pathGlobFilter=f"*{suffix}", recursiveFileLookup=True)


def _relative_path(source: str, path: str) -> str:
    """Strip the leading folders that ``path`` shares with ``source`` (a folder, file or glob)."""
    parts = path.split("/")
    common_prefix = posixpath.commonprefix([source.split("/"), parts[:-1]])
    return "/".join(parts[len(common_prefix) :])


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in slice_batches(batches))


def _build_record(page: dict, warc_date: str) -> bytes:
    payload = (page["html"] or "").encode()
    digest = f"sha1:{b32encode(sha1(payload).digest()).decode()}"
    is_revisit = page["refers_to"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or DEFAULT_URL, _URL_PUNCTUATION),
        "WARC-Payload-Digest": digest,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(page["refers_to"], digest) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return format_header("WARC/1.1", fields) + block + RECORD_END


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _normalise_archive(source: str, folder: str, name: str, level: int) -> int:
    """Normalise one archive. The index is committed last, so it marks the archive as complete."""
    with (
        gzip.open(compressed := open_file(source)) as decompressed,
        compressed,
        create_file(join_path(folder, name + INDEX_SUFFIX)) as index,
        create_file(join_path(folder, name)) as archive,
    ):
        n_records = 0
        for fields, chunks in warc_format.records(
            io.BufferedReader(decompressed, BUFFER_BYTES)
        ):
            entry = {
                "archive": name,
                "offset": archive.tell(),
                "length": _write_gzip_member(archive, chunks, level),
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "url": fields.get("warc-target-uri"),
            }
            index.write(json.dumps(entry).encode() + b"\n")
            n_records += 1
    return n_records


def _write_gzip_member(archive: BinaryIO, chunks: Iterator[bytes], level: int) -> int:
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
    bytes_written = sum(archive.write(compressor.compress(chunk)) for chunk in chunks)
    return bytes_written + archive.write(compressor.flush())


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record.removesuffix(RECORD_END))
    fields = parse_header(read_header(stream))
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers = parse_header(read_header(stream)) if is_http else {}
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_int64(http_headers.get("content-length"))
        digest = _parse_sha1_digest(fields.get("warc-payload-digest", ""))
    else:
        payload = stream.read()
        size = len(payload)
        digest = sha1(payload).hexdigest()
    return {
        "page_id": _parse_int64(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "refers_to": _parse_int64(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_int64(text: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, or return None if it is invalid."""
    is_int64 = (
        re.fullmatch(r"-?[0-9]{1,19}", text or "") and -(1 << 63) <= int(text) < 1 << 63
    )
    return int(text) if is_int64 else None


def _parse_sha1_digest(header_value: str) -> str | None:
    """Convert a base32 or base16 digest field to hex, or return None if it is not a SHA-1."""
    if not (
        match := re.fullmatch(r"sha1:([a-z2-7]{32}|[0-9a-f]{40})", header_value.lower())
    ):
        return None
    digest = match[1]
    return b32decode(digest, casefold=True).hex() if len(digest) == 32 else digest
