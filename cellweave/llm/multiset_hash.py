"""Document fingerprinting with a homomorphic multiset hash (LtHash; Bellare and Micciancio 1997).

Each paragraph is hashed to a wide vector, and a fingerprint is the lane-wise sum of those vectors
modulo 2^32. Fingerprints are therefore independent of paragraph order and can be updated
incrementally: inserting or deleting a paragraph just adds or subtracts its vector.

Paragraph vectors contain signed 16-bit integers, so the low halves of the lanes are the standard
1024 16-bit lanes. The high halves prevent overflow, so the angle between two fingerprints
estimates their paragraph overlap.

A paragraph is a non-empty line, compared byte for byte. A null or empty text has no paragraphs, and
its fingerprint is zero.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import sha256, shake_128
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.llm.tasks import Batches, map_batches, map_texts, slice_batches

LANES = 1024
LANE_TYPE = np.dtype("<i4")

_PARAGRAPH_BATCH_SIZE = 1024


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, fingerprint`` for each row, including rows with null or duplicate ids."""

    def compute(texts: pa.Array) -> dict:
        return {
            "fingerprint": [
                _hash_multiset(counts).tobytes()
                for counts in _iter_paragraph_counts(texts)
            ]
        }

    return map_texts(docs, compute, "fingerprint binary")


def apply_edits(edits: DataFrame) -> DataFrame:
    """Return the updated ``doc_id, fingerprint`` per ``doc_id, fingerprint, inserted, deleted`` row.

    ``inserted`` and ``deleted`` are texts containing the changed paragraphs. A null fingerprint is
    treated as zero. Deleting a missing paragraph leaves a negative count, which an insert cancels.
    """

    def compute(fingerprints: pa.Array, inserted: pa.Array, deleted: pa.Array) -> dict:
        rows = zip(
            _decode_fingerprints(fingerprints),
            _iter_paragraph_counts(inserted),
            _iter_paragraph_counts(deleted),
            strict=True,
        )
        return {"fingerprint": [_update_fingerprint(*row).tobytes() for row in rows]}

    return map_texts(
        edits, compute, "fingerprint binary", ["fingerprint", "inserted", "deleted"]
    )


def corpus_fingerprint(fingerprints: DataFrame) -> bytes:
    """Sum the ``fingerprint`` column. Corpora with the same paragraphs have the same sum."""

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(LANES, LANE_TYPE)
        for batch in slice_batches(batches):
            total += sum(_decode_fingerprints(batch["fingerprint"]))
        yield pa.record_batch({"lane": np.arange(LANES), "value": total})

    partial_sums = map_batches(
        fingerprints.select("fingerprint"), sum_partition, "lane int, value bigint"
    )
    lane_sums = (
        partial_sums.groupBy("lane").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(LANES, LANE_TYPE)
    total[lane_sums["lane"].to_numpy()] = (
        lane_sums["value"].to_numpy().astype(LANE_TYPE)
    )
    return total.tobytes()


def compare_versions(docs: DataFrame, version_cols: Sequence[str]) -> DataFrame:
    """Compare each row's ``text`` with the texts in ``version_cols``.

    The result has ``doc_id, n_chars``, the SHA-256 of the text's fingerprint as ``checksum``, and
    ``<name>_sha256``, ``<name>_checksum`` and ``<name>_likeness`` (estimated cosine similarity) for
    each version column. Similar versions are fingerprinted incrementally from the paragraph diff.
    """
    suffix_types = {"sha256": "string", "checksum": "string", "likeness": "double"}
    columns = {"n_chars": "bigint", "checksum": "string"}
    columns |= {
        f"{name}_{suffix}": dtype
        for name in version_cols
        for suffix, dtype in suffix_types.items()
    }

    def compare(content: bytes, *versions: bytes) -> Iterator[str | float]:
        base_counts = _count_paragraphs(content)
        base_hash = _hash_multiset(base_counts)
        yield from (len(content.decode()), sha256(base_hash).hexdigest())
        for version in versions:
            version_counts = _count_paragraphs(version)
            inserted = version_counts - base_counts
            deleted = base_counts - version_counts
            is_incremental = len(inserted) + len(deleted) < len(version_counts)
            version_hash = (
                _update_fingerprint(base_hash, inserted, deleted)
                if is_incremental
                else _hash_multiset(version_counts)
            )
            yield from (sha256(version).hexdigest(), sha256(version_hash).hexdigest())
            yield estimate_cosine_similarity(base_hash, version_hash)

    def compute(*texts: pa.Array) -> dict:
        rows = map(tuple, map(compare, *map(_to_bytes_list, texts)))
        return dict(zip(columns, map(list, zip(*rows, strict=True)), strict=True))

    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
    return map_texts(docs, compute, schema, ["text", *version_cols])


def estimate_cosine_similarity(
    first: bytes | np.ndarray, second: bytes | np.ndarray
) -> float:
    """Estimate the cosine similarity of two texts' paragraph counts from their fingerprints.

    The result is in [0, 1] and accurate to about 0.03. It is exactly 1 for equal fingerprints,
    including those of two empty texts.
    """
    a, b = (
        np.frombuffer(fingerprint, LANE_TYPE).astype(np.float64)
        for fingerprint in (first, second)
    )
    if np.array_equal(a, b):
        return 1.0
    return min(1.0, max(0.0, float(a @ b) / max(1.0, float(a @ a * (b @ b)) ** 0.5)))


def _to_bytes_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def _count_paragraphs(content: bytes) -> Counter:
    return Counter(filter(None, content.splitlines()))


def _iter_paragraph_counts(texts: pa.Array) -> Iterator[Counter]:
    return map(_count_paragraphs, _to_bytes_list(texts))


def _decode_fingerprints(fingerprints: pa.Array) -> Iterator[np.ndarray]:
    zero = bytes(LANES * LANE_TYPE.itemsize)
    return (
        np.frombuffer(content or zero, LANE_TYPE, LANES)
        for content in _to_bytes_list(fingerprints)
    )


def _update_fingerprint(
    fingerprint: np.ndarray, inserted: Counter, deleted: Counter
) -> np.ndarray:
    return fingerprint + _hash_multiset(inserted) - _hash_multiset(deleted)


def _hash_multiset(counts: Counter) -> np.ndarray:
    total = np.zeros(LANES, LANE_TYPE)
    for batch in batched(counts, _PARAGRAPH_BATCH_SIZE):
        digests = b"".join(
            shake_128(paragraph).digest(2 * LANES) for paragraph in batch
        )
        vectors = np.frombuffer(digests, "<i2").reshape(-1, LANES)
        multiplicities = np.fromiter(map(counts.get, batch), LANE_TYPE)
        total += (vectors * multiplicities[:, None]).sum(axis=0, dtype=LANE_TYPE)
    return total
