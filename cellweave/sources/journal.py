"""Versioned transaction log for stored tables, with lookups that stay cheap as the log grows.

Creating ``<number>.json`` commits a change. The directory is never listed: the latest entry is
found by exponential search from the last known version, and earlier entries through copies
indexed by batch ID (``delivery``).
"""

import json
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

from cellweave.sources.folders import join_path, create_text, exists, read_text

LogEntry = dict[str, Any]

_last_seen: dict[str, int] = {}


@dataclass(frozen=True)
class TransactionLog:
    """A transaction log stored as JSON files in ``folder``."""

    spark: SparkSession
    folder: str

    def last(self) -> LogEntry | None:
        """Return the latest entry, or ``None`` if the log is empty."""
        number = _last_seen.get(self.folder, 0)
        number = number if number and self._has(number) else 0
        step = 1
        while step:
            if self._has(number + step):
                number, step = number + step, 2 * step
            else:
                step //= 2
        if not number:
            return None
        _last_seen[self.folder] = number
        return self._read(_entry_filename(number))

    def entry_of(self, delivery: str) -> LogEntry | None:
        """Return the entry for batch ID ``delivery``, or ``None`` if it has not been committed."""
        latest = self.last()
        return (
            latest
            if latest and latest["delivery"] == delivery
            else self._read(_delivery_filename(delivery))
        )

    def add(self, delivery: str, **metadata: Any) -> None:
        """Commit an entry, first indexing the previous one by batch ID so a crash loses neither."""
        latest = self.last()
        if latest and not exists(
            self.spark, join_path(self.folder, _delivery_filename(latest["delivery"]))
        ):
            create_text(
                self.spark,
                self.folder,
                _delivery_filename(latest["delivery"]),
                json.dumps(latest),
            )
        entry = {
            "number": latest["number"] + 1 if latest else 1,
            "delivery": delivery,
            **metadata,
        }
        create_text(
            self.spark, self.folder, _entry_filename(entry["number"]), json.dumps(entry)
        )

    def _has(self, number: int) -> bool:
        return exists(self.spark, join_path(self.folder, _entry_filename(number)))

    def _read(self, name: str) -> LogEntry | None:
        path = join_path(self.folder, name)
        return (
            json.loads(read_text(self.spark, path))
            if exists(self.spark, path)
            else None
        )


def _entry_filename(number: int) -> str:
    return f"{number:010d}.json"


def _delivery_filename(delivery: str) -> str:
    return f"delivery-{quote(delivery, safe='')}.json"
