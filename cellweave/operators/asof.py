"""As-of joins that match each event to the history rows closest to it in time.

A range join would pair every event with every nearby row. These joins instead union both sides,
sort by time and forward-fill the latest history row, which takes one shuffle.

Both sides need the ``by`` columns and ``ts``. A match is a struct of the history's ``ts`` and its
remaining columns, or null if there is none within ``ttl`` (inclusive). Ties between history rows
with the same timestamp resolve to the smallest struct. Every distinct event produces one row, and
an event with a null join key matches nothing.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.functions.clock import to_micros
from cellweave.operators.sequences import SkewAwareSequences

DEFAULT_TTL = timedelta(hours=2)


def asof_join(
    events: DataFrame,
    history: DataFrame,
    by: Sequence[str] = ("imsi",),
    ttl: timedelta = DEFAULT_TTL,
) -> DataFrame:
    """Add ``before``, the latest history row at or before the event."""
    return _select_matches(
        _build_timeline(events, history, by),
        events,
        before=_match_within_ttl(ttl, "_before.row"),
    )


def bracket_join(
    events: DataFrame,
    history: DataFrame,
    by: Sequence[str] = ("imsi",),
    ttl: timedelta = DEFAULT_TTL,
) -> DataFrame:
    """Add ``before`` as :func:`asof_join` does, and ``after``, the earliest strictly later row."""
    timeline = _build_timeline(events, history, by).with_least(
        "_after", F.col("_row"), backwards=True
    )
    return _select_matches(
        timeline,
        events,
        before=_match_within_ttl(ttl, "_before.row"),
        after=_match_within_ttl(ttl, "_after"),
    )


def nearest_join(
    events: DataFrame,
    history: DataFrame,
    by: Sequence[str] = ("imsi",),
    ttl: timedelta = DEFAULT_TTL,
) -> DataFrame:
    """Add ``nearest``, the history row closest in time, preferring the earlier row on a tie."""
    nearest = F.when(
        _gap_micros("after") < _gap_micros("before"), F.col("after")
    ).otherwise(F.coalesce("before", "after"))
    return bracket_join(events, history, by, ttl).select(
        *events.columns, nearest.alias("nearest")
    )


def _build_timeline(
    events: DataFrame, history: DataFrame, by: Sequence[str]
) -> SkewAwareSequences:
    """Union both sides in time order, history first on ties, and forward-fill the history row."""
    value_cols = [column for column in history.columns if column not in (*by, "ts")]
    valid_history = history.dropna(subset=[*by, "ts"]).select(
        *by,
        "ts",
        F.struct("ts", *value_cols).alias("_row"),
        F.lit(False).alias("_is_event"),
    )
    combined = events.withColumn("_is_event", F.lit(True)).unionByName(
        valid_history, allowMissingColumns=True
    )
    latest_first = F.struct(
        (-F.unix_micros("ts")).alias("age"), F.col("_row").alias("row")
    )
    return SkewAwareSequences.in_time(combined, by, ["_is_event"]).with_least(
        "_before", F.when(~F.col("_is_event"), latest_first)
    )


def _select_matches(
    timeline: SkewAwareSequences, events: DataFrame, **matches: Column
) -> DataFrame:
    match_cols = [match.alias(name) for name, match in matches.items()]
    return timeline.rows().filter("_is_event").select(*events.columns, *match_cols)


def _match_within_ttl(ttl: timedelta, match_col: str) -> Column:
    return F.when(_gap_micros(match_col) <= to_micros(ttl), F.col(match_col))


def _gap_micros(match_col: str) -> Column:
    return F.abs(F.unix_micros(f"{match_col}.ts") - F.unix_micros("ts"))
