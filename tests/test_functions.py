"""Tests for column expressions against pure-Python reference implementations."""

import random
import statistics
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from cellweave.functions import clock, geo, robust
from cellweave.functions.rows import with_pushdown_barrier
from tests.support import assert_rows, at, make_df, get_physical_plan

BOUNDARY_TIMESTAMPS = [
    at(),
    at(microseconds=-1),
    at(hours=6, microseconds=-1),
    at(hours=6),
    at(hours=9),
    at(days=4, hours=18, microseconds=-1),
    at(days=4, hours=18),
    at(days=5, hours=12),
    at(hours=22),
    datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    datetime(2026, 10, 25, 4, 30, tzinfo=UTC),
]


def test_calendar_keys_use_utc_regardless_of_session_timezone(spark):
    df = make_df(spark, "ts timestamp", zip(BOUNDARY_TIMESTAMPS))
    assert_rows(
        df.select("ts", clock.hour_start(), clock.utc_day(), clock.utc_week_start()),
        [
            (
                ts,
                ts.replace(minute=0, second=0, microsecond=0),
                ts.date(),
                monday.date(),
            )
            for ts in BOUNDARY_TIMESTAMPS
            for monday in [ts - timedelta(ts.weekday())]
        ],
    )


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_local_time_functions_use_the_given_timezone(spark, zone):
    local_times = {utc: utc.astimezone(ZoneInfo(zone)) for utc in BOUNDARY_TIMESTAMPS}
    time_funcs = (
        clock.hour_of_day,
        clock.day_of_week,
        clock.is_night,
        clock.is_office_hours,
    )
    df = make_df(spark, "ts timestamp", zip(BOUNDARY_TIMESTAMPS))
    assert_rows(
        df.select("ts", *(func("ts", zone) for func in time_funcs)),
        [
            (utc, hour, day, not 6 <= hour < 22, day <= 5 and 9 <= hour < 18)
            for utc, local in local_times.items()
            for hour, day in [(local.hour, local.isoweekday())]
        ],
    )


def reference_geohash(lat: float, lon: float, precision: int) -> str:
    bounds, bits = [[-180.0, 180.0], [-90.0, 90.0]], ""
    for step in range(5 * precision):
        interval = bounds[step % 2]
        value = (lon, lat)[step % 2]
        is_upper = value >= sum(interval) / 2
        interval[0 if is_upper else 1] = sum(interval) / 2
        bits += str(int(is_upper))
    return "".join(
        geo.GEOHASH_ALPHABET[int(bits[i : i + 5], 2)] for i in range(0, len(bits), 5)
    )


@pytest.mark.parametrize("precision", [1, 6, 9])
def test_geohash_matches_bisection_reference(spark, precision):
    rng = random.Random(1)
    points = [
        (0.0, 0.0),
        (-1e-30, -1e-30),
        (90.0, 180.0),
        (-90.0, -180.0),
        (45.0, -22.5),
    ]
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)]
    tiled = make_df(spark, "lat double, lon double", points).select(
        "*", *geo.geohash_tile(precision)
    )
    assert_rows(
        tiled.select("lat", "lon", geo.encode_geohash(precision)),
        [(*point, reference_geohash(*point, precision)) for point in points],
    )
    assert reference_geohash(57.64911, 10.40744, precision) == "u4pruydqq"[:precision]


def test_median_and_mad(spark):
    samples = [[4.0], [1.0, 2.0], [1.0, 1.0, 9.0], [0.0, 1.0, 5.0, 100.0]]
    values = F.col("values")
    median = robust.sorted_median(values)
    result = make_df(spark, "values array<double>", zip([[], *samples])).select(
        median, robust.sorted_median(robust.sorted_abs_deviations(values, median))
    )
    medians = [statistics.median(sample) for sample in samples]
    expected = [
        (m, statistics.median(abs(v - m) for v in s)) for m, s in zip(medians, samples)
    ]
    assert_rows(result, [(None, None), *expected])


def test_pushdown_barrier_prevents_duplicate_expression_evaluation(spark):
    df = (
        spark.range(9)
        .select(with_pushdown_barrier(root=F.sqrt("id")))
        .filter("root > 1 AND root < 2")
    )
    assert get_physical_plan(df).count("SQRT") == 1
    assert df.count() == 2
