"""Tests for seasonal anomaly scoring against hand-computed examples."""

import math
import random
from datetime import date
from statistics import median

import pytest

from cellweave.operators import anomaly
from cellweave.plans import anomalies, anomalies_sql
from tests.support import (
    MONDAY,
    assert_rows,
    at,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)

WEEK = MONDAY.date()


def make_counter(station, weeks_ago, value, delay_hours=1):
    """Build a counter record for Monday at 18:00, received ``delay_hours`` later."""
    start = at(weeks=-weeks_ago, hours=18)
    return (
        station,
        start,
        1,
        18,
        0.0,
        0.0,
        value,
        at(weeks=-weeks_ago, hours=18 + delay_hours),
    )


def history(station, values):
    return [
        make_counter(station, weeks_ago, value)
        for weeks_ago, value in enumerate(values, 1)
    ]


def collect_scores_by_station(spark, counters):
    readings = anomaly.readings(make_df(spark, "station_hours", counters))
    scored = anomaly.score_against_baseline(
        readings, anomaly.compute_weekly_baseline(readings, WEEK)
    )
    return {
        row.station_id: row
        for row in scored.filter(scored.hour_start >= MONDAY).collect()
    }


def test_score_matches_worked_example(spark):
    year_history = history(17, [923] * 20 + [1000] * 12 + [1083] * 20)
    row = collect_scores_by_station(spark, [*year_history, make_counter(17, 0, 1300)])[
        17
    ]
    assert (row.n_weeks, row.status) == (52, "ok")
    expected = [3.290723, 1000, 300, 1301 / 1001]
    assert [row.mad_score, row.x_base, row.delta, row.ratio] == pytest.approx(
        expected, abs=1e-6
    )


def test_score_columns_use_given_level_and_spread(spark):
    baseline = make_df(spark, "x bigint, m double, s double", [(1300, 6.9088, 0.08)])
    expected = [3.276106, 1000.045267, 299.954733, 1.299642]
    assert list(baseline.select(anomaly.score_columns("x")).first()) == pytest.approx(
        expected
    )


def test_scoring_requires_enough_valid_readings_in_lookback_window(spark):
    sufficient, too_short, outside_window, all_zeros, no_history = range(5)
    rows = collect_scores_by_station(
        spark,
        history(sufficient, [100] * 40)
        + history(too_short, [100] * 39 + [None, -1])
        + history(outside_window, [100] * 38 + [None] * 13 + [100, 100])
        + history(all_zeros, [0] * 40)
        + [make_counter(station, 0, 0) for station in range(5)],
    )
    assert [rows[station].n_weeks for station in range(5)] == [40, 39, 39, 40, 0]
    assert rows[sufficient].mad_score == pytest.approx(
        -math.log(101) / anomaly.MIN_SPREAD
    )
    assert rows[all_zeros].mad_score == 0
    for station in (too_short, outside_window, no_history):
        assert rows[station][-5:] == ("insufficient_history", None, None, None, None)


def test_readings_are_deduplicated_to_latest_valid_value(spark):
    deliveries = [(90, 1), (5, 2), (7, 2), (7, 2), (None, 3), (-1, 4)]
    counters = make_df(
        spark, "station_hours", [make_counter(1, 0, *args) for args in deliveries]
    )
    assert_rows(anomaly.readings(counters), [(1, at(hours=18), 7, at(hours=20))])


@pytest.mark.parametrize("max_age", [None, 2, 5])
def test_rolling_scores_match_brute_force_on_long_series_with_gaps(spark, max_age):
    rng, expected = random.Random(3), []
    counts = [
        (key, day, rng.randrange(50)) for key in (1, 2) for day in range(-90, 130)
    ]
    counts = rng.sample(counts, 350)
    for key, day, x in counts:
        ages = range(1, (max_age or len(counts)) + 1)
        past_values = [
            math.log1p(n) for k, d, n in counts if k == key and day - d in ages
        ]
        if len(past_values) >= 2:
            level = median(past_values)
            spread = max(
                median(abs(v - level) for v in past_values), anomaly.MIN_SPREAD
            )
            expected.append(
                (key, day, len(past_values), (math.log1p(x) - level) / spread)
            )
    df = make_df(spark, "key int, day int, x bigint", counts)
    scored = anomaly.rolling_scores(df, "x", ["key"], df.day, 2, max_age)
    assert_rows(scored.select("key", "day", "n_history", "mad_score"), expected)


def test_no_anomalies_are_flagged_without_historical_scores(spark):
    scores = make_df(spark, "mad_score double", [(99.0,)])
    assert_rows(
        anomaly.flag_anomalies(scores, scores.limit(0)), [(99.0, None, None, "normal")]
    )


def test_rescoring_overwrites_only_the_target_week(spark, tmp_path):
    def score_week(week, reading):
        counters = [
            *history(1, [100] * 45),
            make_counter(1, 0, reading),
            make_counter(2, 0, 5),
        ]
        inputs = write_inputs(tmp_path / f"in-{week}-{reading}", station_hours=counters)
        anomalies.station_anomaly_scores(spark, inputs, str(tmp_path), week=week)

    score_week(date(2026, 9, 14), 1)
    score_week(WEEK, 1)
    score_week(WEEK, 2)
    stored = spark.read.parquet(str(tmp_path / "station_scores"))
    assert_rows(stored.select("week", "x"), [(date(2026, 9, 14), 100), (WEEK, 2)])
    unscored = spark.read.parquet(str(tmp_path / "insufficient_history"))
    assert_rows(unscored.select("station_id", "n_weeks"), [(2, 0)])


def test_approximate_thresholds_are_within_rank_error_tolerance(spark, data_dir):
    by_hour = dict(
        collect_sorted_rows(run_sql(anomalies_sql.SORTED_SCORES_BY_HOUR_SQL, data_dir))
    )
    thresholds = collect_sorted_rows(anomalies.approx_score_thresholds(spark, data_dir))
    assert len(thresholds) == 5 * len(by_hour) > 0
    for hour, per_mille, n, threshold in thresholds:
        scores = by_hour[hour]
        min_rank = max(1, math.floor((per_mille - 1) / 1000 * n))
        max_rank = min(n, math.ceil((per_mille + 1) / 1000 * n) + 1)
        assert n == len(scores)
        assert scores[min_rank - 1] - 1e-6 <= threshold <= scores[max_rank - 1] + 1e-6
