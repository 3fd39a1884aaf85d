"""Jobs filter their input to the requested period before any other processing."""

import re
from datetime import timedelta

import duckdb
import pytest

from cellweave.plans import (
    call_graph,
    data_use,
    encounters,
    maps,
    mobility,
    origins,
    windows,
)
from cellweave.sources.tables import SCHEMAS, table_path
from tests.records import make_connections, seen
from tests.support import (
    assert_rows,
    assert_same_table,
    at,
    get_physical_plan,
    write_inputs,
)

PERIOD = {"start": at(days=1, hours=1), "end": at(days=4, hours=13)}
TRAFFIC_TABLES = ("connections", "positions", "gprs_data")


def rewrite_inputs(
    source_dir: str, target_dir, traffic_query: str, **write_options
) -> str:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            relation = conn.read_parquet(table_path(source_dir, name))
            if name in TRAFFIC_TABLES:
                relation.query(name, traffic_query.format(name)).to_parquet(
                    table_path(str(target_dir), name), **write_options
                )
            else:
                relation.to_parquet(table_path(str(target_dir), name))
    return str(target_dir)


@pytest.fixture(scope="module")
def by_day(tiny_dir, tmp_path_factory):
    """Traffic partitioned by day. Partitions that should be pruned are deliberately corrupted."""
    partitioned_dir = tmp_path_factory.mktemp("by_day")
    rewrite_inputs(
        tiny_dir,
        partitioned_dir,
        "SELECT *, ts::DATE AS utc_day FROM {}",
        partition_by=["utc_day"],
    )
    for file in partitioned_dir.glob("*/utc_day=*/*"):
        if not "utc_day=2026-09-21" <= file.parent.name <= "utc_day=2026-09-25":
            file.write_text("not Parquet")
    return str(partitioned_dir)


@pytest.fixture(scope="module")
def precut(tiny_dir, tmp_path_factory):
    query = f"FROM {{}} WHERE ts >= '{PERIOD['start']}' AND ts < '{PERIOD['end']}'"
    return rewrite_inputs(tiny_dir, tmp_path_factory.mktemp("precut"), query)


@pytest.mark.parametrize(
    "job",
    [
        call_graph.call_edges,
        call_graph.call_degree_distribution,
        data_use.apn_edges,
        mobility.cell_stays,
        encounters.contact_graph,
        maps.geohash_density,
        maps.station_hotspots,
    ],
)
def test_period_filter_prunes_partitions_and_matches_prefiltered_input(
    spark, by_day, precut, job
):
    actual = job(spark, by_day, **PERIOD).toArrow()
    assert actual.num_rows > 0
    assert_same_table(actual, job(spark, precut).toArrow())


def test_origins_read_outside_period_only_for_positions(spark, by_day, tiny_dir):
    unfiltered_df = origins.nearest_position(spark, tiny_dir)
    expected_df = unfiltered_df.filter(
        (unfiltered_df.ts >= PERIOD["start"]) & (unfiltered_df.ts < PERIOD["end"])
    )
    assert_same_table(
        origins.nearest_position(spark, by_day, **PERIOD).toArrow(),
        expected_df.toArrow(),
    )
    assert windows.window_mobility_report(spark, by_day).count() > 0


def test_window_novelty_prunes_partitions_of_both_tables(spark, by_day):
    plan = get_physical_plan(mobility.window_novelty(spark, by_day))
    filters = re.findall(r"PartitionFilters: \[(.)", plan)
    assert len(filters) == 2 and "]" not in filters


def test_unknown_period_argument_raises_type_error(spark, by_day):
    with pytest.raises(TypeError, match="stop"):
        mobility.cell_stays(spark, by_day, stop=at())


def test_mobility_report_handles_window_boundaries(spark, tmp_path):
    start = PERIOD["start"]
    end = PERIOD["end"]
    epsilon = timedelta(microseconds=1)
    shared_visits = [(start, 5), (at(days=2), 6), (end - epsilon, 5), (end, 7)]
    input_dir = write_inputs(
        tmp_path,
        connections=make_connections(
            *((1, ts, 9) for ts in (start - epsilon, start, start + epsilon, end))
        ),
        positions=[
            seen(1, start - timedelta(hours=2), 4),
            *(seen(imsi, *visit) for imsi in (2, 3) for visit in shared_visits),
        ],
    )
    expected = [(1, 0, 0, 2, 1, 0), (2, 2, 3, 0, 0, 1), (3, 2, 3, 0, 0, 1)]
    assert_rows(windows.mobility_report(spark, input_dir, **PERIOD), expected)
