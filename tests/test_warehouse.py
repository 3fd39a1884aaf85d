"""Tests for warehouse storage, the station load view and load metrics."""

import os
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellweave.errors import InvalidTableError
from cellweave.functions.cells import CELL
from cellweave.operators import load
from cellweave.operators.records import filter_time_range
from cellweave.plans import exchange, warehouse, warehouse_sql
from cellweave.sources.catalog import DATABASE_SETTING, Database
from cellweave.sources.tables import table_path
from tests.support import (
    MONDAY,
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    at,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    settings,
    write_inputs,
)

DAY = MONDAY.date()
STATIONS = [(1, 0.5, 0.5, 1, 10, 7), (2, 0.6, 0.6, 1, 11, 7), (3, 0.7, 0.7, 2, 10, 7)]


def make_event(ts, alias="u", lac=10):
    return ts, alias, 1, lac, 7


def test_station_load_counts_known_cells_in_half_open_interval(spark, tmp_path):
    facts = [make_event(at(), alias) for alias in ("u", "u", "U", "u ", "")]
    facts += [
        make_event(at(days=1, milliseconds=-1), lac=11),
        make_event(at(days=1), lac=11),
    ]
    facts += [make_event(at(milliseconds=-1)), make_event(at(), lac=99)]
    input_dir = write_inputs(tmp_path, base_stations=STATIONS, gprs_data=facts)
    assert_rows(
        warehouse.station_load(spark, input_dir),
        [(1, 0.5, 0.5, 5, 4), (2, 0.6, 0.6, 1, 1)],
    )
    custom_range_df = warehouse.station_load(
        spark, input_dir, start=at(hours=1), end=at(days=2)
    )
    assert_rows(custom_range_df, [(2, 0.6, 0.6, 2, 1)])


def test_load_view_includes_late_arriving_files(spark, tmp_path):
    pq.write_table(
        make_arrow_table("base_stations", STATIONS), tmp_path / "base_stations.parquet"
    )
    facts_dir = tmp_path / "gprs_data.parquet"
    facts_dir.mkdir()
    pq.write_table(
        make_arrow_table("gprs_data", [make_event(at())]), facts_dir / "first.parquet"
    )
    warehouse.station_load(spark, str(tmp_path))
    assert_rows(spark.sql("SELECT n_gprs FROM bs_load"), [(1,)])
    pq.write_table(
        make_arrow_table("gprs_data", [make_event(at())]), facts_dir / "second.parquet"
    )
    assert_rows(spark.sql("SELECT n_gprs FROM bs_load"), [(2,)])


def test_rebuilt_warehouse_is_sorted_and_supports_pruning_and_preview(
    spark, tiny_dir, tmp_path
):
    with settings(spark, {DATABASE_SETTING: "rebuilt"}):
        warehouse.warehouse_init(spark, tiny_dir, str(tmp_path))
        database = Database.configured(spark)
        # Simulate an interrupted run: the data files exist but the catalog table does not.
        database.drop_table("gprs_data")
        counts_df = warehouse.warehouse_init(spark, tiny_dir, str(tmp_path))
        preview_df = warehouse.catalog_preview(spark)
    assert_matches_sql(counts_df, warehouse_sql.WAREHOUSE_INIT_SQL, tiny_dir)
    for result_df in (
        preview_df,
        warehouse.catalog_preview(spark, os.path.relpath(tmp_path)),
    ):
        assert_matches_sql(result_df, warehouse_sql.CATALOG_PREVIEW_SQL, tiny_dir)
    assert_matches_sql(
        database.table("bs_load"), warehouse_sql.STATION_LOAD_SQL, tiny_dir
    )
    from_files_df = warehouse.station_load(spark, str(tmp_path))
    assert_matches_sql(from_files_df, warehouse_sql.STATION_LOAD_SQL, tiny_dir)
    assert "PartitionFilters: [isnotnull(utc_day" in get_physical_plan(from_files_df)

    sort_keys = {"gprs_data": [*CELL, "ts", "identificator"], "base_stations": ["id"]}
    for table, sort_cols in sort_keys.items():
        for path in (tmp_path / f"{table}.parquet").rglob("*.parquet"):
            rows = [
                tuple(row.values())
                for row in pq.read_table(path, columns=sort_cols).to_pylist()
            ]
            assert rows == sorted(rows)

    for path in (tmp_path / "gprs_data.parquet").rglob("*.parquet"):
        if path.parent.name != f"utc_day={DAY}":
            path.write_text(
                "deliberately corrupted, so that reading another day would fail"
            )
    single_day_df = filter_time_range(
        database.table("gprs_data"), DAY, DAY + timedelta(1)
    )
    assert (
        single_day_df.count()
        >= database.table("bs_load").agg(F.sum("n_gprs")).first()[0]
        > 0
    )


def test_jobs_can_read_a_catalog_database_with_narrower_types(spark, tmp_path):
    database = Database(spark, "spark_catalog", "elsewhere")
    database.create(str(tmp_path))
    narrow_schema = "id int, lat double, lon double, code int, lac int, cellid int"
    tables = {
        "base_stations": make_df(spark, narrow_schema, STATIONS).withColumn(
            "owner", F.lit("x")
        ),
        "gprs_data": make_df(spark, "gprs_data", [make_event(at())]),
    }
    for name, df in tables.items():
        database.recreate_table(name, df, table_path(str(tmp_path), name))
    source = "catalog:spark_catalog.elsewhere"
    assert_rows(warehouse.station_load(spark, source), [(1, 0.5, 0.5, 1, 1)])
    traffic_df = warehouse.cell_traffic(spark, source)
    assert_rows(traffic_df, [(1, 10, 7, 1, 1, 1)])
    assert {dtype for _, dtype in traffic_df.dtypes} == {"bigint"}
    with pytest.raises(ValueError, match="must differ"):
        warehouse.warehouse_init(spark, source, str(tmp_path))
    with settings(spark, {DATABASE_SETTING: "elsewhere"}), pytest.raises(ValueError):
        warehouse.warehouse_init(spark, source, str(tmp_path / "other"))
    assert warehouse.catalog_preview(spark, "catalog:elsewhere").count() == 5


@pytest.mark.parametrize("job", [warehouse.warehouse_init, exchange.publish_parquet])
def test_job_rejects_overwriting_its_input(spark, tmp_path, job):
    input_dir = write_inputs(tmp_path)
    with pytest.raises(ValueError, match="must differ"):
        job(spark, input_dir, f"{tmp_path.as_uri()}/")


def test_rebuild_validates_input_before_writing(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", gprs_data=[make_event(at(), None)])
    with pytest.raises(InvalidTableError, match="nulls in.*identificator"):
        warehouse.warehouse_init(spark, input_dir, str(tmp_path / "out"))
    stations_without_lon = make_arrow_table("base_stations", []).drop_columns("lon")
    pq.write_table(stations_without_lon, table_path(input_dir, "base_stations"))
    with pytest.raises(InvalidTableError, match="lacks.*lon"):
        warehouse.warehouse_init(spark, input_dir, str(tmp_path / "out"))
    assert not Path(tmp_path, "out").exists()


def test_time_range_filter_is_pushed_down_to_scan(spark, tiny_dir):
    assert "GreaterThanOrEqual(ts" in get_physical_plan(
        warehouse.station_load(spark, tiny_dir)
    )


def test_load_overwrites_only_partitions_in_date_range(spark, tmp_path):
    def run_load(name, days, **date_range):
        facts = [make_event(at(days=day)) for day in days]
        input_dir = write_inputs(
            tmp_path / name, base_stations=STATIONS, gprs_data=facts
        )
        return warehouse.load_station_days(
            spark, input_dir, str(tmp_path), **date_range
        )

    run_load("first", [0, 1, 2, 3])
    result_df = run_load(
        "second", [0, 0, 1, 1], start=date(2026, 9, 22), end=date(2026, 9, 24)
    )
    assert_rows(
        result_df.select(F.dayofmonth("utc_day"), "n_gprs"), [(21, 1), (22, 2), (24, 1)]
    )


def test_hourly_load_zero_fills_only_fully_observed_hours(spark):
    facts = [make_event(at(minutes=10)), make_event(at(hours=5), lac=99)]
    uptime = [
        *[(1, at(minutes=30), at(hours=2.5))] * 2,
        (1, at(hours=2.5), at(hours=4)),
        (2, at(hours=4), None),
        (3, at(hours=3), at(hours=1)),
        (3, at(days=-9), at(hours=1)),
        (9, at(), None),
    ]
    tables = {"base_stations": STATIONS, "gprs_data": facts, "station_uptime": uptime}
    hourly_df = load.compute_hourly_load(
        *(make_df(spark, name, rows) for name, rows in tables.items())
    )
    expected = [(1, 0, 1), (1, 1, 0), (1, 3, 0), (2, 4, 0), (2, 5, 0), (3, 0, 0)]
    assert_rows(hourly_df.select("station_id", "hour_of_day", "x"), expected)


def test_area_estimates_are_within_tolerance_and_row_counts_are_exact(spark, data_dir):
    exact_rows = collect_sorted_rows(
        run_sql(warehouse_sql.EXACT_AREA_SUBSCRIBERS_SQL, data_dir)
    )
    approx_rows = collect_sorted_rows(
        warehouse.approx_area_subscribers(spark, data_dir)
    )
    for (*key, estimate), (*exact_key, exact_count) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert key == exact_key
        assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)
