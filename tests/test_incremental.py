"""Stored tables, batch loads and streams must not lose or duplicate rows when a job fails."""

import os
import time
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cellweave.errors import InvalidTableError
from cellweave.operators.lines import FACT_HEADER
from cellweave.plans import anomalies, call_graph, call_graph_sql, deliveries, warehouse
from cellweave.sources import days, journal, scratch, stored
from cellweave.sources.stored import StoredTable
from cellweave.streaming import ingest, monitors
from cellweave.streaming.runner import FileStreamSource
from tests.records import make_connections, seen
from tests.support import (
    MONDAY,
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    at,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    write_inputs,
)

DAY = MONDAY.date()
NOTES_SCHEMA = "key int, part string"
STATION = (8, 0.0, 0.0, 1, 2, 3)


@contextmanager
def stopped_before_commit(table: str):
    """Inject and expect a failure after files for ``table`` are written but before the commit."""
    create_text = journal.create_text

    def failing_create_text(spark, folder, name, text):
        if f"/{table}/" in folder:
            raise OSError("stopped")
        create_text(spark, folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(journal, "create_text", failing_create_text)
        with pytest.raises((OSError, StreamingQueryException), match="stopped"):
            yield


@pytest.fixture
def notes(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "notes"), NOTES_SCHEMA, ["part"])


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def backdate(path):
    os.utime(path, (time.time() - 30 * 86400,) * 2)


def deliver_file(inbox, table, rows):
    """Write a file to the inbox, backdating all but the first by a month to simulate a backlog."""
    file_index = len(list(inbox.iterdir()))
    pq.write_table(make_arrow_table(table, rows), inbox / f"{file_index}.parquet")
    if file_index:
        backdate(inbox / f"{file_index}.parquet")


def make_connection(conn_id, ts, imsi=1, kind="GSM", seconds=10):
    return conn_id, imsi, ts, kind, "voice", 2, None, seconds, None, ts


def make_counter(ts, value, received_at, station=1):
    return station, ts, 1, 0, 0.0, 0.0, value, received_at


def test_merge_rewrites_only_affected_partitions(spark, notes):
    notes.append(make_df(spark, NOTES_SCHEMA, [(1, "a/b=c"), (2, "other")]), "first")
    before_df = notes.read()
    notes.merge(
        make_df(spark, NOTES_SCHEMA, [(1, "a/b=c"), (3, "a/b=c")]),
        lambda df: df.distinct(),
        "2/nd",
    )
    assert_rows(notes.read(), [(1, "a/b=c"), (2, "other"), (3, "a/b=c")])
    assert_rows(before_df, [(1, "a/b=c"), (2, "other")])
    [unchanged_file] = set(before_df.inputFiles()) & set(notes.read().inputFiles())
    [stale_folder] = notes.stale_folders()
    assert "part=other" in unchanged_file
    assert "part=a" in stale_folder


def test_compacting_reopened_table_preserves_rows(spark, notes):
    with pytest.raises(FileNotFoundError):
        StoredTable.open(spark, notes.folder)
    for key in range(3):
        notes.append(make_df(spark, NOTES_SCHEMA, [(key, "a")]), f"batch-{key}")
    StoredTable.open(spark, notes.folder).compact()
    notes.append(make_df(spark, NOTES_SCHEMA, [(0, "a")]), "batch-0")
    assert_rows(notes.read(), [(key, "a") for key in range(3)])
    assert len(notes.read().inputFiles()) == 1


def test_merge_with_duplicate_key_fails_and_leaves_table_unchanged(spark, notes):
    df = make_df(spark, NOTES_SCHEMA, [(1, "a")])
    notes.append(df, "first")
    with pytest.raises(InvalidTableError):
        notes.merge(df, lambda combined_df: combined_df, "second", unique_by=["key"])
    assert_rows(notes.read(), [(1, "a")])


def test_replayed_delivery_returns_originally_inserted_rows(spark, notes):
    notes.append(make_df(spark, NOTES_SCHEMA, [(1, "a")]), "first")
    incoming_df = make_df(spark, NOTES_SCHEMA, [(1, "a"), (2, "a"), (2, "a")])
    for _ in range(2):
        assert_rows(notes.append_new(incoming_df, ["key"], "second"), [(2, "a")])
    assert_rows(notes.append_new(incoming_df, ["key"], "third"), [])
    assert_rows(notes.read(), [(1, "a"), (2, "a")])


def test_corrections_survive_failures_replays_and_out_of_order_delivery(
    spark, tmp_path
):
    def merge(delivery_id, *rows):
        input_dir = write_inputs(tmp_path / delivery_id, station_hours=rows)
        return deliveries.merge_station_hours(
            spark, input_dir, str(tmp_path), delivery=delivery_id
        )

    corrections = make_counter(at(), 0, at(days=2)), make_counter(
        at(hours=1), -1, at(days=2)
    )
    with stopped_before_commit("station_history"):
        merge("late", *corrections)
    merge("late", *corrections)
    history_df = merge(
        "early",
        make_counter(at(), 50, at(days=1)),
        make_counter(at(days=-90), 7, at(days=1)),
    )
    assert_rows(
        history_df, [(1, at(), 0, at(days=2)), (1, at(days=-90), 7, at(days=1))]
    )
    quarantine = deliveries.HourlyHistory.at(spark, str(tmp_path)).without_reading
    assert_rows(quarantine.read(), corrections[1:])


def test_calls_are_deduplicated_across_deliveries(spark, tmp_path):
    def merge(delivery_id, *rows):
        input_dir = write_inputs(tmp_path / delivery_id, connections=rows)
        return deliveries.merge_call_records(
            spark, input_dir, str(tmp_path), delivery=delivery_id
        )

    first = make_connection(1, at())
    shared = make_connection(2, at(days=1))
    late = make_connection(3, at(days=-1), seconds=-1)
    with stopped_before_commit("call_edges"):
        merge("monday", first, first, shared)
    merge("tuesday", shared, late)
    merge("monday", first, first, shared)
    assert_rows(
        merge("tuesday", shared, late), [(1, 2, 3, 20, at(days=-1), at(days=1))]
    )


def test_fact_files_are_ingested_exactly_once(spark, inbox, tmp_path):
    def run_ingest():
        return ingest.ingest_fact_files(spark, str(inbox), str(tmp_path))

    line = "2026-09-21 00:00:00.000,u,1,2,3"
    valid_row = (line, "ok", at(), "u", 1, 2, 3)
    invalid_row = ("", "bad_field_count", *[None] * 5)
    assert_rows(run_ingest(), [])
    (inbox / "a.csv").write_text(f"{FACT_HEADER}\n{line}\r\n\n{line}")
    with stopped_before_commit("gprs_quarantine"):
        run_ingest()
    assert_rows(run_ingest(), [valid_row, valid_row, invalid_row])
    (inbox / "b.csv").write_text(f"{line}\n")
    assert_rows(run_ingest(), [valid_row, valid_row, valid_row, invalid_row])
    pq.write_table(
        make_arrow_table("base_stations", [STATION]), tmp_path / "base_stations.parquet"
    )
    assert_rows(warehouse.station_load(spark, str(tmp_path)), [(8, 0.0, 0.0, 3, 1)])

    padded_line = "2026-09-21 23:59:59.999,v,01,2,003"
    (inbox / "c.csv").write_text(padded_line)
    backdate(inbox / "c.csv")
    assert (
        padded_line,
        "ok",
        at(days=1, milliseconds=-1),
        "v",
        1,
        2,
        3,
    ) in collect_sorted_rows(run_ingest())
    assert_rows(spark.sql("SELECT n_gprs, uniq_ident FROM bs_load"), [(4, 2)])
    preview_df = warehouse.catalog_preview(spark, str(tmp_path))
    assert_rows(preview_df.filter("listing = 'total'").select("gprs_rows"), [(4,)])


def test_connections_are_ingested_exactly_once(spark, inbox, tmp_path):
    def run_ingest():
        return ingest.ingest_connections(spark, str(inbox), str(tmp_path))

    first_batch = [
        make_connection(1, at()),
        make_connection(2, at(), imsi=None, kind="gsm"),
        make_connection(3, at(), kind=""),
    ]
    deliver_file(inbox, "connections", first_batch * 2)
    with stopped_before_commit("connection_quarantine"):
        run_ingest()
    deliver_file(
        inbox,
        "connections",
        [
            *first_batch,
            make_connection(4, at(), 5),
            make_connection(5, at(days=-99), seconds=-1),
        ],
    )
    assert_rows(
        run_ingest(),
        [
            (DAY, "GSM", "ok", 2, 2),
            (DAY, "gsm", "no_imsi", 1, 0),
            (DAY, "", "bad_type", 1, 1),
            (date(2026, 6, 14), "GSM", "negative_value", 1, 1),
        ],
    )
    assert_rows(
        call_graph.call_edges(spark, str(tmp_path)),
        [(1, 2, 1, 0, 10), (5, 2, 1, 0, 10)],
    )


@pytest.mark.parametrize("failing", ["counted_subscribers", "hourly_station_load"])
def test_subscribers_are_deduplicated_across_batches(spark, inbox, tmp_path, failing):
    tables_dir = write_inputs(
        tmp_path / "tables", base_stations=[(8, 0.0, 0.0, 1, 1, 1)]
    )

    def run_stream(*events):
        deliver_file(inbox, "gprs_data", [(ts, alias, 1, 1, 1) for ts, alias in events])
        return monitors.stream_station_load(
            spark, str(inbox), str(tmp_path), tables_dir=tables_dir
        )

    with stopped_before_commit(failing):
        run_stream((at(), "u"), (at(), "u"), (at(days=40), "u"))
    hourly_df = run_stream((at(minutes=59), "u"), (at(), ""))
    assert_rows(hourly_df, [(8, at(), 4, 2), (8, at(days=40), 1, 1)])


def test_corrections_are_rescored_and_stale_readings_are_ignored(
    spark, inbox, tmp_path
):
    history = [
        make_counter(at(weeks=-weeks_ago), 9, at()) for weeks_ago in range(1, 41)
    ]
    tables_dir = write_inputs(tmp_path / "tables", station_hours=history)

    def run_stream(*counters):
        deliver_file(inbox, "station_hours", counters)
        return monitors.stream_anomaly_scores(
            spark, str(inbox), str(tmp_path), tables_dir=tables_dir
        )

    with stopped_before_commit("live_scores"):
        run_stream(
            make_counter(at(), 500, at(hours=2)), make_counter(at(), 1, at(), station=2)
        )
    assert_rows(
        run_stream(make_counter(at(), 9, at(hours=3))), [(1, at(), 9, 0.0, 0.0)]
    )
    ignored_counters = make_counter(at(), 70, at(hours=1)), make_counter(
        at(), None, at(hours=9)
    )
    assert_rows(run_stream(*ignored_counters), [(1, at(), 9, 0.0, 0.0)])
    scores_df = run_stream(make_counter(at(weeks=1), 9, at(weeks=1)))
    assert_rows(scores_df, [(1, at(), 9, 0.0, 0.0), (1, at(weeks=1), 9, 0.0, 0.0)])


def test_late_position_updates_only_first_seen_timestamp(spark, inbox, tmp_path):
    for hour, cellid in [(5, 9), (5, 4), (1, 2), (7, None)]:
        deliver_file(
            inbox, "positions", [(1, at(hours=hour), 1, 1, cellid, None, None, at())]
        )
    latest_df = monitors.stream_last_positions(
        spark, str(inbox), str(tmp_path), files_per_batch=1
    )
    assert_rows(latest_df, [(1, at(hours=1), at(hours=5), 1, 1, 4)])

    files_before = set(latest_df.inputFiles())
    deliver_file(inbox, "positions", [seen(2, at(), 3)])
    monitors.stream_last_positions(spark, str(inbox), str(tmp_path))
    latest_df = monitors.last_positions(spark, str(tmp_path))
    assert_rows(latest_df.select("imsi", "cellid"), [(1, 4), (2, 3)])
    assert spark.read.parquet(*set(latest_df.inputFiles()) - files_before).count() == 1


def test_transaction_log_lookup_cost_is_constant(spark, tmp_path, monkeypatch):
    log = journal.TransactionLog(spark, str(tmp_path))
    exists_calls = []
    original_exists = journal.exists
    monkeypatch.setattr(
        journal,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    call_counts = []
    for batch_id in range(40):
        log.add(f"batch-{batch_id}", value=batch_id)
        exists_calls.clear()
        assert log.entry_of("batch-0")["value"] == 0 and log.entry_of("other") is None
        call_counts.append(len(exists_calls))
    assert call_counts[-1] == call_counts[2]
    monkeypatch.setattr(journal, "_last_seen", {})
    assert log.last()["value"] == 39


def test_repeated_appends_trigger_compaction(spark, notes, monkeypatch):
    monkeypatch.setattr(stored, "FOLDERS_PER_TIER", 2)
    for key in [*range(5), 0]:
        notes.append(make_df(spark, NOTES_SCHEMA, [(key, "a")]), f"batch-{key}")
    assert_rows(notes.read(), [(key, "a") for key in range(5)])
    assert len(notes.read().inputFiles()) == 2


def test_sql_view_reflects_stored_table_changes(spark, notes):
    spark.sql(
        f"CREATE OR REPLACE TEMP VIEW total AS SELECT count(*) AS n FROM {notes.sql_name()}"
    )
    notes.append(make_df(spark, NOTES_SCHEMA, [(1, "a")]), "first")
    assert_rows(spark.table("total"), [(1,)])


def test_micro_batches_and_jobs_clean_up_scratch_files(spark, inbox, tmp_path):
    scratch_files = []

    def materialize_and_track(df, *_):
        materialized_df = scratch.materialize(df)
        scratch_files.extend(
            Path(file.removeprefix("file:")) for file in materialized_df.inputFiles()
        )
        return materialized_df

    deliver_file(inbox, NOTES_SCHEMA, [(1, "a")])
    FileStreamSource(spark, str(inbox)).run(
        "notes", str(tmp_path), NOTES_SCHEMA, materialize_and_track
    )
    assert (
        scratch.run_with_scratch_cleanup(
            spark, lambda: materialize_and_track(spark.range(3))
        ).count()
        == 3
    )
    assert len(scratch_files) > 1 and not any(file.exists() for file in scratch_files)


def test_refresh_updates_catalog_and_only_affected_partitions(spark, inbox, tmp_path):
    facts = [(at(days=day), "u", 1, 2, 3) for day in (0, -1)]
    input_dir = write_inputs(tmp_path / "in", base_stations=[STATION], gprs_data=facts)
    warehouse_dir = str(tmp_path / "out")
    table_dir = tmp_path / "out" / "gprs_data.parquet"
    warehouse.warehouse_init(spark, input_dir, warehouse_dir, name="refreshed")
    assert_rows(spark.sql("SELECT n_gprs FROM refreshed.bs_load"), [(1,)])
    unaffected_files = set((table_dir / "utc_day=2026-09-20").iterdir())
    lines = [
        f"2026-09-{day} 0{hour}:00:00.000,v,1,2,3"
        for day in (21, 30)
        for hour in (2, 1)
    ]
    (inbox / "a.csv").write_text("\n".join([*lines, "junk"]))
    move_files = days.DayPartitionedTable._move_files

    def fail_after_first_partition(*args):
        move_files(*args)
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            days.DayPartitionedTable, "_move_files", fail_after_first_partition
        )
        warehouse.refresh_warehouse(spark, str(inbox), warehouse_dir, name="refreshed")
    for _ in range(2):
        warehouse.refresh_warehouse(spark, str(inbox), warehouse_dir, name="refreshed")
    assert_rows(spark.sql("SELECT n_gprs, uniq_ident FROM refreshed.bs_load"), [(3, 2)])
    assert spark.table("refreshed.gprs_data").count() == 6
    assert set((table_dir / "utc_day=2026-09-20").iterdir()) == unaffected_files
    timestamps = pq.read_table(table_dir / "utc_day=2026-09-30")["ts"].to_pylist()
    assert timestamps == [at(days=9, hours=1), at(days=9, hours=2)]
    with pytest.raises(ValueError, match="not the warehouse"):
        warehouse.refresh_warehouse(spark, str(inbox), input_dir, name="refreshed")


def test_events_and_counters_merge_into_one_history_for_scoring(spark, tmp_path):
    history = [
        make_counter(at(weeks=-weeks_ago), 9, at(), station=8)
        for weeks_ago in range(1, 43)
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        base_stations=[STATION],
        gprs_data=[
            (at(hours=hour), alias, 1, 2, 3) for hour in (0, 1) for alias in "uvw"
        ],
        station_hours=[*history, make_counter(at(hours=1), 1, at(), station=8)],
    )
    output_dir = tmp_path / "out"
    hourly_df = deliveries.merge_hourly_load(spark, input_dir, str(output_dir))
    assert_rows(hourly_df.select("hour_start", "x"), [(at(), 3), (at(hours=1), 3)])
    anomalies.station_anomaly_run(
        spark, input_dir, str(output_dir), week=at(weeks=-1).date()
    )
    scores_df = anomalies.station_anomaly_run(spark, input_dir, str(output_dir))
    expected = [("events", 3, 42, -6.0), ("counter", 1, 0, None)]
    assert_rows(scores_df.select("source", "x", "n_weeks", "delta"), expected)
    flagged = pq.read_table(
        output_dir / "surges_and_drops", columns=["hour_start", "flag"]
    )
    assert_rows(flagged, [(at(), "drop")])
    assert_rows(
        pq.read_table(output_dir / "station_scores", columns=["x"]), [(9,), (3,)]
    )
    assert_rows(
        pq.read_table(output_dir / "insufficient_history", columns=["x"]), [(1,)]
    )
    history_scores_df = anomalies.station_anomaly_scores(spark, str(output_dir))
    assert_rows(
        history_scores_df.select("x", "n_weeks", "delta"), [row[1:] for row in expected]
    )


def test_graph_jobs_read_stored_daily_aggregates_by_date_range(spark, tmp_path):
    calls = make_connections((1, at(), 2), (2, at(), 3), (3, at(days=1), 1))
    output_dir, files = str(tmp_path / "out"), []
    for delivery_id, rows in (("monday", calls[:2]), ("tuesday", calls[2:])):
        input_dir = write_inputs(tmp_path / delivery_id, connections=rows)
        files.append(
            deliveries.merge_call_records(
                spark, input_dir, output_dir, delivery=delivery_id
            ).inputFiles()
        )
    assert set(files[0]) < set(files[1])
    assert_rows(call_graph.call_cycles(spark, output_dir), [(1, "1>2>3", 3)])
    monday_df = deliveries.StoredCallGraph.at(spark, output_dir).read(end=at(days=1))
    assert_rows(monday_df.select("src", "dst"), [(1, 2), (2, 3)])
    assert "PartitionFilters: [isnotnull(utc_day" in get_physical_plan(monday_df)
    with pytest.raises(ValueError, match="by UTC day"):
        call_graph.call_cycles(spark, output_dir, start=at(hours=1))


def test_stored_graph_report_matches_reference_sql(spark, data_dir, tmp_path):
    deliveries.merge_call_records(spark, data_dir, str(tmp_path), delivery="all")
    report_df = call_graph.stored_graph_report(
        spark, str(tmp_path), start=DAY, end=at(days=4)
    )
    assert (
        assert_matches_sql(report_df, call_graph_sql.STORED_GRAPH_REPORT_SQL, data_dir)
        > 0
    )
