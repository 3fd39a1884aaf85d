"""Tests for jobs that write multiple tables and for the CLI that runs them."""

import subprocess
import sys
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cellweave import cli
from cellweave.plans import call_graph, reviews, warehouse_sql
from tests.records import make_connections, seen
from tests.support import (
    assert_rows,
    assert_same_table,
    at,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)


def test_graph_reports_write_output_tables(spark, tmp_path):
    edges = [(3, 1), (1, 2), (2, 3), (2, 1), (3, 4)]
    input_dir = write_inputs(
        tmp_path / "in",
        connections=make_connections(
            *((src, at(), dst) for src, dst in edges), (5, at(), "web")
        ),
        graph_anchors=[(1, "source"), (4, "source"), (4, "landmark"), (9, "landmark")],
    )
    call_graph.call_paths_report(spark, input_dir, str(tmp_path))
    call_graph.call_structure_report(spark, input_dir, str(tmp_path))
    call_graph.call_communities_report(spark, input_dir, str(tmp_path))
    expected_tables = {
        "shortest_paths": [(1, 4, 3, [1, 2, 3, 4]), (4, 4, 0, [4])],
        "mutual_pairs": [(1, 2)],
        "cycles": [(1, [1, 2]), (1, [1, 2, 3])],
        "core_numbers": [(1, 2), (2, 2), (3, 2), (4, 1), (5, 0)],
        "component_members": [(1, 1), (1, 2), (1, 3), (1, 4), (5, 5)],
    }
    for name, rows in expected_tables.items():
        assert_rows(pq.read_table(tmp_path / name), rows)
    members_in_file_order = pq.read_table(
        tmp_path / "strong_component_members"
    ).to_pydict()
    assert members_in_file_order == {
        "strong_component": [1, 1, 1, 4, 5],
        "id": [1, 2, 3, 4, 5],
    }


def test_subscriber_summary_writes_details_only_for_watchlist(spark, tmp_path):
    watchlisted = 1
    contact = 2
    co_traveller = 3
    inactive = 4
    shared_visits = [(at(hours=12), 1), (at(days=1, hours=23), 2)]
    input_dir = write_inputs(
        tmp_path / "in",
        watchlist=[
            (1, watchlisted, at(), None),
            (2, watchlisted, at(), ""),
            (3, inactive, at(), None),
        ],
        connections=make_connections(
            (watchlisted, at(), contact),
            (contact, at(days=1), watchlisted),
            (contact, at(), co_traveller),
            (co_traveller, at(), contact),
            (watchlisted, at(days=-1), "web"),
            (watchlisted, at(days=2), "web", 7),
            *((imsi, at(), "mail") for imsi in range(10, 34)),
        ),
        positions=[
            seen(watchlisted, at(hours=-1), 5),
            *(
                seen(imsi, *visit)
                for imsi in (watchlisted, co_traveller)
                for visit in shared_visits
            ),
        ],
    )
    assert_rows(
        reviews.subscriber_summary(spark, input_dir, str(tmp_path)),
        [
            (watchlisted, 1, 1, 2, 2, "1:1:1", 0, 1, 1, 0, 1),
            (inactive, 0, 0, 0, 0, None, 0, 0, 0, 0, 0),
        ],
    )
    details_dir = tmp_path / "week=2026-09-21"
    assert_rows(
        pq.read_table(details_dir / "companions"),
        [(watchlisted, co_traveller, 2, 2, 2)],
    )
    assert_rows(
        pq.read_table(details_dir / "mutual_ties"),
        [(watchlisted, watchlisted, contact, 0, 1, 180)],
    )
    assert_rows(
        pq.read_table(details_dir / "apn_profile"),
        [(watchlisted, "web", 1, 1, 0.04, True)],
    )
    ranks = pq.read_table(details_dir / "circle_ranks", columns=["ego", "id", "degree"])
    assert_rows(
        ranks,
        [
            (watchlisted, watchlisted, 1),
            (watchlisted, contact, 1),
            (inactive, inactive, 0),
        ],
    )
    places = pq.read_table(
        details_dir / "place_clusters", columns=["imsi", "spot_kind"]
    )
    assert_rows(places, [(watchlisted, "noise")] * 2)
    assert_rows(pq.read_table(details_dir / "gsm_records", columns=["conn_id"]), [(0,)])


def test_daily_review_detects_injected_cases_and_ignores_near_misses(spark, tmp_path):
    (
        hub,
        dialer,
        below_threshold,
        scanner,
        heavy_user,
        watchlisted,
        contact,
        old_sim,
        new_sim,
        returning_sim,
    ) = range(1, 11)
    noon = at(hours=12)
    input_dir = write_inputs(
        tmp_path / "in",
        watchlist=[(1, watchlisted, at(), None)],
        base_stations=[(cell, float(cell), 0.0, 1, 1, cell) for cell in (1, 6)],
        zones=[(77, "harbour", 1, 6.0, 0.0, 1.0)],
        connections=make_connections(
            *((caller, noon, hub) for caller in range(100, 140)),
            (100, noon, 101),
            *((dialer, noon, peer) for peer in range(200, 210)),
            *((below_threshold, noon, peer) for peer in range(300, 309)),
            (below_threshold, at(days=1), 309),
            *((scanner, noon, apn) for apn in "abcde"),
            *((below_threshold, noon, apn) for apn in "abcd"),
            *(
                (heavy_user, at(days=-days_ago), "web", 99 if days_ago else 9999)
                for days_ago in range(8)
            ),
            (watchlisted, noon, contact),
            (contact, noon, watchlisted),
        ),
        positions=[
            *(
                seen(imsi, at(days=-cell, hours=12), cell)
                for imsi in (watchlisted, contact)
                for cell in range(1, 6)
            ),
            seen(watchlisted, at(hours=11), 1),
            seen(watchlisted, noon, 6),
            *(seen(old_sim, at(days=-3), cell) for cell in (8, 9)),
            *(
                seen(imsi, at(), cell)
                for imsi in (new_sim, returning_sim)
                for cell in (8, 9)
            ),
            seen(returning_sim, at(days=-40, hours=12), 7),
        ],
    )
    result = collect_sorted_rows(
        reviews.daily_network_review(spark, input_dir, str(tmp_path))
    )
    findings = {(finding, subject): measure for _, finding, subject, measure in result}
    assert findings.pop(("hub_pagerank", str(hub))) > reviews.HUB_PAGERANK_THRESHOLD
    assert findings == {
        ("star_degree", str(dialer)): 10,
        ("gateway_scan_hours", str(scanner)): 1,
        ("odd_volume_score", str(heavy_user)): pytest.approx(92.1034),
        ("watched_teleports", str(watchlisted)): 1,
        ("watched_unusual_origins", str(watchlisted)): 1,
        ("watched_circle_ties", str(watchlisted)): 1,
        ("watched_companions", str(watchlisted)): 1,
        ("zone_visitors", "77"): 1,
        ("changed_number_jaccard", f"{old_sim}>{new_sim}"): 1,
        ("changed_number_jaccard", f"{returning_sim}>{new_sim}"): 1,
        **{("crowded_cell_subscribers", f"1:1:{cell}"): 1 for cell in (1, 6)},
        **{("crowded_cell_subscribers", f"1:1:{cell}"): 2 for cell in (8, 9)},
    }


def test_cli_derives_options_from_job_parameters():
    command = "load_station_days --input a --output b --start 2026-01-02 --conf k=v=w --master yarn"
    args = cli.parse_arguments(command.split())
    assert (args.data_dir, args.output_dir, args.master) == ("a", "b", "yarn")
    assert (args.start, args.end) == (date(2026, 1, 2), None)
    assert args.conf == [("k", "v=w")]
    assert cli.parse_arguments(["catalog_preview"]).data_dir is None
    with pytest.raises(SystemExit):
        cli.parse_arguments("merge_call_records --input a --output b".split())


def test_cli_parses_durations_and_latitudes():
    args = cli.parse_arguments(
        "session_teleports --input a --ttl 1.5h --plane -60".split()
    )
    assert args.ttl == timedelta(minutes=90) and "start" not in args
    assert args.plane.km_per_lon == pytest.approx(args.plane.km_per_lat / 2)


def test_every_job_has_help_and_is_listed_in_readme(capsys):
    readme = Path(cli.__file__).parents[1].joinpath("README.md").read_text()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            cli.parse_arguments([name, "--help"])
        assert "--master" in capsys.readouterr().out
        assert f"`{name}`" in readme


def test_cli_prints_result_when_output_is_omitted(spark, tiny_dir, capsys):
    cli.run(
        spark,
        cli.parse_arguments(["geohash_density", "--input", tiny_dir, "--rows", "2"]),
    )
    assert "only showing top 2" in capsys.readouterr().out
    argv = [
        "geohash_density",
        "--input",
        tiny_dir,
        "--rows",
        "2",
        "--end",
        "2000-01-01",
    ]
    cli.run(spark, cli.parse_arguments(argv))
    stdout = capsys.readouterr().out
    assert "n_subscribers" in stdout and "only showing" not in stdout


def test_cli_runs_as_python_module(tiny_dir, tmp_path):
    command = [
        sys.executable,
        "-m",
        "cellweave",
        "station_load",
        "--master",
        "local[2]",
    ]
    command += ["--input", tiny_dir, "--output", str(tmp_path), "--start", "2026-09-21"]
    command += ["--conf", f"spark.sql.warehouse.dir={tmp_path / 'catalog'}"]
    subprocess.run(command, check=True, cwd=Path(cli.__file__).parents[1], timeout=300)
    actual = pq.read_table(tmp_path / "station_load")
    assert_same_table(actual, run_sql(warehouse_sql.STATION_LOAD_SQL, tiny_dir))
