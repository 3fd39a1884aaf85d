"""Tests for file formats, raw line parsing and scratch storage."""

import gzip
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from cellweave.operators.lines import FACT_HEADER, parse_fact_lines
from cellweave.plans import exchange
from cellweave.sources import files, scratch
from tests.support import assert_rows, at, make_df, settings, write_inputs

# Synthetic APN names that cover CSV quoting, escaping and encoding edge cases.
EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        " padded ",
        "\t",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "\\",
        'a\\"b',
        "\\N",
        "null",
    ),
    *(
        "two\nlines",
        "\n",
        "two\r\nlines",
        "lone\rreturn",
        "\r",
        "#note",
        "nul\0byte",
        "\ufeffmark",
    ),
    *("apn", "сеть🙂", "x" * 100_000),
]


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    rows = [
        (
            i,
            2**63 - 1,
            at(microseconds=i),
            "GPRS",
            "pdp",
            None,
            apn,
            -1,
            2**40,
            at(days=-30_000),
        )
        for i, apn in enumerate(EDGE_CASE_NAMES)
    ] * 2
    inputs = write_inputs(tmp_path / "in", connections=rows)
    exchange.csv_round_trip(spark, inputs, str(tmp_path))
    assert_rows(exchange.csv_round_trip(spark, inputs, str(tmp_path)), rows)
    untyped = files.read_csv(spark, str(tmp_path / "connections_csv"))
    assert {dtype for _, dtype in untyped.dtypes} == {"string"}


def test_publish_overwrites_the_configured_target(spark, tiny_dir, tmp_path, caplog):
    spark.range(3).write.parquet(str(tmp_path / "zones.parquet"))
    with settings(spark, {exchange.PUBLISH_SETTING: tmp_path.as_uri()}):
        with caplog.at_level("INFO", "cellweave"):
            exchange.publish_parquet(spark, tiny_dir, table="zones")
    published = files.read_parquet(spark, str(tmp_path / "zones.parquet"))
    assert published.count() == published.select("zone_id").dropna().count() > 3
    assert f"published {published.count()} rows" in caplog.text


def test_read_failure_is_logged_with_path(spark, tmp_path, caplog):
    with pytest.raises(AnalysisException):
        files.read_parquet(spark, str(tmp_path / "absent"))
    assert f"could not read {tmp_path}/absent" in caplog.text


def test_audit_handles_gzip_and_mixed_line_endings(spark, tmp_path):
    content = "héad\n\nrow\r\nrow\r🙂 \n".encode()
    (tmp_path / "a.txt").write_bytes(content)
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(content))
    assert_rows(
        exchange.audit_text_files(spark, str(tmp_path)),
        [(f"file:{tmp_path / name}", 5, 1, 4, 12, 4) for name in ("a.txt", "b.txt.gz")],
    )


def test_malformed_lines_report_first_validation_error(spark):
    time = "2026-09-21 18:04:05.123"
    # Synthetic, deliberately malformed lines, keyed by expected status.
    bad_lines = {
        "bad_field_count": [
            "",
            f"{time},u,1,2",
            f"{time},u,1,2,3,",
            f'{time},"u,v",1,2,3',
        ],
        "bad_time": [
            f"{FACT_HEADER} ",
            *(
                f"{bad_time},,x,2,3"
                for bad_time in (
                    *("2026-02-30 00:00:00.000", "2026-09-21 24:00:00.000", ""),
                    *("2026-09-21 18:04:60.000", "2026-9-21 18:04:05.123", f" {time}"),
                    *(
                        "0000-01-01 00:00:00.000",
                        time[:-1],
                        f"{time}4",
                        f"{time}\u2028",
                    ),
                )
            ),
        ],
        "no_identificator": [f"{time},,x,2,3"],
        "bad_cell": [
            f"{time},u,1,2,{n}" for n in ("", "-3", "+3", "3 ", "3.0", "٣", "9" * 19)
        ],
    }
    valid_line = f'{time}, "u" ,007,0,{"9" * 18}'
    expected = [
        (line, status, *[None] * 5)
        for status in bad_lines
        for line in bad_lines[status]
    ]
    expected_ts = at(hours=18, minutes=4, seconds=5.123)
    expected += [(valid_line, "ok", expected_ts, ' "u" ', 7, 0, 10**18 - 1)] * 2
    lines = make_df(
        spark, "line_text string", [(FACT_HEADER,), *(row[:1] for row in expected)]
    )
    assert_rows(parse_fact_lines(lines), expected)


def test_snapshots_are_stored_in_checkpoint_dir_until_discarded(spark):
    snapshot = scratch.snapshot(spark.range(5))
    path = Path(urlparse(snapshot.rows.inputFiles()[0]).path)
    assert snapshot.measure == snapshot.rows.count() == 5
    assert path.is_relative_to(spark.conf.get(scratch.CHECKPOINT_DIR_SETTING))
    snapshot.discard()
    assert not path.parent.exists()
    assert path.parent.parent.exists()


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_shared_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))
