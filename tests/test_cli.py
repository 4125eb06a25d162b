"""Tests for running jobs on local files through the CLI."""

import pytest

from paysieve import cli
from paysieve.models.store import save_model
from paysieve.sources.tables import CALLS_SCHEMA
from paysieve.streaming.metrics import hourly_table
from tests.helpers import (
    amount_model,
    assert_same_rows,
    timestamp_at,
    read_json_lines,
    append_parquet_file,
    read_stored_rows,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a scoring command on ``tmp_path / 'input'`` and returns the output directory."""
    save_model(amount_model(spark), str(tmp_path / "model"))
    (tmp_path / "input").mkdir()

    def run_command(command):
        cli.main(
            [
                command,
                *(str(tmp_path / subdir) for subdir in ("input", "model", "output")),
            ]
        )
        return tmp_path / "output"

    return run_command


def read_responses(output_dir):
    for row in read_json_lines(output_dir / "answers.jsonl"):
        yield row["file_name"].rpartition("/")[2], row["line_no"], row[
            "TransactionID"
        ], row["fraud"]


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    assert "train_from_raw_files" in parser.format_help()
    for command in cli.discover_commands():
        with pytest.raises(SystemExit):
            parser.parse_args([command, "--help"])
        assert f"paysieve {command}" in capsys.readouterr().out


def test_report_accepts_options_and_writes_result(spark, tables, tmp_path):
    cli.main(
        [
            "null_filter",
            tables,
            "--column",
            "DeviceType",
            "--result",
            f"{tmp_path}/result.parquet",
        ]
    )
    assert {row["DeviceType"] for row in read_stored_rows(tmp_path, "result")} == {None}


def test_rescoring_overwrites_predictions(spark, tmp_path, run):
    for txn_id in (1, 2):
        append_parquet_file(
            spark,
            tmp_path / "input",
            [("x", 150.0, txn_id)],
            "note string, ` TransactionAmt` double, TransactionID int",
        )
        output_dir = run("score_parquet")
    predictions_df = spark.read.parquet(f"{output_dir}/predictions.parquet")
    assert_same_rows(predictions_df.drop("fraud_probability"), [(1, 1.0), (2, 1.0)])
    assert spark.read.csv(f"{output_dir}/predictions.csv", header=True).count() == 2


def test_scores_csv_files_using_per_file_headers(tmp_path, run):
    (tmp_path / "input" / "a.csv").write_text(
        "\r\nTransactionAmt,TransactionID\r\n150,1\r\nmuch,2\r\n,\r\n"
    )
    (tmp_path / "input" / "b.csv").write_text('TransactionID,note\n3,"a, b"')
    output_dir = run("score_csv_files")
    assert_same_rows(
        read_responses(output_dir),
        [("a.csv", 3, 1, True), ("a.csv", 5, None, True), ("b.csv", 2, 3, False)],
    )
    assert [row["line_text"] for row in read_stored_rows(output_dir, "rejected")] == [
        "much,2"
    ]
    assert sorted(row["n_rows"] for row in read_stored_rows(output_dir, "summary")) == [
        1,
        2,
    ]


def test_json_lines_are_scored(tmp_path, run):
    (tmp_path / "input" / "a.jsonl").write_text(
        '{"TransactionID": 1, "TransactionAmt": 150}\n\n{\n{}\n'
    )
    output_dir = run("score_json_files")
    assert_same_rows(
        read_responses(output_dir), [("a.jsonl", 1, 1, True), ("a.jsonl", 4, 0, False)]
    )
    assert [
        (row["line_no"], row["reason"])
        for row in read_stored_rows(output_dir, "rejected")
    ] == [(3, "malformed")]


def test_log_files_are_parsed(spark, tmp_path):
    # Synthetic log: an error entry followed by a one-line stack trace.
    (tmp_path / "service.log").write_text(
        "2025-01-07 00:14:52,332 - ERROR - /p ERROR: no\n\tat step\n"
    )
    cli.main(["parse_log_files", str(tmp_path / "service.log"), str(tmp_path)])
    assert [
        (row["line_no"], row["error_text"])
        for row in read_stored_rows(tmp_path, "entries")
    ] == [(1, "no")]
    assert [
        (row["line_no"], row["line_text"])
        for row in read_stored_rows(tmp_path, "other_lines")
    ] == [(2, "\tat step")]


def test_stream_processes_available_data_and_terminates(spark, tmp_path):
    append_parquet_file(
        spark, tmp_path / "calls", [(1, timestamp_at(0), "/metrics", 0.5)], CALLS_SCHEMA
    )
    cli.main(
        [
            "start_hourly_traffic",
            *(str(tmp_path / subdir) for subdir in ("calls", "output", "checkpoint")),
        ]
    )
    assert hourly_table(spark, str(tmp_path / "output")).read().first().n_calls == 1
