"""Tests for API call metrics and service log parsing."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime

from paysieve.operators import monitoring, service_log
from paysieve.plans import ledgers, service
from paysieve.sources.tables import CALLS_SCHEMA, create_small_df
from tests.helpers import NAN, assert_same_rows, timestamp_at, read_stored_rows

LOG_SCHEMA = "file_id bigint, line_no bigint, line_text string"
LOG_LINE_PREFIX = "2025-03-09 02:30:00,250 - INFO - "


def test_histogram_bounds_are_inclusive_and_counts_cumulative(spark):
    scored = create_small_df(
        spark, [(0.0,), (0.1,), (0.5,), (1.0,), (None,)], "fraud_probability double"
    )
    assert [row.n_at_most for row in monitoring.score_totals(scored).collect()] == [
        1,
        2,
        2,
        3,
        3,
        3,
        4,
        4,
    ]
    calls = create_small_df(
        spark,
        [
            (n, timestamp_at(0), None, x)
            for n, x in enumerate([-1.0, 1.0, 3.0, NAN, None])
        ],
        CALLS_SCHEMA,
    )
    expected = [(None, "1.0", 2, 5, 3, 3.0), (None, "+Inf", 3, 5, 3, 3.0)]
    assert_same_rows(monitoring.endpoint_totals(calls, bounds=[1]), expected)


def test_poll_includes_call_finishing_exactly_at_poll_time(spark):
    calls = [
        (1, timestamp_at(0), "/", None),
        (2, timestamp_at(0.000001), "/", 1.0),
        (3, timestamp_at(5), "/", NAN),
        (4, timestamp_at(3600), "/", -3.0),
    ]
    history = monitoring.poll_history(create_small_df(spark, calls, CALLS_SCHEMA))
    assert_same_rows(
        history,
        [
            ("/", timestamp_at(0), 1, 1, 0.0),
            ("/", timestamp_at(5), 2, 3, 1.0),
            ("/", timestamp_at(3600), 1, 4, -2.0),
        ],
    )


def test_hourly_window_includes_start_and_excludes_end(spark):
    calls = [
        (1, timestamp_at(0), "/metrics", 1.0),
        (2, timestamp_at(3599.999999), "/metrics", 2.0),
        (3, timestamp_at(3600), "/Metrics", NAN),
    ]
    hourly_df = monitoring.hourly_totals(create_small_df(spark, calls, CALLS_SCHEMA))
    assert_same_rows(
        hourly_df,
        [
            (timestamp_at(0), "/metrics", 2, 1, 1.5, 2.0),
            (timestamp_at(3600), "other", 1, 0, None, None),
        ],
    )


def test_latency_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    latencies_by_group = defaultdict(list)
    for call in read_stored_rows(tables, "api_calls"):
        if call["latency_s"] is not None and not math.isnan(call["latency_s"]):
            route = (
                call["endpoint"] if call["endpoint"] in monitoring.ROUTES else "other"
            )
            latencies_by_group[call["finished_at"].date(), route].append(
                call["latency_s"]
            )
    actual = service.latency_quantiles(spark, tables).collect()
    assert len(actual) == len(latencies_by_group)
    for row in actual:
        values = sorted(latencies_by_group[row.call_date, row.route])
        assert (row.n_timed, row.max_latency) == (len(values), values[-1])
        for quantile, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.001 * len(values) + 1
                for rank in ranks
            )


def test_late_arriving_call_record_updates_audit_row(spark, tmp_path):
    predictions = create_small_df(
        spark,
        [(1, timestamp_at(0), 7, 0.50004, True, None)],
        "request_id bigint, received_at timestamp_ntz, TransactionID bigint, fraud_probability double, "
        "fraud boolean, reason string",
    )
    table = ledgers.audit_table(spark, str(tmp_path))
    for calls in ([], [(1, timestamp_at(2), "/other", -0.0125)], []):
        table.upsert(
            monitoring.build_audit_rows(
                predictions, create_small_df(spark, calls, CALLS_SCHEMA)
            )
        )
    assert_same_rows(
        table.read(),
        [
            (
                1,
                timestamp_at(2),
                "INFO",
                "/predict_single",
                -0.013,
                7,
                0.5,
                True,
                None,
                True,
            )
        ],
    )


def test_log_message_classification_requires_full_match(spark):
    # Synthetic test data: log lines, some deliberately malformed.
    expected_kinds = {
        LOG_LINE_PREFIX + "Endpoint=/, Latency=-0.5s": "call",
        LOG_LINE_PREFIX + "Endpoint=/, Latency=0.5s\n": "other",
        LOG_LINE_PREFIX + "Endpoint=/a b, Latency=0.5s": "other",
        LOG_LINE_PREFIX + "Endpoint=/, Latency=1s": "other",
        LOG_LINE_PREFIX
        + f"Endpoint=/p, Latency=0.5s, TransactionID={'9' * 18}, FraudProb=0.9, Fraud=True": "single",
        LOG_LINE_PREFIX
        + f"Endpoint=/p, Latency=0.5s, TransactionID={'9' * 19}, FraudProb=0.9, Fraud=True": "other",
        LOG_LINE_PREFIX
        + "Endpoint=/p, Latency=0.5s, Rows=2, FraudProbRange=(0.1, 0.2), SampleIDs=[]]": "batch",
        LOG_LINE_PREFIX + "/p ERROR: ": "error",
        LOG_LINE_PREFIX + "/p ERROR: a - B - \u2028c ": "error",
        LOG_LINE_PREFIX + "/p ERROR:": "other",
        LOG_LINE_PREFIX: "other",
        LOG_LINE_PREFIX.rstrip(): None,
        LOG_LINE_PREFIX.lower(): None,
        LOG_LINE_PREFIX.replace("03-09", "02-29"): None,
        LOG_LINE_PREFIX.replace("02:30:00", "24:00:00"): None,
        LOG_LINE_PREFIX.replace("02:30:00", "23:59:60"): None,
        "": None,
        None: None,
    }
    parsed = service_log.parse_lines(
        create_small_df(
            spark, [(1, n, text) for n, text in enumerate(expected_kinds)], LOG_SCHEMA
        )
    )
    assert_same_rows(parsed.select("line_text", "kind"), expected_kinds.items())
    logged_at = datetime(2025, 3, 9, 2, 30, 0, 250000)
    errors = parsed.where("kind = 'error'").select(
        "logged_at", "endpoint", "error_text", "latency_s"
    )
    assert_same_rows(
        errors,
        [(logged_at, "/p", "", None), (logged_at, "/p", "a - B - \u2028c ", None)],
    )


def test_stack_traces_span_chunks_and_line_gaps_but_not_files(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(service_log, "LINES_PER_STRETCH", 7)
    rng = random.Random(11)
    lines, trace_lengths = [], {}
    # Synthetic test data: log files with random entries, errors and stack trace lines.
    for file_id, size in enumerate((900, 40, 1, 40)):
        current_error = None
        for line_no in sorted(rng.sample(range(2 * size), size)):
            line_id = f"{file_id}/{line_no}"
            text = rng.choice(
                [
                    LOG_LINE_PREFIX,
                    LOG_LINE_PREFIX,
                    f"{LOG_LINE_PREFIX}/p ERROR: {line_id}",
                    None,
                    "",
                    "\tat step",
                    "\tat step",
                ]
            )
            lines += [(file_id, line_no, text)] * rng.choice((1, 1, 2))
            if text and text.startswith(LOG_LINE_PREFIX):
                current_error = line_id if text != LOG_LINE_PREFIX else None
                trace_lengths[current_error] = 0
            elif current_error:
                trace_lengths[current_error] += 1
    errors = service_log.errors_with_traces(
        service_log.parse_lines(create_small_df(spark, lines, LOG_SCHEMA))
    )
    assert_same_rows(
        errors.select("error_text", "trace_lines"),
        [trace for trace in trace_lengths.items() if trace[0]],
    )
