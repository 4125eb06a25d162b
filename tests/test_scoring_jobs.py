"""Compare the request and upload scoring jobs with pure-Python reference parsing and tree traversal."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from math import isnan

import pytest

from paysieve.fields import FIELD_NAMES, RECORD_FIELDS, UPLOAD_FIELDS, override_defaults
from paysieve.plans import intake, ledgers, scoring
from paysieve.streaming import feedback, metrics
from paysieve.streaming import scoring as stream_scoring
from tests.brute_force import (
    distinct_requests,
    left_join,
    parse_body,
    parse_upload,
    record_responses,
    upload_responses,
)
from tests.helpers import assert_same_rows, read_json_lines, read_stored_rows


@pytest.fixture(scope="module")
def requests(tables):
    return distinct_requests(read_stored_rows(tables, "score_requests"))


@pytest.fixture(scope="module")
def uploads(tables):
    return distinct_requests(read_stored_rows(tables, "batch_uploads"))


@pytest.fixture(scope="module")
def records(requests, walker):
    return record_responses(requests, walker)


@pytest.fixture(scope="module")
def arrivals(tables, walker):
    return record_responses(read_stored_rows(tables, "score_requests"), walker)


@pytest.fixture(scope="module")
def lines(uploads, walker):
    return upload_responses(uploads, walker)


@pytest.fixture(scope="module")
def summaries(uploads, lines):
    expected = []
    for upload in uploads:
        scores = [
            probability for source, _, (_, probability, _) in lines if source is upload
        ]
        counts = (
            len(scores),
            len(list(parse_upload(upload["content"]))) - len(scores),
            sum(p > 0.5 for p in scores),
        )
        score_range = min(scores, default=None), max(scores, default=None)
        expected.append(
            (upload["request_id"], upload["file_name"], *counts, *score_range)
        )
    return expected


def round_half_up(value, places):
    if value is None or isnan(value):
        return None
    return float(Decimal(repr(value)).quantize(Decimal(10) ** -places, ROUND_HALF_UP))


def test_score_records(spark, tables, requests, records, tmp_path):
    expected = [(request["request_id"], *response) for request, response in records]
    assert_same_rows(scoring.score_records(spark, tables, str(tmp_path)), expected)
    assert_same_rows(
        [response.values() for response in read_json_lines(tmp_path / "answers.jsonl")],
        expected,
    )
    assert len(read_stored_rows(tmp_path, "rejected")) == len(requests) - len(records)


def test_score_csv_batch(spark, tables, lines, summaries, tmp_path):
    expected = [
        (upload["request_id"], line_no, *response)
        for upload, line_no, response in lines
    ]
    assert_same_rows(scoring.score_csv_batch(spark, tables, str(tmp_path)), expected)
    assert_same_rows(
        [response.values() for response in read_json_lines(tmp_path / "answers.jsonl")],
        expected,
    )
    assert_same_rows(
        [row.values() for row in read_stored_rows(tmp_path, "summary")], summaries
    )
    assert len(read_stored_rows(tmp_path, "rejected")) == sum(
        summary[3] for summary in summaries
    )


def test_batch_summary(spark, tables, summaries):
    assert_same_rows(intake.batch_summary(spark, tables), summaries)


def test_default_preset_gap(spark, tables, records, walker):
    upload_preset = override_defaults(RECORD_FIELDS, UPLOAD_FIELDS)
    expected = []
    for request, (_, probability, flag) in records:
        body = parse_body(request["body"])
        _, upload_probability, upload_flag = walker.answer(body.complete(upload_preset))
        n_missing = len(set(FIELD_NAMES) - set(body.values))
        expected.append(
            (
                request["request_id"],
                n_missing,
                probability,
                upload_probability,
                flag != upload_flag,
            )
        )
    assert_same_rows(intake.default_preset_gap(spark, tables), expected)


def test_online_offline_gap(spark, tables, records, walker):
    offline_scores = defaultdict(list)
    for row in left_join(
        read_stored_rows(tables, "test_transaction"),
        read_stored_rows(tables, "test_identity"),
    ):
        offline_scores[row["TransactionID"]].append(walker.probability(row))
    outcomes = {
        (True, True): "both",
        (True, False): "online_only",
        (False, True): "offline_only",
    }
    expected = []
    for request, (key, online_score, flag) in records:
        max_offline_score = max(offline_scores[key], default=None) if key else None
        outcome = (
            "unmatched"
            if max_offline_score is None
            else outcomes.get((flag, max_offline_score > 0.5), "neither")
        )
        expected.append(
            (request["request_id"], key, online_score, max_offline_score, outcome)
        )
    assert_same_rows(intake.online_offline_gap(spark, tables), expected)


def test_retry_consistency(spark, tables, records, lines):
    scores_by_key = defaultdict(list)
    for *_, (key, probability, _) in records + lines:
        scores_by_key[key].append(probability)
    expected = [
        (
            key,
            len(scores),
            sum(p > 0.5 for p in scores),
            min(scores),
            max(scores),
            min(scores) <= 0.5 < max(scores),
        )
        for key, scores in scores_by_key.items()
        if key and len(scores) > 1
    ]
    assert_same_rows(intake.retry_consistency(spark, tables), expected)


def test_unseen_live_categories(spark, tables, records, walker):
    known_categories = defaultdict(set)
    for slot in walker.slots.values():
        known_categories[slot["column_name"]].add(slot["category"])
    timestamps_by_category = defaultdict(list)
    for request, _ in records:
        for name, value in parse_body(request["body"]).values.items():
            if (
                name in known_categories
                and isinstance(value, str)
                and value not in known_categories[name]
            ):
                timestamps_by_category[name, value].append(request["received_at"])
    expected = [
        (*key, len(timestamps), min(timestamps))
        for key, timestamps in timestamps_by_category.items()
    ]
    assert_same_rows(intake.unseen_live_categories(spark, tables), expected)


def test_audit_records_is_idempotent(spark, tables, requests, records, tmp_path):
    calls = {call["request_id"]: call for call in read_stored_rows(tables, "api_calls")}
    responses = {request["request_id"]: response for request, response in records}
    expected = []
    for request in requests:
        call = calls.get(
            request["request_id"],
            {"finished_at": request["received_at"], "latency_s": None},
        )
        key, probability, flag = responses.get(
            request["request_id"], (None, None, None)
        )
        reason = parse_body(request["body"]).reason
        call_fields = (
            call["finished_at"],
            "ERROR" if reason else "INFO",
            "/predict_single",
            round_half_up(call["latency_s"], 3),
        )
        expected.append(
            (
                request["request_id"],
                *call_fields,
                key,
                round_half_up(probability, 4),
                flag,
                reason,
            )
        )
    for _ in range(2):
        assert_same_rows(ledgers.audit_records(spark, tables, str(tmp_path)), expected)


def test_upsert_latest_scores(spark, tables, records, lines):
    responses = [("record", request, 0, response) for request, response in records] + [
        ("upload", *line) for line in lines
    ]
    responses.sort(
        key=lambda entry: (entry[1]["received_at"], entry[1]["request_id"], entry[2])
    )
    latest_by_key = {
        key: (
            key,
            origin,
            request["request_id"],
            line_no,
            request["received_at"],
            probability,
            flag,
        )
        for origin, request, line_no, (key, probability, flag) in responses
        if key
    }
    assert_same_rows(
        ledgers.upsert_latest_scores(spark, tables), latest_by_key.values()
    )


def test_score_stream(spark, tables, arrivals):
    expected = [
        (request["request_id"], request["received_at"], *response)
        for request, response in arrivals
    ]
    assert_same_rows(stream_scoring.score_stream(spark, tables), expected)


def test_score_upload_stream(spark, tables, lines):
    expected = [
        (upload["request_id"], line_no, upload["received_at"], *response)
        for upload, line_no, response in lines
    ]
    assert_same_rows(stream_scoring.score_upload_stream(spark, tables), expected)


def test_running_score_histogram(spark, tables, arrivals):
    scores = [probability for _, (_, probability, _) in arrivals]
    bounds = ["0.0", "0.1", "0.25", "0.5", "0.75", "0.9", "1.0", "+Inf"]
    expected = [
        (le, sum(p <= float(le) for p in scores), len(scores), sum(scores))
        for le in bounds
    ]
    assert_same_rows(metrics.running_score_histogram(spark, tables), expected)


def test_label_feedback_stream(spark, tables, records):
    sorted_records = sorted(
        records, key=lambda entry: (entry[0]["received_at"], entry[0]["request_id"])
    )
    scores = {
        key: (request["request_id"], probability)
        for request, (key, probability, _) in sorted_records
        if key
    }
    reports = sorted(
        read_stored_rows(tables, "label_reports"),
        key=lambda row: (row["reported_at"], row["report_id"]),
    )
    labeled_reports = [row for row in reports if row["isFraud"] is not None]
    labels = {
        row["TransactionID"]: (row["report_id"], row["isFraud"])
        for row in labeled_reports
    }
    outcomes = {
        (True, 1): "caught",
        (True, 0): "false_alarm",
        (False, 1): "missed",
        (False, 0): "cleared",
    }
    expected = [
        (
            key,
            *scores[key],
            *labels[key],
            outcomes[scores[key][1] > 0.5, labels[key][1]],
        )
        for key in scores.keys() & labels.keys()
    ]
    assert_same_rows(feedback.label_feedback_stream(spark, tables), expected)
