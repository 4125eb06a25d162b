"""Tests for JSON record validation, default values and field coverage."""

import json
import random
from collections import Counter, defaultdict

import pytest

from paysieve.fields import (
    FIELD_NAMES,
    RECORD_FIELDS,
    UPLOAD_FIELDS,
    catalog_from_schema,
)
from paysieve.models.answers import predict_records
from paysieve.operators.conform import filter_accepted, fill_missing_fields
from paysieve.operators.records import field_coverage, parse_records
from paysieve.plans import intake
from paysieve.sources.tables import create_small_df
from tests.brute_force import INVALID, distinct_requests, parse_body
from tests.helpers import (
    amount_model,
    assert_same_rows,
    physical_plan,
    read_stored_rows,
)

# Synthetic test data: deliberately malformed or unusual request bodies.
EDGE_CASE_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "1",
        '"text"',
        "[]",
        '[{"C1": 1}]',
        "{",
        '{"C1": 1',
        '{"C1": 1,}',
        "{'C1': 1}",
        "{C1: 1}",
    ),
    *('{"C1": 1} x', '{"C1": 1}{"C1": 2}', '{"C1": 1},{"C1": 2}', '{"C1": 1}]'),
    *('{"C1": 1},{"0": 0}]', '\ufeff{"C1": 1}'),
    *(
        '{"C1": NaN}',
        '{"C1": Infinity}',
        '{"C1": 01}',
        '{"C1": +1}',
        '{"C1": .5}',
        '{"M1": "a\tb"}',
        '{"x": "\\q"}',
    ),
    *(
        "{}",
        ' {"C1": 1}\r\n',
        '{"\\u0043\\u0031": 7}',
        '{"c1": "x"}',
        '{"": 1}',
        '{"x": {"C1": "a", "C1": []}}',
    ),
    *(
        '{"C1": "x", "C1": 2}',
        '{"C1": 2, "C1": "x"}',
        '{"C1": 2, "C1": null}',
        '{"C1": {"a": 1, "a": 2}}',
    ),
    *(
        '{"\\u0063ard1" : 1e-999 }',
        '{"card1": 01e0}',
        '{"card1": 1e}',
        '{"M1": "\\"card1\\": 1e0,"}',
    ),
    '{"card1": 1.5, "V10": [], "V2": "x", "M1": 1, "addr1": {}}',
]
EDGE_CASE_VALUES = [
    *(
        "null",
        "true",
        "false",
        "[]",
        "{}",
        '""',
        '" "',
        '"NaN"',
        '"Infinity"',
        '"null"',
        '"true"',
    ),
    *('"\u00e9\\n"', '"\u0661"'),
    *(
        "0",
        "-0.0",
        "1500.0",
        "1.5",
        "1.5e3",
        "15e-1",
        "1e999",
        "1e308",
        "0e99",
        "1.00000000000000000001",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "9007199254740993.0",
        "1" + "0" * 400,
    ),
    *(
        "1e-999",
        "1.00000000000000000001e0",
        "9223372036854775807e0",
        "9007199254740993e0",
        "1." + "0" * 50 + "1",
    ),
    *(
        '"1500.0"',
        '" 7 "',
        '"\\t7"',
        '"7\\n"',
        '"+7"',
        '"7."',
        '".5"',
        '"."',
        '"1e3"',
        '"1e"',
        '"1d"',
    ),
    *('"0x10"', '"1,5"', '"1 5"', '"--1"', '"1_0"'),
    *(
        '"1e999"',
        '"1e-999"',
        '"0e99"',
        '"12000e-3"',
        '"12001e-3"',
        '"9223372036854775807.0"',
        '"9223372036854775808"',
    ),
]
SELECTED_FIELDS = ["TransactionID", "card1", "C1", "M1", "ProductCD", "id_12"]


def edge_case_requests():
    bodies = EDGE_CASE_BODIES + [
        f'{{"{name}": {value}}}'
        for name in SELECTED_FIELDS
        for value in EDGE_CASE_VALUES
    ]
    # Synthetic test data: mutate a valid body by deleting, duplicating or replacing one character.
    valid_body = json.dumps(
        {"card1": 12, "C1": "1.5", "M1": 'a"b', "x": [1, {"y": None}], "C2": True}
    )
    rng = random.Random(7)
    for i in range(len(valid_body)):
        mutations = ("", valid_body[i] * 2, *rng.sample('{}[]",:\\ e.-0', 4))
        bodies += [
            valid_body[:i] + mutation + valid_body[i + 1 :] for mutation in mutations
        ]
    return list(enumerate(bodies))


def expected_parse_results():
    return [(body, parse_body(body)) for _, body in edge_case_requests()]


def create_requests_df(spark, requests):
    return create_small_df(spark, requests, "request_id bigint, body string")


def expected_coverage(bodies):
    records = [
        parsed.values for parsed in map(parse_body, bodies) if not parsed.malformed
    ]
    state_counts = Counter(
        (name, "null" if value is None else "invalid" if value is INVALID else "valid")
        for record in records
        for name, value in record.items()
    )
    for name in {*FIELD_NAMES, *(name for name, _ in state_counts)}:
        counts = [state_counts[name, state] for state in ("null", "invalid", "valid")]
        yield name, name in RECORD_FIELDS, len(records) - sum(counts), *counts


def test_catalogs_list_all_fields_in_same_order():
    assert len(FIELD_NAMES) == 433
    assert tuple(RECORD_FIELDS) == tuple(UPLOAD_FIELDS) == FIELD_NAMES
    assert Counter(field.type for field in RECORD_FIELDS.values()) == {
        "bigint": 3,
        "double": 414,
        "string": 16,
    }
    assert [RECORD_FIELDS[name].default for name in SELECTED_FIELDS] == [
        0,
        0,
        0.0,
        "F",
        "unknown",
        0.0,
    ]
    assert [UPLOAD_FIELDS[name].default for name in SELECTED_FIELDS] == [
        0,
        0,
        0.0,
        "0",
        "missing",
        "0",
    ]


def test_edge_case_validation_matches_strict_parser(spark):
    validated_df = parse_records(
        create_requests_df(spark, edge_case_requests())
    ).select("body", "reason", "bad_fields")
    assert_same_rows(
        validated_df,
        [
            (body, parsed.reason, parsed.bad_fields)
            for body, parsed in expected_parse_results()
        ],
    )


def test_missing_fields_get_defaults_and_nulls_are_preserved(spark):
    accepted_df = filter_accepted(
        parse_records(create_requests_df(spark, edge_case_requests()), SELECTED_FIELDS)
    )
    valid_rows = [
        (body, parsed.complete(RECORD_FIELDS))
        for body, parsed in expected_parse_results()
        if not parsed.reason
    ]
    expected = [
        (body, *(row[name] for name in SELECTED_FIELDS)) for body, row in valid_rows
    ]
    assert_same_rows(
        fill_missing_fields(accepted_df, SELECTED_FIELDS, RECORD_FIELDS, ["body"]),
        expected,
        tolerance=0,
    )


def test_missing_field_defaults_to_zero_and_null_is_imputed(spark):
    requests = create_requests_df(
        spark,
        [(1, "{}"), (2, '{"TransactionID": null, "TransactionAmt": null}'), (3, "{")],
    )
    predictions = predict_records(requests, amount_model(spark)).select(
        "request_id", "TransactionID", "fraud", "body"
    )
    assert_same_rows(
        predictions, [(1, 0, False, None), (2, None, True, None), (3, None, None, "{")]
    )


def test_catalog_from_training_schema_accepts_string_identity_fields(spark):
    catalog = catalog_from_schema(
        create_small_df(
            spark, [], "TransactionID bigint, isFraud int, id_12 string"
        ).schema
    )
    parsed = parse_records(
        create_requests_df(spark, [(1, '{"id_12": "Found"}'), (2, '{"id_12": 1}')]),
        list(catalog),
        catalog,
    )
    assert_same_rows(
        fill_missing_fields(
            filter_accepted(parsed), list(catalog), catalog, ["request_id"]
        ),
        [(1, 0, "Found")],
    )


def test_predict_records_raises_when_model_field_is_not_in_catalog(spark):
    with pytest.raises(ValueError, match="TransactionAmt"):
        predict_records(
            create_requests_df(spark, []),
            amount_model(spark),
            {"TransactionID": RECORD_FIELDS["TransactionID"]},
        )


def test_body_is_parsed_once_regardless_of_filters(spark, tables):
    predictions = predict_records(
        spark.read.parquet(f"{tables}/score_requests.parquet"), amount_model(spark)
    )
    assert (
        physical_plan(
            filter_accepted(predictions).where("fraud AND TransactionID != 0")
        ).count("from_json")
        == 1
    )


def test_field_coverage_deduplicates_edge_case_requests(spark):
    requests = edge_case_requests()
    assert_same_rows(
        field_coverage(create_requests_df(spark, requests * 2)),
        expected_coverage(body for _, body in requests),
    )


def test_field_coverage_lists_all_fields_without_parseable_requests(spark):
    assert_same_rows(
        field_coverage(create_requests_df(spark, [(1, "{")])), expected_coverage([])
    )


def test_json_record_scan_round_trips_request_bodies(spark, tables):
    rebuilt = defaultdict(dict)
    for member in sorted(intake.json_record_scan(spark, tables).collect()):
        rebuilt[member.request_id][member.field_name] = json.loads(member.json)
    for request in read_stored_rows(tables, "score_requests"):
        expected = (
            {} if parse_body(request["body"]).malformed else json.loads(request["body"])
        )
        assert rebuilt[request["request_id"]] == expected


def test_request_field_coverage(spark, tables):
    bodies = [
        request["body"]
        for request in distinct_requests(read_stored_rows(tables, "score_requests"))
    ]
    assert_same_rows(
        intake.request_field_coverage(spark, tables), expected_coverage(bodies)
    )


def test_every_request_is_conformed_or_quarantined(spark, tables, tmp_path):
    requests = [
        (row, parse_body(row["body"]))
        for row in distinct_requests(read_stored_rows(tables, "score_requests"))
    ]
    valid_rows = [
        (row["request_id"], *body.complete(RECORD_FIELDS).values())
        for row, body in requests
        if not body.reason
    ]
    invalid_rows = [
        (row["request_id"], body.reason, body.bad_fields, row["body"])
        for row, body in requests
        if body.reason
    ]
    assert_same_rows(intake.conform_records(spark, tables), valid_rows, tolerance=0)
    assert_same_rows(
        intake.reject_invalid_records(spark, tables, str(tmp_path)),
        [row[:3] for row in invalid_rows],
    )
    quarantined = spark.read.parquet(f"{tmp_path}/rejected.parquet")
    assert_same_rows(
        quarantined.select("request_id", "reason", "bad_fields", "body"), invalid_rows
    )
