"""Tests for CSV upload parsing, validation and schema inference."""

import random
import re

from paysieve.fields import UPLOAD_FIELDS
from paysieve.operators.conform import filter_accepted, fill_missing_fields
from paysieve.operators.uploads import LINES_PER_CHUNK, infer_schemas, parse_uploads
from paysieve.plans import intake
from paysieve.sources.tables import create_small_df
from tests.brute_force import (
    NULL_TOKENS,
    INVALID,
    distinct_requests,
    number,
    parse_upload,
    split_upload,
)
from tests.helpers import assert_same_rows, read_stored_rows

# Synthetic test data: deliberately malformed or unusual CSV content.
EDGE_CASE_CELLS = [
    *(
        "",
        '""',
        "NA",
        '"NA"',
        " NA",
        "N/A",
        "nan",
        "NULL",
        "None",
        " ",
        "x",
        "true",
        "inf",
        "1d",
        "1_0",
        "\t1",
        "1\r2",
    ),
    *(
        "7",
        " +7 ",
        '"7"',
        "7.",
        ".5",
        "1500.0",
        "1.5e3",
        "15e-1",
        "1e999",
        str(2**63 - 1),
        str(2**63),
    ),
    *(
        '"a,b"',
        '"a""b"',
        '""""',
        'a"b',
        '"a"b',
        '"a',
        ' "a"',
        '"a" ',
        "\u00e9\u2028\u00e9",
        "\U0001f600",
    ),
]
EDGE_CASE_FILES = [
    *(
        None,
        "",
        "\ufeff",
        "\n\r\n",
        "C1",
        "C1\n",
        "C1\n\n\n1",
        "\ufeff\r\n\nC1,M1\r\n1,a\r\n\r\n2\r\n",
        "C1\n1\r",
    ),
    *(
        "C1;M1\n1;a",
        'C1,"M1\n1,a',
        '"C1","M1"\n1,a,extra\n1,a,\n,',
        "C1,C1\n1,x\nx,1",
        ",\n,",
        "\ufeff\ufeffC1\n1",
    ),
    " C1,c1,id-01,ID_01,C1\t,\u212a\nx,x,x,x,x,x",
    *("\n".join([name, *EDGE_CASE_CELLS]) for name in ("card1", "C1", "M1", "id_12")),
    *(f"x\n{cell}" for cell in EDGE_CASE_CELLS),
    "\n" * (LINES_PER_CHUNK + 3)
    + "TransactionID\n"
    + "\r\n".join(map(str, range(3 * LINES_PER_CHUNK))),
]
SELECTED_COLUMNS = ["TransactionID", "card1", "C1", "M1", "ProductCD", "id_12"]


def generate_edge_case_uploads():
    rng = random.Random(7)
    fuzzed_files = [
        "C1,M1,card1\n" + "".join(rng.choices(',,,""11.a \n\n\r', k=200))
        for _ in range(20)
    ]
    return list(enumerate(EDGE_CASE_FILES + fuzzed_files))


def create_uploads_df(spark, uploads):
    return create_small_df(spark, uploads, "request_id bigint, content string")


def parse_upload_lines(uploads):
    return [
        (request_id, line_no, line)
        for request_id, content in uploads
        for line_no, line in parse_upload(content)
    ]


def read_stored_uploads(tables):
    return [
        (row["request_id"], row["content"])
        for row in distinct_requests(read_stored_rows(tables, "batch_uploads"))
    ]


def infer_column_type(cells):
    if not cells:
        return "empty"
    if all(
        re.fullmatch(r" *[+-]?[0-9]+ *", cell) and number(cell, "bigint") is not INVALID
        for cell in cells
    ):
        return "bigint"
    return (
        "double"
        if all(number(cell, "double") is not INVALID for cell in cells)
        else "string"
    )


def infer_expected_schemas(uploads):
    normalized_names = {name.lower().encode() for name in UPLOAD_FIELDS}
    for request_id, content in uploads:
        header, lines = split_upload(content)
        for position, name in enumerate(header or ()):
            column = [
                cells[position] for _, cells in lines if cells and position < len(cells)
            ]
            values = [cell for cell in column if cell not in NULL_TOKENS]
            if name in UPLOAD_FIELDS:
                binding = "bound" if header.index(name) == position else "repeated"
            else:
                binding = (
                    "near_miss"
                    if name.strip(" ").replace("-", "_").encode().lower()
                    in normalized_names
                    else "extra"
                )
            yield request_id, position, name, binding, len(values), infer_column_type(
                values
            )


def test_parse_uploads_deduplicates_and_validates_edge_cases(spark):
    validated_df = parse_uploads(
        create_uploads_df(spark, generate_edge_case_uploads() * 2)
    ).select("request_id", "line_no", "reason", "bad_fields")
    assert_same_rows(
        validated_df,
        [
            (*key, line.reason, line.bad_fields)
            for *key, line in parse_upload_lines(generate_edge_case_uploads())
        ],
    )


def test_cells_map_to_columns_using_each_upload_header(spark):
    accepted_df = filter_accepted(
        parse_uploads(
            create_uploads_df(spark, generate_edge_case_uploads()), SELECTED_COLUMNS
        )
    )
    accepted_rows = [
        (key, line.complete(UPLOAD_FIELDS))
        for *key, line in parse_upload_lines(generate_edge_case_uploads())
        if not line.reason
    ]
    expected = [
        (*key, *(row[name] for name in SELECTED_COLUMNS)) for key, row in accepted_rows
    ]
    assert_same_rows(
        fill_missing_fields(
            accepted_df, SELECTED_COLUMNS, UPLOAD_FIELDS, ["request_id", "line_no"]
        ),
        expected,
        tolerance=0,
    )


def test_large_upload_is_distributed_across_partitions(spark, many_partitions):
    content = "C1\n" + "1\n" * (40 * LINES_PER_CHUNK)
    partition_ids_df = parse_uploads(
        create_uploads_df(spark, [(1, content)])
    ).selectExpr("spark_partition_id() AS task")
    rows_per_partition = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(rows_per_partition) == 40 * LINES_PER_CHUNK
    assert max(rows_per_partition) < sum(rows_per_partition) / 3


def test_infer_schemas_handles_edge_cases(spark):
    assert_same_rows(
        infer_schemas(create_uploads_df(spark, generate_edge_case_uploads() * 2)),
        infer_expected_schemas(generate_edge_case_uploads()),
    )


def test_csv_batch_scan(spark, tables):
    expected = []
    for request_id, content in read_stored_uploads(tables):
        header, lines = split_upload(content)
        for line_no, cells in lines:
            expected += [
                (request_id, line_no, i, header[i], c)
                for i, c in enumerate(cells or ())
                if c not in NULL_TOKENS
            ]
    assert_same_rows(intake.csv_batch_scan(spark, tables), expected)


def test_infer_upload_schemas(spark, tables):
    assert_same_rows(
        intake.infer_upload_schemas(spark, tables),
        infer_expected_schemas(read_stored_uploads(tables)),
    )


def test_every_line_is_conformed_or_quarantined(spark, tables, tmp_path):
    lines = parse_upload_lines(read_stored_uploads(tables))
    accepted_rows = [
        (*key, *line.complete(UPLOAD_FIELDS).values())
        for *key, line in lines
        if not line.reason
    ]
    rejected_rows = [
        (*key, line.reason, line.bad_fields) for *key, line in lines if line.reason
    ]
    assert_same_rows(intake.conform_columns(spark, tables), accepted_rows, tolerance=0)
    assert_same_rows(
        intake.reject_invalid_lines(spark, tables, str(tmp_path)), rejected_rows
    )
    assert all(row["line_text"] for row in read_stored_rows(tmp_path, "rejected"))


def test_preview_batches(spark, tables):
    expected = []
    for upload in read_stored_uploads(tables):
        accepted_lines = [
            (line_no, line)
            for _, line_no, line in parse_upload_lines([upload])
            if not line.reason
        ]
        for sample_no, (line_no, line) in enumerate(accepted_lines[:5], start=1):
            expected.append(
                (
                    upload[0],
                    sample_no,
                    line_no,
                    line.complete(UPLOAD_FIELDS)["TransactionID"],
                )
            )
    assert_same_rows(intake.preview_batches(spark, tables), expected)
