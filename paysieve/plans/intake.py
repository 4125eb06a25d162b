"""Reports on the parsing, validation and scoring of client requests and uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.fields import (
    FIELD_NAMES,
    KEY,
    RECORD_FIELDS,
    UPLOAD_FIELDS,
    get_field_names_by_type,
)
from paysieve.models.answers import predict_records, predict_uploads, compare_defaults
from paysieve.models.store import load_model, load_preprocessing
from paysieve.operators.conform import filter_accepted, fill_missing_fields
from paysieve.operators.records import (
    field_coverage,
    explode_members,
    parse_records,
    count_request_categories,
)
from paysieve.operators.review import (
    max_score_per_transaction,
    reconcile,
    repeated_response_stats,
)
from paysieve.operators.rows import top_n_per_group
from paysieve.operators.uploads import (
    explode_cells,
    infer_schemas,
    parse_uploads,
    summarize_uploads,
)
from paysieve.plans.inputs import read_joined
from paysieve.plans.ledgers import responses_with_transaction_id
from paysieve.plans.scoring import quarantine
from paysieve.sources.scratch import scratch_folder
from paysieve.sources.tables import read_table, table_path


def json_record_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Explode distinct JSON requests into one row per member, to inspect fields that are not in any catalog."""
    return explode_members(
        read_table(spark, folder, "score_requests")
        .select("request_id", "body")
        .distinct()
    )


def csv_batch_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Explode distinct uploads into one row per cell, so files with different headers can be queried together."""
    return explode_cells(read_table(spark, folder, "batch_uploads"))


def conform_records(spark: SparkSession, folder: str) -> DataFrame:
    """Conform each distinct accepted JSON request to the full scoring schema, with defaults for missing fields."""
    requests = read_table(spark, folder, "score_requests").dropDuplicates(
        ["request_id"]
    )
    return fill_missing_fields(
        filter_accepted(parse_records(requests, FIELD_NAMES)),
        FIELD_NAMES,
        RECORD_FIELDS,
        ["request_id"],
    )


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Conform each accepted upload line to the full scoring schema, with defaults for missing columns."""
    lines = filter_accepted(
        parse_uploads(read_table(spark, folder, "batch_uploads"), FIELD_NAMES)
    )
    return fill_missing_fields(
        lines, FIELD_NAMES, UPLOAD_FIELDS, ["request_id", "line_no"]
    )


def reject_invalid_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid JSON records with their rejection reasons."""
    validated = parse_records(read_table(spark, folder, "score_requests"))
    path = table_path(output or scratch_folder(spark, "quarantine"), "rejected")
    return quarantine(validated, ["request_id", "body"], path).drop("body")


def reject_invalid_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid upload lines with their rejection reasons, instead of failing the whole file."""
    validated = parse_uploads(read_table(spark, folder, "batch_uploads"))
    path = table_path(output or scratch_folder(spark, "quarantine"), "rejected")
    return quarantine(validated, ["request_id", "line_no", "line_text"], path).drop(
        "line_text"
    )


def request_field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each scoring field is missing, null or of the wrong type, and which unknown fields are sent."""
    return field_coverage(read_table(spark, folder, "score_requests"))


def infer_upload_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each upload's column types from its values, and report which header names bind to scoring fields."""
    return infer_schemas(read_table(spark, folder, "batch_uploads"))


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each upload's scored, rejected and flagged line counts and its probability range."""
    uploads = read_table(spark, folder, "batch_uploads")
    return summarize_uploads(
        uploads, predict_uploads(uploads, load_model(spark, folder))
    )


def preview_batches(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    """Return the transaction ids of each upload's first ``size`` accepted lines, to help identify the batch."""
    lines = filter_accepted(
        parse_uploads(read_table(spark, folder, "batch_uploads"), [KEY])
    )
    ids = fill_missing_fields(lines, [KEY], UPLOAD_FIELDS, ["request_id", "line_no"])
    sample = top_n_per_group(ids, "request_id", ["line_no"], size, "sample_no")
    return sample.select("request_id", "sample_no", "line_no", KEY)


def default_preset_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Report where a partial record scores differently as JSON and as CSV because the default values differ."""
    return compare_defaults(
        read_table(spark, folder, "score_requests"), load_model(spark, folder)
    )


def online_offline_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare online scores of partial requests with offline scores of the same transactions' full rows."""
    model = load_model(spark, folder)
    responses = filter_accepted(
        predict_records(read_table(spark, folder, "score_requests"), model)
    )
    return reconcile(
        responses,
        max_score_per_transaction(
            model.score(read_joined(spark, folder, "test"), [KEY])
        ),
    )


def retry_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Report payments that were scored more than once, and whether a retry changed the fraud flag."""
    requests = read_table(spark, folder, "score_requests")
    uploads = read_table(spark, folder, "batch_uploads")
    return repeated_response_stats(
        responses_with_transaction_id(requests, uploads, load_model(spark, folder))
    )


def unseen_live_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Find categorical values in accepted JSON requests that have no feature slot in the deployed model."""
    preprocessing = load_preprocessing(spark, folder)
    fields = [
        name
        for name in get_field_names_by_type(RECORD_FIELDS, "string")
        if name in preprocessing.columns
    ]
    category_counts = count_request_categories(
        filter_accepted(
            parse_records(read_table(spark, folder, "score_requests"), fields)
        ),
        fields,
    )
    return category_counts.join(
        preprocessing.slots, ["column_name", "category"], "left_anti"
    )
