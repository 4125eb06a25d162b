"""Batch scoring of complete tables, JSON records and CSV batches.

Each job takes input, model and output paths. ``score_table``, ``score_records`` and ``score_csv_batch``
run a job on a table folder with the deployed model, and write to scratch space unless ``output`` is set.
Jobs that accept partial records write predictions to ``answers.jsonl`` and invalid rows to ``rejected.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paysieve.fields import KEY, RECORD_FIELDS, UPLOAD_FIELDS, Catalog
from paysieve.functions.scores import is_flagged, prediction
from paysieve.models.answers import (
    PREDICTION_COLUMNS,
    REJECTION_COLUMNS,
    predict_files,
    predict_records,
    predict_uploads,
)
from paysieve.models.store import Model, load_model
from paysieve.operators.columns import normalize_names, require_columns
from paysieve.operators.conform import filter_accepted, filter_rejected
from paysieve.operators.uploads import batch_stats, summarize_uploads
from paysieve.plans.inputs import read_joined
from paysieve.session import run_concurrently
from paysieve.sources.scratch import materialize, scratch_folder
from paysieve.sources.sinks import write_csv, write_json_lines, write_parquet
from paysieve.sources.tables import (
    REQUESTS_SCHEMA,
    UPLOADS_SCHEMA,
    read_parquet,
    table_path,
)
from paysieve.sources.text_files import read_numbered_lines


def score_complete_rows(df: DataFrame, model: Model) -> DataFrame:
    """Return each row's ID and scores. Raises if a feature column is missing, as defaults apply only to partial input."""
    df = normalize_names(df)
    require_columns(df.columns, model.preprocessing.columns)
    return model.score(df, [KEY]).select("*", prediction())


def predict(spark: SparkSession, folder: str, side: str = "train") -> DataFrame:
    """Return the deployed model's raw score, probability, class and flag for joined train or test rows. Writes nothing."""
    return score_complete_rows(
        read_joined(spark, folder, side), load_model(spark, folder)
    ).withColumn("fraud", is_flagged())


def write_predictions(predictions: DataFrame, output: str) -> DataFrame:
    """Write ``predictions.parquet`` and ``predictions.csv``, and return the rows as stored."""
    written_df = write_parquet(predictions, table_path(output, "predictions"))
    write_csv(written_df, f"{output}/predictions.csv")
    return written_df


def _score_and_write(df: DataFrame, model_folder: str, output: str) -> DataFrame:
    scored = score_complete_rows(df, load_model(df.sparkSession, model_folder))
    return write_predictions(scored.drop("raw_score"), output)


def score_parquet(
    spark: SparkSession, input_path: str, model_folder: str, output: str
) -> DataFrame:
    """Score a Parquet table of complete transactions into ``predictions.parquet`` and ``predictions.csv``."""
    return _score_and_write(read_parquet(spark, input_path), model_folder, output)


def score_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score the test transactions with their identity records, and write the predictions as Parquet and CSV."""
    return _score_and_write(
        read_joined(spark, folder, "test"),
        folder,
        output or scratch_folder(spark, "predictions"),
    )


def quarantine(checked: DataFrame, columns: Sequence[str], path: str) -> DataFrame:
    """Write deduplicated rejected rows with their key and payload ``columns`` and rejection reasons."""
    return write_parquet(
        filter_rejected(checked).select(*columns, *REJECTION_COLUMNS).distinct(), path
    )


def _write_outcomes(
    results: DataFrame,
    key: Sequence[str],
    payload_column: str,
    output: str,
    summary: DataFrame | None = None,
) -> DataFrame:
    writes = [
        partial(
            write_json_lines,
            filter_accepted(results).select(*key, *PREDICTION_COLUMNS),
            f"{output}/answers.jsonl",
        ),
        partial(
            quarantine, results, [*key, payload_column], table_path(output, "rejected")
        ),
    ]
    if summary is not None:
        writes.append(partial(write_parquet, summary, table_path(output, "summary")))
    return run_concurrently(results.sparkSession, writes)[0]


def score_requests(
    spark: SparkSession,
    input_path: str,
    model_folder: str,
    output: str,
    *,
    catalog: Catalog = RECORD_FIELDS,
) -> DataFrame:
    """Score each distinct request in a Parquet table of JSON requests."""
    requests = read_parquet(spark, input_path, REQUESTS_SCHEMA).select(
        "request_id", "body"
    )
    # Deduplicate after scoring to avoid shuffling the bodies of scored requests.
    results = predict_records(
        requests, load_model(spark, model_folder), catalog
    ).distinct()
    return _write_outcomes(materialize(results), ["request_id"], "body", output)


def score_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate the stored JSON records, fill missing fields with defaults, score them and write the predictions."""
    output = output or scratch_folder(spark, "records")
    return score_requests(spark, table_path(folder, "score_requests"), folder, output)


def score_json_files(
    spark: SparkSession,
    input_path: str,
    model_folder: str,
    output: str,
    *,
    catalog: Catalog = RECORD_FIELDS,
) -> DataFrame:
    """Score a file or folder of JSON Lines, one partial record per line."""
    requests = (
        read_numbered_lines(spark, input_path)
        .where("line_text != ''")
        .withColumnRenamed("line_text", "body")
    )
    results = predict_records(requests, load_model(spark, model_folder), catalog)
    return _write_outcomes(
        materialize(results), ["file_name", "line_no"], "body", output
    )


def score_uploads(
    spark: SparkSession,
    input_path: str,
    model_folder: str,
    output: str,
    *,
    catalog: Catalog = UPLOAD_FIELDS,
) -> DataFrame:
    """Score the lines in a Parquet table of CSV uploads, with one row per upload in ``summary.parquet``."""
    uploads = read_parquet(spark, input_path, UPLOADS_SCHEMA)
    model = load_model(spark, model_folder)
    results = materialize(
        predict_uploads(uploads.select("request_id", "content"), model, catalog)
    )
    summary = summarize_uploads(uploads, results)
    return _write_outcomes(
        results, ["request_id", "line_no"], "line_text", output, summary
    )


def score_csv_batch(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score the stored CSV uploads, whose schemas may differ, and write the predictions and a per-file summary."""
    output = output or scratch_folder(spark, "uploads")
    return score_uploads(spark, table_path(folder, "batch_uploads"), folder, output)


def score_csv_files(
    spark: SparkSession,
    input_path: str,
    model_folder: str,
    output: str,
    *,
    catalog: Catalog = UPLOAD_FIELDS,
) -> DataFrame:
    """Score CSV files of any size using each file's header, with one row per file in ``summary.parquet``."""
    lines = read_numbered_lines(spark, input_path)
    results = materialize(
        predict_files(lines, load_model(spark, model_folder), catalog)
    )
    summary = batch_stats(results, "file_name")
    return _write_outcomes(
        results, ["file_name", "line_no"], "line_text", output, summary
    )
