"""Score partial input. Each row gets a prediction or a rejection reason, so an invalid row never fails the batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from paysieve.fields import (
    KEY,
    PROBABILITY,
    RECORD_FIELDS,
    UPLOAD_FIELDS,
    Catalog,
    override_defaults,
)
from paysieve.functions.scores import is_flagged
from paysieve.models.store import Model
from paysieve.operators.conform import filter_accepted, fill_missing_fields
from paysieve.operators.records import count_absent, parse_records
from paysieve.operators.uploads import parse_files, parse_uploads

PREDICTION_COLUMNS = (KEY, PROBABILITY, "fraud")
REJECTION_COLUMNS = ("reason", "bad_fields")


def _get_scoring_fields(model: Model, catalog: Catalog) -> list[str]:
    unknown = sorted(set(model.inputs) - set(catalog))
    if unknown:
        raise ValueError(
            f"the model needs fields that the catalog does not have: {unknown}"
        )
    return list(dict.fromkeys([KEY, *model.inputs]))


def _score_parsed_rows(
    parsed: DataFrame,
    model: Model,
    catalog: Catalog,
    passthrough_cols: Sequence[str],
    raw_text_col: str,
) -> DataFrame:
    """Score parsed rows. The large ``raw_text_col`` value is retained only for rejected rows, for quarantine."""
    passthrough_cols = [*passthrough_cols, *REJECTION_COLUMNS]
    is_accepted = isnull("reason")
    pruned = parsed.withColumn(raw_text_col, when(~is_accepted, col(raw_text_col)))
    scored = model.score(
        fill_missing_fields(
            pruned, _get_scoring_fields(model, catalog), catalog, passthrough_cols
        ),
        [*passthrough_cols, KEY],
    )
    prediction_cols = (
        when(is_accepted, col(name)).alias(name) for name in (KEY, PROBABILITY)
    )
    return scored.select(*passthrough_cols, *prediction_cols).withColumn(
        "fraud", is_flagged()
    )


def predict_records(
    requests: DataFrame, model: Model, catalog: Catalog = RECORD_FIELDS
) -> DataFrame:
    """Score each request in a batch or stream.

    Accepted rows get ``PREDICTION_COLUMNS``; rejected rows get ``REJECTION_COLUMNS`` and retain their ``body``.
    """
    return _score_parsed_rows(
        parse_records(requests, _get_scoring_fields(model, catalog), catalog),
        model,
        catalog,
        requests.columns,
        "body",
    )


def predict_uploads(
    uploads: DataFrame, model: Model, catalog: Catalog = UPLOAD_FIELDS
) -> DataFrame:
    """Score every data line of each distinct upload.

    Accepted rows get ``PREDICTION_COLUMNS``; rejected rows get ``REJECTION_COLUMNS`` and retain their ``line_text``.
    """
    passthrough_cols = [name for name in uploads.columns if name != "content"] + [
        "line_no",
        "line_text",
    ]
    return _score_parsed_rows(
        parse_uploads(uploads, _get_scoring_fields(model, catalog), catalog),
        model,
        catalog,
        passthrough_cols,
        "line_text",
    )


def predict_files(
    lines: DataFrame, model: Model, catalog: Catalog = UPLOAD_FIELDS
) -> DataFrame:
    """Score the numbered lines of CSV files in the same way as ``predict_uploads``."""
    return _score_parsed_rows(
        parse_files(lines, _get_scoring_fields(model, catalog), catalog),
        model,
        catalog,
        lines.columns,
        "line_text",
    )


def filter_known_ids(predictions: DataFrame) -> DataFrame:
    """Return the predictions that have a transaction id, dropping null ids (sent as null) and 0 ids (omitted)."""
    return predictions.where(col(KEY) != 0)


def compare_defaults(requests: DataFrame, model: Model) -> DataFrame:
    """Score each distinct accepted request twice: once with record defaults and once with upload defaults."""
    scoring_fields = _get_scoring_fields(model, RECORD_FIELDS)
    df = filter_accepted(parse_records(requests, scoring_fields)).withColumn(
        "n_absent", expr(count_absent())
    )
    output_cols = ["request_id", "n_absent"]
    for name, defaults in (
        ("record_probability", RECORD_FIELDS),
        ("upload_probability", UPLOAD_FIELDS),
    ):
        passthrough_cols = [*output_cols, "sent", "places"]
        filled = fill_missing_fields(
            df,
            scoring_fields,
            override_defaults(RECORD_FIELDS, defaults),
            passthrough_cols,
        )
        df = model.score(filled, passthrough_cols).withColumnRenamed(PROBABILITY, name)
        output_cols.append(name)
    flag_differs = is_flagged("record_probability") != is_flagged("upload_probability")
    return df.select(*output_cols, flag_differs.alias("flag_differs")).dropDuplicates(
        ["request_id"]
    )
