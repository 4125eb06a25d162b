"""Parse and summarize scoring service logs, given as rows of ``file_id``, ``line_no`` and ``line_text``.

An *entry* is a line that starts with a valid timestamp and a log level. Continuation lines, such as
stack traces, belong to the preceding entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    last,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    substring,
    translate,
    when,
)

from paysieve.fields import KEY, PROBABILITY
from paysieve.functions.numbers import sum_or_zero
from paysieve.operators.columns import with_optimizer_barrier
from paysieve.operators.ordered import running_sums
from paysieve.operators.rows import latest

# Patterns for the entry prefix, 'YYYY-MM-DD HH:MM:SS,mmm - LEVEL - ', and the message formats that follow it.
# Each format lists the columns that its capture groups populate.
_ENTRY_START = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d,\d{3} - ([A-Z]+) - "
_PATH = r"(/[^ ,]*+)"
_COUNT = r"(\d{1,18})"
_DECIMAL = r"(-?\d++\.\d++)"
_CALL = f"Endpoint={_PATH}, Latency={_DECIMAL}s"
_ENTRY_FORMATS = {
    "call": (_CALL, ("endpoint", "latency_s")),
    "single": (
        f"{_CALL}, TransactionID={_COUNT}, FraudProb={_DECIMAL}, Fraud=(True|False)",
        ("endpoint", "latency_s", KEY, PROBABILITY, "fraud"),
    ),
    "batch": (
        rf"{_CALL}, Rows={_COUNT}, FraudProbRange=\({_DECIMAL}, {_DECIMAL}\), SampleIDs=\[.*\]",
        ("endpoint", "latency_s", "n_rows", "min_probability", "max_probability"),
    ),
    "error": (f"{_PATH} ERROR: (.*)", ("endpoint", "error_text")),
}
_COLUMN_TYPES = {
    "endpoint": "string",
    "latency_s": "double",
    KEY: "bigint",
    PROBABILITY: "double",
    "fraud": "boolean",
    "n_rows": "bigint",
    "min_probability": "double",
    "max_probability": "double",
    "error_text": "string",
}
_TIME_LENGTH = len("YYYY-MM-DD HH:MM:SS,mmm")

LINE_KEY = ("file_id", "line_no")
ENTRY_COLUMNS = (*LINE_KEY, "logged_at", "log_level", "kind", *_COLUMN_TYPES)
# Files are scanned for stack traces in chunks of this many line numbers, to spread large files across tasks.
LINES_PER_STRETCH = 10_000


def _whole(form: str) -> str:
    return rf"(?s)\A{form}\z"


def _extract_field(name: str) -> Column:
    candidates = (
        when(
            col("kind") == kind,
            regexp_extract("message", _whole(pattern), columns.index(name) + 1),
        )
        for kind, (pattern, columns) in _ENTRY_FORMATS.items()
        if name in columns
    )
    return coalesce(*candidates).try_cast(_COLUMN_TYPES[name]).alias(name)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into the ``ENTRY_COLUMNS`` that its format provides. ``kind`` is null for continuation lines."""
    with_level = with_optimizer_barrier(
        lines, "log_level", regexp_extract("line_text", _ENTRY_START, 1)
    )
    timestamp = translate(substring("line_text", 1, _TIME_LENGTH), ",", ".").try_cast(
        "timestamp_ntz"
    )
    message = substr(
        "line_text", length("log_level") + _TIME_LENGTH + 2 * len(" - ") + 1
    )
    with_message = with_level.withColumns(
        {"logged_at": when(col("log_level") != "", timestamp), "message": message}
    )
    kind_matches = (
        when(col("message").rlike(_whole(pattern)), kind)
        for kind, (pattern, _) in _ENTRY_FORMATS.items()
    )
    classified = with_optimizer_barrier(
        with_message,
        "kind",
        when(isnotnull("logged_at"), coalesce(*kind_matches, lit("other"))),
    )
    return classified.select(
        *LINE_KEY,
        "line_text",
        "logged_at",
        "log_level",
        "kind",
        *map(_extract_field, _COLUMN_TYPES),
    )


def latest_logged_scores(parsed: DataFrame) -> DataFrame:
    """Return the latest logged score for each transaction submitted with an ID."""
    single_entries = parsed.where((col("kind") == "single") & (col(KEY) != 0))
    order_cols = ("logged_at", *LINE_KEY)
    return latest(
        single_entries.select(KEY, PROBABILITY, "fraud", *order_cols), [KEY], order_cols
    ).drop(*order_cols)


def errors_with_traces(parsed: DataFrame) -> DataFrame:
    """Return one row per error entry, with ``trace_lines`` counting the lines between it and the file's next entry."""
    detail_cols = ("logged_at", "endpoint", "error_text")
    is_error = col("kind") == "error"
    lines = parsed.select(
        *LINE_KEY,
        is_error.alias("is_error"),
        *(when(is_error, col(name)).alias(name) for name in detail_cols),
    ).distinct()

    # A non-error line whose preceding entry is also not an error can neither belong to a trace nor end one.
    # This covers nearly all lines, and they can be filtered out within each chunk.
    chunk_window = Window.partitionBy(
        "file_id", expr(f"line_no div {LINES_PER_STRETCH}")
    ).orderBy("line_no")
    after_error = last("is_error", ignorenulls=True).over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    candidate_lines = lines.withColumn("after_error", after_error).where(
        "is_error OR after_error IS NOT FALSE"
    )

    with_entry_flag = candidate_lines.withColumn(
        "entries", isnotnull("is_error").cast("int")
    )
    entries = (
        running_sums(with_entry_flag, ["file_id"], ["line_no"], ["entries"])
        .groupBy("file_id", "entries_so_far")
        .agg(
            *(F.max(name).alias(name) for name in detail_cols),
            count_if(isnull("is_error")).alias("trace_lines"),
        )
    )
    return entries.where("error_text IS NOT NULL").drop("entries_so_far")


def summarize_errors(errors: DataFrame) -> DataFrame:
    """Aggregate errors by endpoint and message pattern, replacing each number in the message with '#'."""
    return errors.groupBy(
        "endpoint", regexp_replace("error_text", "[0-9]+", "#").alias("pattern")
    ).agg(
        count("*").alias("n_errors"),
        count_distinct("file_id").alias("n_files"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
        F.sum("trace_lines").alias("trace_lines"),
        F.max("trace_lines").alias("longest_trace"),
    )


def daily_failures(parsed: DataFrame) -> DataFrame:
    """Compute successful and failed call counts, failure rate and rows scored per day and scoring endpoint."""
    outcomes = parsed.where("kind IN ('single', 'batch', 'error')").selectExpr(
        *LINE_KEY,
        "date(logged_at) AS log_date",
        "endpoint",
        "kind",
        "IF(kind = 'single', 1, n_rows) AS scored",
    )
    return (
        outcomes.distinct()
        .groupBy("log_date", "endpoint")
        .agg(
            count("scored").alias("n_answered"),
            count_if(col("kind") == "error").alias("n_failed"),
            avg((col("kind") == "error").cast("int")).alias("failure_share"),
            sum_or_zero("scored").alias("n_rows_scored"),
        )
    )
