"""Parse uploaded CSV files, each stored in a single ``content`` value with its own header.

Spark's CSV reader applies one header to all files, tolerates malformed quoting and does not expose
line numbers, so uploads are parsed with string functions.

A leading byte-order mark is ignored. Lines end in LF or CRLF and are numbered from 1; empty lines are
skipped, and the first non-empty line is the header. A cell either contains no double quotes or is
enclosed in them, with inner quotes escaped by doubling. Any other quoting is malformed.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
)

from paysieve.fields import PROBABILITY, UPLOAD_FIELDS, Catalog, get_field_names_by_type
from paysieve.functions.numbers import is_decimal, parse_integer, parse_integral_decimal
from paysieve.functions.sql import isin_sql, literal
from paysieve.operators.columns import with_optimizer_barrier
from paysieve.operators.conform import rejection_reason, with_field_positions
from paysieve.operators.partitioning import lookup_join

# Cell values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")
# Files are split into chunks of this many lines to distribute them across tasks.
LINES_PER_CHUNK = 200

_CELL = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_CSV_LINE = literal(rf"\A(?:{_CELL})(?:,(?:{_CELL}))*+\z")
_CELL_AFTER_COMMA = literal(f",({_CELL})")
_LEADING_EMPTY_LINES = r"\A(?:\r?\n)*+"


def _split_cells(line: str) -> str:
    """Return SQL that splits a line into unquoted cells, or yields null if its quoting is malformed."""
    unquote_sql = """IF(startswith(cell, '"'), replace(substring(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE {_VALID_CSV_LINE}
            THEN transform(regexp_extract_all(',' || {line}, {_CELL_AFTER_COMMA}, 1), cell -> {unquote_sql})
    END"""


def _split_into_chunks(uploads: DataFrame) -> DataFrame:
    """Split each distinct upload into chunks, each with the upload's parsed ``header``.

    A single shuffle both deduplicates uploads and distributes the chunks of large files.
    """
    files = with_optimizer_barrier(
        uploads, "content", regexp_replace("content", "\\A\ufeff", "")
    )
    with_header = files.withColumns(
        {
            "header": regexp_extract(
                "content", rf"(?s){_LEADING_EMPTY_LINES}(.*?)(?:\r?\n|\z)", 1
            ),
            "header_no": regexp_count(
                regexp_extract("content", _LEADING_EMPTY_LINES, 0), lit("\n")
            )
            + 1,
        }
    )
    chunk_array = regexp_extract_all(
        "content", lit(rf"(?:[^\n]*+\n|[^\n]++){{1,{LINES_PER_CHUNK}}}+"), 0
    )
    chunks = with_header.select(
        "*", posexplode(chunk_array).alias("piece_no", "piece")
    ).drop("content")
    deduplicated = chunks.dropDuplicates(["request_id", "piece_no"]).where(
        "header != ''"
    )
    return with_optimizer_barrier(deduplicated, "header", _split_cells("header"))


def _explode_data_lines(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per data line, with ``line_no`` and ``line_text``."""
    lines = chunks.select(
        "*", posexplode(split("piece", r"\r?\n")).alias("offset", "line_text")
    )
    numbered = lines.withColumn(
        "line_no", col("piece_no") * LINES_PER_CHUNK + col("offset") + 1
    )
    return numbered.where("line_no > header_no AND line_text != ''").drop(
        "piece", "piece_no", "offset", "header_no"
    )


def _with_cells(lines: DataFrame) -> DataFrame:
    """Add ``sent``: the line's cells with null for missing values, or null if the line is malformed."""
    parsed = with_optimizer_barrier(lines, "sent", _split_cells("line_text"))
    normalize_nulls_sql = (
        f"transform(sent, cell -> IF({isin_sql('cell', NULL_TOKENS)}, NULL, cell))"
    )
    return with_optimizer_barrier(
        parsed,
        "sent",
        f"IF(array_size(sent) <= array_size(header), {normalize_nulls_sql}, NULL)",
    )


def _bind_header(
    df: DataFrame, field_names: Sequence[str], catalog: Catalog
) -> DataFrame:
    """Resolve the header against the catalog, adding field positions (``places``) and ``needs_whole``.

    ``needs_whole`` has one entry per header cell: true for a bigint field, false for a double, otherwise null.
    """
    requires_integer_sql = f"""transform(header, name -> CASE
        WHEN {isin_sql("name", get_field_names_by_type(catalog, "double"))} THEN false
        WHEN {isin_sql("name", get_field_names_by_type(catalog, "bigint"))} THEN true
    END)"""
    return with_field_positions(df, "header", field_names).withColumn(
        "needs_whole", expr(requires_integer_sql)
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    is_invalid_sql = f"""cell IS NOT NULL AND CASE
        WHEN needs_whole[i] THEN {parse_integral_decimal("cell")} IS NULL
        WHEN NOT needs_whole[i] THEN NOT {is_decimal("cell")}
        ELSE false
    END AND array_position(header, header[i]) = i + 1"""
    invalid_fields_sql = (
        f"transform(sent, (cell, i) -> IF({is_invalid_sql}, header[i], NULL))"
    )
    validated = with_optimizer_barrier(
        _with_cells(lines),
        "bad_fields",
        f"coalesce(sort_array(array_compact({invalid_fields_sql})), array())",
    )
    return validated.withColumn("reason", rejection_reason(isnull("sent"))).drop(
        "header", "needs_whole"
    )


def parse_uploads(
    uploads: DataFrame,
    field_names: Sequence[str] = (),
    catalog: Catalog = UPLOAD_FIELDS,
) -> DataFrame:
    """Parse and validate each distinct upload's data lines, locating ``field_names`` for ``fill_missing_fields``.

    Returns one row per line, adding ``line_no``, ``line_text``, ``reason`` and ``bad_fields``. A line is
    malformed if it or its header has invalid quoting, or if it has more cells than the header. Numeric
    fields must be missing or decimal text, and integral for bigint fields. Column names must match
    exactly; for duplicate names, the first occurrence is used.
    """
    return _validate_lines(
        _explode_data_lines(
            _bind_header(_split_into_chunks(uploads), field_names, catalog)
        )
    )


def parse_files(
    lines: DataFrame, field_names: Sequence[str] = (), catalog: Catalog = UPLOAD_FIELDS
) -> DataFrame:
    """Parse files of any size like ``parse_uploads``, from rows of ``file_name``, ``line_no`` and ``line_text``."""
    lines = lines.where("line_text != ''")
    headers = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        min_by("line_text", "line_no").alias("header"),
    )
    bound_headers = _bind_header(
        with_optimizer_barrier(headers, "header", _split_cells("header")),
        field_names,
        catalog,
    )
    return _validate_lines(
        lookup_join(lines, bound_headers, "file_name", "inner").where(
            "line_no > header_no"
        )
    )


def batch_stats(predictions: DataFrame, by: str) -> DataFrame:
    """Compute scored, rejected and flagged line counts and the probability range for each file with data lines."""
    return predictions.groupBy(by).agg(
        count(PROBABILITY).alias("n_rows"),
        count("reason").alias("n_rejected"),
        count_if("fraud").alias("n_flagged"),
        F.min(PROBABILITY).alias("min_probability"),
        F.max(PROBABILITY).alias("max_probability"),
    )


def summarize_uploads(uploads: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return ``batch_stats`` for every distinct upload, including empty ones."""
    stats = batch_stats(predictions, "request_id")
    files = uploads.select("request_id", "file_name").distinct()
    return files.join(stats, "request_id", "left").fillna(
        0, subset=["n_rows", "n_rejected", "n_flagged"]
    )


def explode_cells(uploads: DataFrame) -> DataFrame:
    """Explode the well-formed lines of each distinct upload into one row per non-null cell, with its column name."""
    lines = _with_cells(_explode_data_lines(_split_into_chunks(uploads)))
    cells = lines.select(
        "request_id",
        "line_no",
        posexplode(arrays_zip("header", "sent")).alias("ordinal", "pair"),
    )
    named_cells = cells.selectExpr(
        "request_id",
        "line_no",
        "ordinal",
        "pair.header AS column_name",
        "pair.sent AS cell",
    )
    return named_cells.where("cell IS NOT NULL")


def infer_schemas(uploads: DataFrame, catalog: Catalog = UPLOAD_FIELDS) -> DataFrame:
    """Infer the narrowest type of each column in each upload, and report how its name binds to the catalog."""
    chunks = _split_into_chunks(uploads.select("request_id", "content"))
    normalized_name_sql = f"translate(trim(name), '-{string.ascii_uppercase}', '_{string.ascii_lowercase}')"
    binding_sql = f"""CASE
        WHEN {isin_sql("name", catalog)} THEN IF(array_position(header, name) = i + 1, 'bound', 'repeated')
        WHEN {isin_sql(normalized_name_sql, map(str.lower, catalog))} THEN 'near_miss'
        ELSE 'extra'
    END"""
    column_metadata_sql = f"transform(header, (name, i) -> named_struct('ordinal', i, 'column_name', name, 'binding', {binding_sql}))"
    column_metadata = chunks.where("piece_no = 0").selectExpr(
        "request_id", f"inline({column_metadata_sql})"
    )

    values = _with_cells(_explode_data_lines(chunks)).select(
        "request_id", posexplode("sent").alias("ordinal", "cell")
    )
    type_counts = (
        values.where("cell IS NOT NULL")
        .groupBy("request_id", "ordinal")
        .agg(
            count("*").alias("n_values"),
            count(expr(parse_integer("cell"))).alias("n_integers"),
            count_if(expr(is_decimal("cell"))).alias("n_decimals"),
        )
    )
    inferred_type_sql = """CASE n_values
        WHEN 0 THEN 'empty' WHEN n_integers THEN 'bigint' WHEN n_decimals THEN 'double' ELSE 'string'
    END AS inferred_type"""
    column_stats = column_metadata.join(
        type_counts, ["request_id", "ordinal"], "left"
    ).fillna(0)
    return column_stats.selectExpr(
        *column_metadata.columns, "n_values", inferred_type_sql
    )
