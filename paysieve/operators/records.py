"""Parse and validate single payments sent as JSON objects in a ``body`` column. Supports batch and streaming."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    from_json,
    get,
    isnull,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    posexplode,
    regexp_replace,
    reverse,
    when,
    xxhash64,
    zeroifnull,
)

from paysieve.fields import RECORD_FIELDS, Catalog, get_field_names_by_type
from paysieve.functions.numbers import is_decimal, parse_integral_decimal
from paysieve.functions.sql import isin_sql
from paysieve.operators.columns import with_optimizer_barrier
from paysieve.operators.conform import rejection_reason, with_field_positions
from paysieve.operators.partitioning import repartition_small_input
from paysieve.sources.scratch import materialize
from paysieve.sources.tables import create_small_df

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Without this setting, a duplicate key in a nested value makes the whole body unparseable. Spark reads it at
# execution time, so it must stay set.
_ALLOW_REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"


def _quote_bigint_fields(catalog: Catalog) -> Column:
    """Quote the numeric values of bigint fields in the body, because Spark parses exponent notation as a double."""
    name_patterns = [
        "".join(rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in name)
        for name in get_field_names_by_type(catalog, "bigint")
    ]
    member_pattern = (
        rf'("(?:{"|".join(name_patterns)})"\s*+:\s*+)({_JSON_NUMBER})(?=\s*+[,}}])'
    )
    return (
        regexp_replace("body", member_pattern, '$1"$2"')
        if name_patterns
        else col("body")
    )


def _with_members(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Add the body's keys (``names``) and variant values (``sent``) in reverse order, or nulls if it is malformed."""
    if requests.sparkSession.conf.get(_ALLOW_REPEATED_NAMES, None) is None:
        requests.sparkSession.conf.set(_ALLOW_REPEATED_NAMES, "true")
    # Spark ignores anything after the first JSON value, so wrap the body in an array with a sentinel. The body is
    # exactly one object only if the sentinel comes second. Using the body's hash keeps it from containing its sentinel.
    sentinel = xxhash64("body").cast("string")
    wrapped = concat(
        lit("["), _quote_bigint_fields(catalog), lit(',{"'), sentinel, lit('":0}]')
    )
    parsed = with_optimizer_barrier(
        requests,
        "_objects",
        from_json(wrapped, "array<map<string, variant>>", _STRICT_JSON),
    )
    members = when(map_contains_key(get("_objects", 1), sentinel), get("_objects", 0))
    with_names = with_optimizer_barrier(parsed, "names", reverse(map_keys(members)))
    return with_optimizer_barrier(
        with_names, "sent", reverse(map_values(members))
    ).drop("_objects")


def _is_invalid_value(name_sql: str, catalog: Catalog) -> str:
    """Build a SQL predicate that is true if the variant ``value`` is invalid for the field named by ``name_sql``."""
    type_sql = "substring_index(schema_of_variant(value), '(', 1)"
    text_sql = "try_cast(value AS string)"
    return f"""CASE
        WHEN is_variant_null(value) THEN false
        WHEN {isin_sql(name_sql, get_field_names_by_type(catalog, "double"))}
            THEN {type_sql} NOT IN ('DECIMAL', 'BIGINT', 'BOOLEAN') AND NOT {is_decimal(text_sql)}
        WHEN {isin_sql(name_sql, get_field_names_by_type(catalog, "string"))} THEN {type_sql} != 'STRING'
        WHEN {isin_sql(name_sql, get_field_names_by_type(catalog, "bigint"))}
            THEN {type_sql} != 'BOOLEAN' AND {parse_integral_decimal(text_sql)} IS NULL
        ELSE false
    END"""


def parse_records(
    requests: DataFrame,
    selected_fields: Sequence[str] = (),
    catalog: Catalog = RECORD_FIELDS,
) -> DataFrame:
    """Validate each body against the full catalog and locate ``selected_fields`` for ``fill_missing_fields``.

    Adds ``reason`` and ``bad_fields``. A body is malformed unless it is exactly one strict JSON object.
    String fields accept only strings. Numeric fields accept finite numbers, decimal strings and booleans,
    and bigint values must be integral. Nulls and unknown fields are allowed. Duplicate keys use the last value.
    """
    is_invalid = f"{_is_invalid_value('names[i]', catalog)} AND array_position(names, names[i]) = i + 1"
    invalid_names = f"transform(sent, (value, i) -> IF({is_invalid}, names[i], NULL))"
    parsed = _with_members(repartition_small_input(requests), catalog)
    validated = with_optimizer_barrier(
        parsed,
        "bad_fields",
        f"coalesce(sort_array(array_compact({invalid_names})), array())",
    )
    return with_field_positions(
        validated.withColumn("reason", rejection_reason(isnull("names"))),
        "names",
        selected_fields,
    )


def count_absent(catalog: Catalog = RECORD_FIELDS) -> str:
    """Build a SQL expression that counts the catalog fields missing from a parsed record."""
    return f"{len(catalog)} - size(array_distinct(filter(names, name -> {isin_sql('name', catalog)})))"


def explode_members(requests: DataFrame) -> DataFrame:
    """Explode each well-formed body into one row per member with its JSON value, preserving order and duplicates."""
    members = _with_members(requests, {}).select(
        "request_id",
        posexplode(reverse(arrays_zip("names", "sent"))).alias("ordinal", "member"),
    )
    return members.selectExpr(
        "request_id",
        "ordinal",
        "member.names AS field_name",
        "to_json(member.sent) AS json",
    )


def count_request_categories(
    parsed: DataFrame, selected_fields: Sequence[str]
) -> DataFrame:
    """Compute the distinct request count and first-seen time per selected ``column_name`` and ``category``."""
    categories_sql = (
        "transform(places, place -> try_cast(get(sent, place - 1) AS string)) AS texts"
    )
    requests = parsed.selectExpr("request_id", "received_at", categories_sql).distinct()
    cells = requests.select(
        "received_at", posexplode("texts").alias("position", "category")
    ).dropna()
    return cells.groupBy(
        lit(list(selected_fields))[col("position")].alias("column_name"), "category"
    ).agg(count("*").alias("n_requests"), F.min("received_at").alias("first_at"))


def field_coverage(requests: DataFrame, catalog: Catalog = RECORD_FIELDS) -> DataFrame:
    """Count the well-formed requests in which each known or unknown field is absent, null, invalid or valid."""
    well_formed = _with_members(
        requests.select("request_id", "body").distinct(), catalog
    ).where("names IS NOT NULL")
    state = f"IF(is_variant_null(value), 'null', IF({_is_invalid_value('name', catalog)}, 'invalid', 'valid'))"
    states = f"zip_with(names, sent, (name, value) -> named_struct('field_name', name, 'state', {state}))"
    deduplicated_states = f"filter({states}, (member, i) -> array_position(names, member.field_name) = i + 1)"
    members = f"IF(size(array_distinct(names)) = size(names), {states}, {deduplicated_states})"

    # Append a null member to each request to get the total request count in the same pass.
    counts = materialize(
        well_formed.selectExpr(f"inline(array_append({members}, NULL))")
        .groupBy("field_name")
        .agg(
            count("*").alias("n_sent"),
            *(
                count_if(col("state") == name).alias(f"n_{name}")
                for name in ("null", "invalid", "valid")
            ),
        )
    )
    n_requests = counts.where("field_name IS NULL").agg(F.sum("n_sent")).scalar()
    known_fields = create_small_df(
        requests.sparkSession,
        [(name, True) for name in catalog],
        "field_name string, known boolean",
    )
    coverage = (
        known_fields.join(counts.where("field_name IS NOT NULL"), "field_name", "full")
        .fillna(0)
        .fillna(False)
    )
    n_absent = (zeroifnull(n_requests) - col("n_sent")).alias("n_absent")
    return coverage.select(
        "field_name", "known", n_absent, "n_null", "n_invalid", "n_valid"
    )
