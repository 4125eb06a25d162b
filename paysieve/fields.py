"""Payment field names and types, and the default values for fields that a client omits."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import IntegralType, NumericType, StringType, StructType

KEY = "TransactionID"
LABEL = "isFraud"
TIME = "TransactionDT"
AMOUNT = "TransactionAmt"
CARD = "card1"
PROBABILITY = "fraud_probability"

# TransactionDT is the number of seconds since this date, in UTC.
REFERENCE_DATE = "2025-01-06"


def _numbered_names(prefix: str, count: int, width: int = 1) -> tuple[str, ...]:
    return tuple(f"{prefix}{number:0{width}d}" for number in range(1, count + 1))


# Scoring field names, in the groups that clients tend to send or omit together.
FIELD_GROUPS = {
    "card": _numbered_names("card", 6),
    "address": ("addr1", "addr2", "dist1", "dist2"),
    "email": ("P_emaildomain", "R_emaildomain"),
    "counts": _numbered_names("C", 14),
    "deltas": _numbered_names("D", 15),
    "matches": _numbered_names("M", 9),
    "measures": _numbered_names("V", 339),
    "identity": (*_numbered_names("id_", 38, width=2), "DeviceType", "DeviceInfo"),
}
FIELD_NAMES = (
    KEY,
    TIME,
    AMOUNT,
    "ProductCD",
    *(name for names in FIELD_GROUPS.values() for name in names),
)

# Fields that are not doubles. TEXT_ID_FIELDS are strings in tables and files, but numbers in JSON.
INTEGER_FIELDS = (KEY, TIME, CARD)
TEXT_FIELDS = (
    "ProductCD",
    "card4",
    "card6",
    *FIELD_GROUPS["email"],
    *FIELD_GROUPS["matches"],
    "DeviceType",
    "DeviceInfo",
)
TEXT_ID_FIELDS = tuple(
    f"id_{n}" for n in (12, 15, 16, 23, 27, 28, 29, 30, 31, 33, 34, 35, 36, 37, 38)
)

# Defaults for missing string fields. Missing numeric fields always default to 0.
RECORD_TEXT_DEFAULT = "unknown"
RECORD_MATCH_DEFAULT = "F"
UPLOAD_TEXT_DEFAULT = "0"
UPLOAD_CATEGORICAL_DEFAULT = "missing"
UPLOAD_CATEGORICAL_SUFFIXES = ("CD", "Type", "Info", "domain")


@dataclass(frozen=True)
class Field:
    """An optional input field. ``type`` is ``bigint``, ``double`` or ``string``."""

    type: str
    default: int | float | str


Catalog = Mapping[str, Field]

_BIGINT_FIELD = Field("bigint", 0)
_DOUBLE_FIELD = Field("double", 0.0)
_NUMERIC_CATALOG = {
    name: _BIGINT_FIELD if name in INTEGER_FIELDS else _DOUBLE_FIELD
    for name in FIELD_NAMES
}

RECORD_FIELDS: Catalog = {
    **_NUMERIC_CATALOG,
    **dict.fromkeys(TEXT_FIELDS, Field("string", RECORD_TEXT_DEFAULT)),
    **dict.fromkeys(FIELD_GROUPS["matches"], Field("string", RECORD_MATCH_DEFAULT)),
}

UPLOAD_FIELDS: Catalog = {
    **_NUMERIC_CATALOG,
    **dict.fromkeys(TEXT_FIELDS + TEXT_ID_FIELDS, Field("string", UPLOAD_TEXT_DEFAULT)),
    **{
        name: Field("string", UPLOAD_CATEGORICAL_DEFAULT)
        for name in TEXT_FIELDS
        if name.endswith(UPLOAD_CATEGORICAL_SUFFIXES)
    },
}


def clean_name(name: str) -> str:
    """Normalize a column name by trimming whitespace and replacing hyphens with underscores."""
    return name.strip().replace("-", "_")


def get_field_names_by_type(catalog: Catalog, field_type: str) -> list[str]:
    """Return the names of the catalog fields with the given type."""
    return [name for name, field in catalog.items() if field.type == field_type]


def override_defaults(catalog: Catalog, other: Catalog) -> Catalog:
    """Return a copy of ``catalog`` that uses the defaults from ``other`` for fields with matching name and type."""
    return {
        name: (
            replace(field, default=other[name].default)
            if name in other and other[name].type == field.type
            else field
        )
        for name, field in catalog.items()
    }


def catalog_from_schema(schema: StructType) -> Catalog:
    """Build a catalog from the numeric and string columns of a training schema, excluding the numeric label."""
    catalog = {}
    for column in schema.fields:
        if isinstance(column.dataType, StringType):
            catalog[column.name] = Field("string", RECORD_TEXT_DEFAULT)
        elif isinstance(column.dataType, NumericType) and column.name != LABEL:
            catalog[column.name] = (
                _BIGINT_FIELD
                if isinstance(column.dataType, IntegralType)
                else _DOUBLE_FIELD
            )
    return catalog
