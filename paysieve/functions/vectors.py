"""Helpers for reading MLlib vectors with native JVM expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    get,
    posexplode,
    size,
    unwrap_udt,
    when,
)

from paysieve.functions.matrices import Cells, vector_cells


class VectorSpec(NamedTuple):
    """A vector ``column`` and an equivalent ``cells`` function that tasks apply to a batch of ``inputs``."""

    column: Column
    inputs: Sequence[Column]
    cells: Callable[..., Cells]

    @classmethod
    def of_stored(cls, vector: str) -> VectorSpec:
        """Create a spec for an existing vector column."""
        return cls(col(vector), [unwrap_udt(vector).alias(vector)], vector_cells)


def nominal_metadata(n_values: int) -> dict:
    """Return MLlib metadata that marks a column as categorical, with indices in ``range(n_values)``."""
    return {"ml_attr": {"type": "nominal", "num_vals": n_values}}


def fraud_entry(vector: str) -> Column:
    """Return the fraud class element of a per-class vector, or null if the vector is null or too short."""
    return when(col(vector).isNotNull(), get(vector_to_array(col(vector)), 1))


def vector_size(vector: str) -> Column:
    """Return the size of a dense or sparse vector."""
    unwrapped = unwrap_udt(vector)
    return coalesce(unwrapped["size"], size(unwrapped["values"]))


def explode_vector(df: DataFrame, vector: str) -> DataFrame:
    """Explode vectors into (``slot``, ``value``) rows. Cost scales with the stored entries, not the vector size."""
    unwrapped_df = df.select(unwrap_udt(vector).alias("stored"))
    exploded_df = unwrapped_df.select(
        posexplode(arrays_zip(coalesce("stored.indices", array()), "stored.values"))
    )
    return exploded_df.select(
        coalesce("col.0", "pos").alias("slot"), col("col.values").alias("value")
    )


def sum_by_slot(df: DataFrame, vector: str) -> DataFrame:
    """Sum the vectors into a ``total`` for each ``slot`` that is stored in at least one row."""
    return explode_vector(df, vector).groupBy("slot").agg(F.sum("value").alias("total"))


def get_slot_metadata(df: DataFrame, vector: str) -> list[tuple[int, str, str]]:
    """Return the index, name and type of each slot from the vector column's metadata."""
    attrs_by_type = df.schema[vector].metadata["ml_attr"].get("attrs", {})
    return [
        (slot["idx"], slot.get("name"), attr_type)
        for attr_type, slots in attrs_by_type.items()
        for slot in slots
    ]
