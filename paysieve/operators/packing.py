"""Pack wide tables into two array columns.

Spark generates code for every column in every step, and with hundreds of columns codegen costs more than
the computation itself. Packed rows are cheap to shuffle and checkpoint, and unpivot into (position, value)
cells that a single small aggregation can count before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, posexplode_outer

from paysieve.functions.matrices import (
    as_bytes,
    count_values,
    iter_row_slices,
    take_cells,
)
from paysieve.functions.sql import array_sql, quoted
from paysieve.sources.scratch import Stage, materialize

NUMBERS, TEXTS = "_numbers", "_texts"


def _unpivot(df: DataFrame, array_col: str, keep: Sequence[str] = ()) -> DataFrame:
    # posexplode_outer stops the optimizer from building the array a second time for an emptiness check.
    cell = posexplode_outer(array_col).alias("position", "value")
    return df.select(*map(quoted, keep), cell).where("position IS NOT NULL")


@dataclass(frozen=True)
class PackedTable:
    """A table with its ``numeric`` columns packed into ``NUMBERS`` and its ``text`` columns into ``TEXTS``.

    ``rows`` holds both arrays and the ``keep`` columns. Spark does not prune an array's source columns, so the
    unpacked DataFrame is also retained in ``wide`` until the rows are checkpointed.
    """

    rows: DataFrame
    numeric: Sequence[str]
    text: Sequence[str]
    keep: Sequence[str]
    wide: DataFrame | None = None

    def where(self, condition: Column) -> PackedTable:
        """Filter rows by a condition on the ``keep`` columns."""
        wide = None if self.wide is None else self.wide.where(condition)
        return replace(self, rows=self.rows.where(condition), wide=wide)

    def materialized(self, store: Stage = materialize) -> PackedTable:
        """Materialize the rows for reuse across multiple passes, using a checkpoint by default."""
        return replace(self, rows=store(self.rows), wide=None)

    def compacted(self, store: Stage = materialize) -> BinaryPackedTable:
        """Encode the numeric array as binary and materialize the rows for vectorized processing."""

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_row_slices(len(batch))
            ):
                yield chunk.drop_columns(NUMBERS).append_column(
                    NUMBERS, as_bytes(chunk[NUMBERS])
                )

        schema = (
            self.rows.drop(NUMBERS).withColumn(NUMBERS, lit(None).cast("binary")).schema
        )
        return BinaryPackedTable(
            store(self.rows.mapInArrow(encode_batches, schema)),
            self.numeric,
            self.text,
            self.keep,
        )

    def number_cells(self) -> DataFrame:
        """Unpivot the numeric columns into a zero-based ``position`` and a double ``value``, alongside ``keep``."""
        return _unpivot(self.rows, NUMBERS, self.keep)

    def number_counts(self) -> DataFrame:
        """Return partial counts ``n`` per numeric ``position`` and ``value``. A pair may appear more than once."""
        return self.rows.select(NUMBERS).mapInArrow(
            count_values, "position int, value double, n bigint"
        )

    def cells_of(self, columns: Sequence[str]) -> DataFrame:
        """Unpivot the given numeric columns into ``position`` (the index in ``columns``) and ``value``.

        Other columns are pruned from the scan when ``wide`` is available.
        """
        if self.wide is not None:
            return pack(self.wide, columns).number_cells()
        return unpivot_expressions(
            self.rows,
            (f"{NUMBERS}[{self.numeric.index(name)}]" for name in columns),
            "double",
        )

    def text_cells(self) -> DataFrame:
        """Unpivot the text columns into a zero-based ``position`` and a ``value``, alongside ``keep``."""
        return _unpivot(self.rows, TEXTS, self.keep)


class BinaryPackedTable(PackedTable):
    """A packed table with ``NUMBERS`` encoded as one binary value, used to compute medians and build vectors.

    Spark serializes arrays element by element on every write, read or transfer to Python, but only copies bytes.
    """

    def compacted(self, store: Stage = materialize) -> BinaryPackedTable:
        """Materialize the rows, which are already binary-encoded."""
        return self.materialized(store)

    def _array_of(self, columns: Sequence[str]) -> Column:
        positions = [self.numeric.index(name) for name in columns]

        @arrow_udf("array<double>")
        def decode_columns(encoded: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    take_cells(encoded[row_slice], positions)
                    for row_slice in iter_row_slices(len(encoded))
                ]
            )

        return decode_columns(NUMBERS)

    def number_cells(self) -> DataFrame:
        """Decode and unpivot all numeric columns. See ``PackedTable.number_cells``."""
        return _unpivot(
            self.rows.withColumn(NUMBERS, self._array_of(self.numeric)),
            NUMBERS,
            self.keep,
        )

    def cells_of(self, columns: Sequence[str]) -> DataFrame:
        """Unpivot the given columns as in ``PackedTable.cells_of``. Other columns are read but not decoded."""
        return _unpivot(
            self.rows.select(self._array_of(columns).alias(NUMBERS)), NUMBERS
        )

    def unpacked(self, columns: Sequence[str]) -> DataFrame:
        """Return ``keep`` and any packed columns listed in ``columns``. Numeric columns are returned as doubles."""
        numeric_cols = [name for name in self.numeric if name in columns]
        return self.rows.withColumn(NUMBERS, self._array_of(numeric_cols)).selectExpr(
            *map(quoted, self.keep),
            *(
                f"{NUMBERS}[{i}] AS {quoted(name)}"
                for i, name in enumerate(numeric_cols)
            ),
            *(
                f"{TEXTS}[{i}] AS {quoted(name)}"
                for i, name in enumerate(self.text)
                if name in columns
            ),
        )


def pack(
    df: DataFrame,
    numeric: Sequence[str] = (),
    text: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> PackedTable:
    """Pack the ``numeric`` and ``text`` columns into arrays, passing the ``keep`` columns through."""
    numeric_sql = array_sql((f"double({quoted(name)})" for name in numeric), "double")
    text_sql = array_sql((f"string({quoted(name)})" for name in text), "string")
    packed = df.selectExpr(
        *map(quoted, keep), f"{numeric_sql} AS {NUMBERS}", f"{text_sql} AS {TEXTS}"
    )
    return PackedTable(packed, numeric, text, keep, df)


def unpivot_expressions(
    df: DataFrame, exprs: Iterable[str], value_type: str
) -> DataFrame:
    """Evaluate the SQL expressions for each row and unpivot the results into ``position`` and ``value``."""
    return _unpivot(
        df.selectExpr(f"{array_sql(exprs, value_type)} AS derived"), "derived"
    )
