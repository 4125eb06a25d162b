"""Convert payment columns to feature vectors using median imputation and one-hot encoding.

The fitted state is a DataFrame with one row per vector slot. A numeric slot holds its column's value,
or ``fill_value`` for null and NaN. A category slot holds 1 if its column is a string equal to ``category``
and 0 otherwise, so null and unseen values encode as all zeros.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler, VectorSlicer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    count,
    lit,
    octet_length,
    sort_array,
)

from paysieve.fields import KEY, LABEL
from paysieve.functions.matrices import (
    CACHED_ROWS,
    Cells,
    as_bytes,
    to_matrix,
    to_ml_vectors,
    concat_packed_sql,
    iter_row_slices,
    find_non_default_cells,
    vector_cells,
)
from paysieve.functions.sql import array_sql, literal, quoted
from paysieve.functions.vectors import VectorSpec, nominal_metadata
from paysieve.operators.categories import build_vocabularies
from paysieve.operators.columns import (
    numeric_columns,
    require_columns,
    text_columns,
    with_optimizer_barrier,
)
from paysieve.operators.identity import JoinInputs, attach_identity
from paysieve.operators.medians import medians
from paysieve.operators.packing import (
    NUMBERS,
    TEXTS,
    BinaryPackedTable,
    PackedTable,
    pack,
)
from paysieve.operators.partitioning import lookup_join
from paysieve.session import run_concurrently
from paysieve.sources.scratch import materialize
from paysieve.sources.tables import create_small_df

SLOTS_SCHEMA = (
    "slot bigint, column_name string, kind string, category string, fill_value double"
)

# Vocabularies up to this size are inlined as literals in the query plan. Larger ones use a lookup join.
MAX_INLINE_BYTES = 32 << 10
# MLlib stages and slot name metadata hold every category in memory, so larger vocabularies are rejected for those.
MAX_LISTED_BYTES = 64 << 20
_BYTES_PER_SLOT = 40
INDEXES_COL = "_indexes"


def impute_medians(df: DataFrame, medians_df: DataFrame) -> DataFrame:
    """Replace null and NaN with the fitted medians, preserving column types and all other values."""
    return df.fillna(dict(medians_df.select("column_name", "median_value").collect()))


def _index_array(index_exprs: Sequence[str]) -> Column:
    return F.expr(array_sql((f"int({expr})" for expr in index_exprs), "int"))


@dataclass(frozen=True)
class Preprocessing:
    """Fitted preprocessing. ``slots`` follows ``SLOTS_SCHEMA``."""

    slots: DataFrame

    @cached_property
    def blocks(self) -> list[Row]:
        """One row per input column in slot order: name, kind, slot range and count, fill value and vocabulary bytes."""
        blocks_df = self.slots.groupBy("column_name", "kind").agg(
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
            count("*").alias("n_slots"),
            F.min("fill_value").alias("fill_value"),
            F.sum(octet_length("category") + _BYTES_PER_SLOT).alias("n_bytes"),
        )
        return sorted(blocks_df.collect(), key=lambda block: block.first_slot)

    @property
    def columns(self) -> list[str]:
        """The input column names."""
        return [block.column_name for block in self.blocks]

    @property
    def width(self) -> int:
        """The number of slots in the feature vector."""
        return sum(block.n_slots for block in self.blocks)

    @property
    def _numeric(self) -> list[Row]:
        return [block for block in self.blocks if block.kind == "numeric"]

    @property
    def _categorical(self) -> list[Row]:
        return [block for block in self.blocks if block.kind == "category"]

    @property
    def _is_in_standard_order(self) -> bool:
        """Whether numeric slots come first and each column's category slots are contiguous, as after fitting."""
        is_contiguous = all(
            block.last_slot - block.first_slot < block.n_slots for block in self.blocks
        )
        return is_contiguous and self.blocks == self._numeric + self._categorical

    @cached_property
    def listed_slots(self) -> list[Row]:
        """All slots, collected to the driver in standard order. Raises ``ValueError`` above ``MAX_LISTED_BYTES``."""
        if sum(block.n_bytes for block in self.blocks) > MAX_LISTED_BYTES:
            raise ValueError(
                f"the vocabularies exceed {MAX_LISTED_BYTES:,} bytes; drop the id-like text columns"
            )
        block_order = {
            (b.column_name, b.kind): i
            for i, b in enumerate(self._numeric + self._categorical)
        }
        return sorted(
            self.slots.collect(),
            key=lambda slot: (block_order[slot.column_name, slot.kind], slot.slot),
        )

    @cached_property
    def _inline_vocabularies(self) -> dict[str, dict[str, int]]:
        inline_cols = [
            b.column_name
            for b in self.blocks
            if b.kind == "category" and b.n_bytes <= MAX_INLINE_BYTES
        ]
        vocabularies = defaultdict(dict)
        for slot in sorted(
            self.slots.where(col("column_name").isin(inline_cols)).collect(),
            key=lambda row: row.slot,
        ):
            vocabularies[slot.column_name][slot.category] = slot.slot
        return dict(vocabularies)

    def pack(self, df: DataFrame, keep: Sequence[str]) -> PackedTable:
        """Pack the input columns for encoding. Raises if any is missing. Numeric values never match a category."""
        require_columns(df.columns, self.columns)
        categorical_cols = {block.column_name for block in self._categorical}
        text_cols = [name for name in text_columns(df) if name in categorical_cols]
        return pack(df, [block.column_name for block in self._numeric], text_cols, keep)

    def _find_hot_slots(self, packed: PackedTable) -> tuple[DataFrame, dict[str, str]]:
        """Return a DataFrame and, per string column, a SQL expression over it for the active one-hot slot or null."""
        df = with_optimizer_barrier(packed.rows, NUMBERS)
        slot_exprs = {}
        vocabulary_bytes = {block.column_name: block.n_bytes for block in self.blocks}
        for i, name in enumerate(packed.text):
            if vocabulary := self._inline_vocabularies.get(name):
                entries = ", ".join(
                    f"{literal(category)}, {slot}"
                    for category, slot in vocabulary.items()
                )
                slot_exprs[name] = f"try_element_at(map({entries}), {TEXTS}[{i}])"
            elif name in vocabulary_bytes:
                lookup_df = self.slots.where(col("column_name") == name)
                lookup_df = lookup_df.selectExpr(
                    "category AS _category", f"int(slot) AS _slot{i}"
                )
                df = df.withColumn("_category", col(TEXTS)[i])
                df = lookup_join(
                    df, lookup_df, "_category", table_bytes=vocabulary_bytes[name]
                )
                slot_exprs[name] = f"_slot{i}"
        return df, slot_exprs

    def _imputation(self, packed: PackedTable) -> tuple[str, str]:
        """Return SQL expressions for the count of missing numeric values and for the imputed numeric array."""
        positions_sql = array_sql(
            (str(packed.numeric.index(block.column_name)) for block in self._numeric),
            "int",
        )
        fills_sql = array_sql(
            (literal(block.fill_value) for block in self._numeric), "double"
        )
        value_sql = f"nanvl({NUMBERS}[i], NULL)"
        n_missing_sql = f"size(filter({positions_sql}, i -> {value_sql} IS NULL))"
        return (
            n_missing_sql,
            f"zip_with({positions_sql}, {fills_sql}, (i, fill) -> coalesce({value_sql}, fill))",
        )

    def encode(self, packed: PackedTable) -> DataFrame:
        """Return the ``keep`` columns, ``n_features``, ``n_imputed``, imputed ``numbers`` and sorted ``hot_slots``."""
        (df, slot_exprs), (n_missing_sql, imputed_sql) = self._find_hot_slots(
            packed
        ), self._imputation(packed)
        return df.selectExpr(
            *map(quoted, packed.keep),
            f"{self.width} AS n_features",
            f"{n_missing_sql} AS n_imputed",
            f"{imputed_sql} AS numbers",
            f"sort_array(array_compact({array_sql(slot_exprs.values(), 'int')})) AS hot_slots",
        )

    def sparse_rows(self, packed: PackedTable) -> DataFrame:
        """Return the ``keep`` columns, ``n_features``, the sorted non-zero ``slots`` and their ``slot_values``."""
        numeric_slots = [block.first_slot for block in self._numeric]
        nonzero_sql = f"zip_with({array_sql(map(str, numeric_slots), 'int')}, numbers, (slot, x) -> IF(x = 0, -1, slot))"
        sparse_df = self.encode(packed).selectExpr(
            *map(quoted, packed.keep),
            "n_features",
            f"concat(array_remove({nonzero_sql}, -1), hot_slots) AS slots",
            "concat(array_remove(numbers, 0D), array_repeat(1D, size(hot_slots))) AS slot_values",
        )
        if numeric_slots == list(range(len(numeric_slots))):
            return sparse_df
        sorted_entries = sort_array(arrays_zip("slots", "slot_values"))
        return sparse_df.withColumns(
            {
                "slots": sorted_entries["slots"],
                "slot_values": sorted_entries["slot_values"],
            }
        )

    def _find_indexes(self, packed: PackedTable) -> tuple[DataFrame, list[str]]:
        """Return a DataFrame and, per categorical column, a SQL expression over it for the category index."""
        ordered = self
        if not self._is_in_standard_order:
            renumbered_slots = [
                (i, *slot[1:]) for i, slot in enumerate(self.listed_slots)
            ]
            ordered = Preprocessing(
                create_small_df(self.slots.sparkSession, renumbered_slots, SLOTS_SCHEMA)
            )
        df, slot_exprs = ordered._find_hot_slots(packed)
        index_exprs = [
            f"coalesce({slot_exprs.get(block.column_name, 'NULL')} - {block.first_slot}, {block.n_slots})"
            for block in ordered._categorical
        ]
        return df, index_exprs

    def vectors(self, packed: PackedTable) -> DataFrame:
        """Return the ``keep`` columns and ``features``, a full-width MLlib vector with category slots marked binary."""
        df, index_exprs = self._find_indexes(packed)
        return df.select(
            *map(quoted, packed.keep),
            self.features(NUMBERS, packed.numeric, index_exprs),
        )

    def ingredients(self, packed: PackedTable) -> DataFrame:
        """Return the ``keep`` columns, ``NUMBERS`` and the category indexes in ``INDEXES_COL``.

        For a compacted table, these are much smaller than the assembled feature vectors.
        """
        df, index_exprs = self._find_indexes(packed)
        numbers_col = col(NUMBERS).alias(
            NUMBERS, metadata={"names": list(packed.numeric)}
        )
        return df.select(
            *map(quoted, packed.keep),
            numbers_col,
            _index_array(index_exprs).alias(INDEXES_COL),
        )

    def recipe(self, rows: DataFrame) -> VectorSpec:
        """Return a spec that builds ``features`` from ``ingredients`` output if present, or reads the stored column."""
        if INDEXES_COL not in rows.columns:
            return VectorSpec.of_stored("features")
        return self._recipe(
            col(NUMBERS), rows.schema[NUMBERS].metadata["names"], col(INDEXES_COL)
        )

    def features(
        self, numbers_sql: str, names: Sequence[str], index_exprs: Sequence[str]
    ) -> Column:
        """Build feature vectors in batches, equivalent to imputation followed by the ``assembly`` stages.

        ``numbers_sql`` is a SQL expression for an array of the numeric columns in ``names``. ``index_exprs`` holds
        a SQL expression for each categorical column's category index.
        """
        return self._recipe(
            F.expr(numbers_sql), names, _index_array(index_exprs)
        ).column

    def _recipe(
        self, numbers_col: Column, names: Sequence[str], indexes_col: Column
    ) -> VectorSpec:
        """Build the feature vector spec. Rows where ``numbers_col`` itself is null get a zero vector."""
        positions = [names.index(block.column_name) for block in self._numeric]
        n_features = self.width
        fill_values = np.array([block.fill_value for block in self._numeric])
        sizes = np.array([block.n_slots for block in self._categorical], np.int32)
        first_slots = np.append(
            np.arange(len(positions)), len(positions) + sizes.cumsum() - sizes
        ).astype(np.int32)
        is_ordered, slot_map = self._is_in_standard_order, np.arange(n_features)
        if not is_ordered:
            slot_map = np.argsort(
                [slot.slot for slot in self.listed_slots], kind="stable"
            ).argsort()

        def assemble_chunk(values: np.ndarray, indexes: np.ndarray) -> pa.Array:
            values = np.hstack(
                [np.where(np.isnan(values), fill_values, values), indexes < sizes]
            )
            slots = np.tile(first_slots, (len(values), 1))
            slots[:, len(positions) :] += indexes % sizes
            if not is_ordered:
                order = slot_map[slots].argsort()
                slots, values = (
                    np.take_along_axis(matrix, order, axis=1)
                    for matrix in (slot_map[slots], values)
                )
            return to_ml_vectors(slots, values, n_features)

        def build_vectors(values: pa.Array, indexes: pa.Array) -> pa.Array:
            if values.null_count:
                is_valid = values.is_valid().to_numpy(zero_copy_only=False)
                vectors = (
                    [build_vectors(values.filter(is_valid), indexes.filter(is_valid))]
                    if is_valid.any()
                    else []
                )
                zero_vector = to_ml_vectors(
                    np.empty((1, 0), np.int32), np.empty((1, 0)), n_features
                )
                return pa.concat_arrays([zero_vector, *vectors]).take(
                    is_valid.cumsum() * is_valid
                )
            chunks = (
                (to_matrix(values[rows]), to_matrix(indexes[rows]))
                for rows in iter_row_slices(len(values), CACHED_ROWS)
            )
            return pa.concat_arrays(
                [
                    assemble_chunk(numeric.take(positions, axis=1), categorical)
                    for numeric, categorical in chunks
                ]
            )

        def build_cells(values: pa.Array, indexes: pa.Array) -> Cells:
            if values.null_count or pa.types.is_nested(values.type):
                return vector_cells(build_vectors(values, indexes))
            (rows, slots, values), indexes = find_non_default_cells(
                values, positions, fill_values
            ), to_matrix(indexes)
            hot_rows, hot_cols = (indexes < sizes).nonzero()
            slots = np.append(
                slots,
                first_slots[len(positions) + hot_cols] + indexes[hot_rows, hot_cols],
            )
            defaults = np.zeros(n_features)
            defaults[slot_map[: len(positions)]] = fill_values
            return (
                np.append(rows, hot_rows),
                slot_map[slots],
                np.append(values, np.ones(len(hot_cols))),
                defaults,
            )

        slots_by_kind = {
            "numeric": slot_map[: len(positions)].tolist(),
            "binary": slot_map[len(positions) :].tolist(),
        }
        attrs = {
            kind: [{"idx": slot} for slot in slots]
            for kind, slots in slots_by_kind.items()
            if slots
        }
        features_col = arrow_udf(build_vectors, VectorUDT())(numbers_col, indexes_col)
        features_col = features_col.alias(
            "features", metadata={"ml_attr": {"attrs": attrs, "num_attrs": n_features}}
        )
        return VectorSpec(features_col, [numbers_col, indexes_col], build_cells)

    def assembly(
        self, imputed_cols: list[str], index_cols: list[str], one_hot_cols: list[str]
    ) -> list[Transformer]:
        """Return MLlib stages that assemble ``features`` from imputed numeric columns and category index columns.

        The index after a column's last category represents null and unseen values. ``one_hot_cols`` names the
        encoder's output columns.
        """
        stages = []
        if index_cols:
            index_metadata = (
                nominal_metadata(block.n_slots + 1) for block in self._categorical
            )
            placeholder_cols = [
                lit(0.0).alias(name, metadata=meta)
                for name, meta in zip(index_cols, index_metadata)
            ]
            encoder = OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
            stages.append(
                encoder.fit(self.slots.sparkSession.range(0).select(*placeholder_cols))
            )
        if self._is_in_standard_order:
            return [
                *stages,
                VectorAssembler(
                    inputCols=imputed_cols + one_hot_cols, outputCol="features"
                ),
            ]
        order = sorted(range(self.width), key=lambda i: self.listed_slots[i].slot)
        assembler = VectorAssembler(
            inputCols=imputed_cols + one_hot_cols, outputCol="unordered_features"
        )
        return [
            *stages,
            assembler,
            VectorSlicer(
                inputCol="unordered_features", outputCol="features", indices=order
            ),
        ]


def pack_features(df: DataFrame, keep: Sequence[str] = ()) -> PackedTable:
    """Pack the candidate features: all numeric and string columns except the key, the label and ``keep``."""
    excluded_cols = (KEY, LABEL, *keep)
    return pack(
        df, numeric_columns(df, excluded_cols), text_columns(df, excluded_cols), keep
    )


def pack_joined_features(
    tables: JoinInputs, keep: Sequence[str], labels_df: DataFrame | None = None
) -> BinaryPackedTable:
    """Like ``pack_features`` on the joined tables, but compacts both sides before the join to reduce shuffle size.

    ``keep`` lists the join key and any other passthrough columns. If ``labels_df`` (one row per key) is given, it is
    joined to the compacted transactions, and unlabelled transactions are dropped.
    """
    payments, identity = (
        pack_features(df, [name for name in keep if name in df.columns])
        for df in tables
    )
    # Unlike a batch map operation, a UDF can be pruned by Spark from the scan that counts the identity table's keys.
    identity_df = identity.rows.withColumn(
        NUMBERS, arrow_udf(as_bytes, "binary")(NUMBERS)
    )
    identity_df = identity_df.toDF(*identity.keep, "_more_numbers", "_more_texts")
    df = payments.compacted(store=lambda rows: rows).rows
    if labels_df is not None:
        df = df.join(labels_df.hint("merge"), KEY)
    df = attach_identity(df, identity_df, may_broadcast=False).selectExpr(
        *map(quoted, keep),
        f"{concat_packed_sql(NUMBERS, len(payments.numeric), '_more_numbers', len(identity.numeric))} AS {NUMBERS}",
        f"{TEXTS} || coalesce(_more_texts, array_repeat(string(NULL), {len(identity.text)})) AS {TEXTS}",
    )
    return BinaryPackedTable(
        df,
        [*payments.numeric, *identity.numeric],
        [*payments.text, *identity.text],
        keep,
    )


def fit_preprocessing(train: PackedTable) -> Preprocessing:
    """Fit medians and vocabularies for the packed columns, skipping those with too many missing values.

    Numeric columns take the first slots, sorted by name in code-point order. String columns follow in the same
    order, each with its categories sorted by descending frequency.
    """
    spark = train.rows.sparkSession
    median_rows, vocabulary_df = run_concurrently(
        spark,
        [
            lambda: medians(train).select("column_name", "median_value").collect(),
            lambda: materialize(build_vocabularies(train)),
        ],
    )
    numeric_slots = [
        (slot, name, "numeric", "", median)
        for slot, (name, median) in enumerate(sorted(median_rows))
    ]
    widths = dict(
        sorted(
            vocabulary_df.where("category_index = 0")
            .select("column_name", "block_width")
            .collect()
        )
    )
    offsets = zip(widths, accumulate(widths.values(), initial=len(numeric_slots)))
    offsets_df = broadcast(
        create_small_df(spark, offsets, "column_name string, first_slot bigint")
    )
    category_slots_df = vocabulary_df.join(offsets_df, "column_name").selectExpr(
        "first_slot + category_index AS slot",
        "column_name",
        "'category' AS kind",
        "category",
        "0D AS fill_value",
    )
    return Preprocessing(
        create_small_df(spark, numeric_slots, SLOTS_SCHEMA).unionByName(
            category_slots_df
        )
    )
