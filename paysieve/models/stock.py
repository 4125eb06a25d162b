"""Import and export models in MLlib's native format: a preprocessing ``PipelineModel`` and a ``GBTClassificationModel``.

These models can be loaded and scored with plain Spark. Importing converts one to the slot and node tables that every
job in this library can serve, and exporting does the reverse. Neither direction retrains the model.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import (
    Imputer,
    ImputerModel,
    OneHotEncoderModel,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.sql import DataFrame, SparkSession

from paysieve.fields import INTEGER_FIELDS
from paysieve.functions.sql import array_sql, literal, quoted
from paysieve.models.preprocessing import SLOTS_SCHEMA, Preprocessing
from paysieve.models.trees import BoostedTrees
from paysieve.sources.tables import create_small_df

_AS_DOUBLE = "_as_double"


def _build_double_cast_stage(columns: Sequence[str]) -> SQLTransformer:
    casts = ", ".join(
        f"CAST({quoted(name)} AS DOUBLE) AS {quoted(name + _AS_DOUBLE)}"
        for name in columns
    )
    return SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__")


def _to_java_array(element_class, items: Sequence, *inner_dims: int):
    array = SparkContext._gateway.new_array(element_class, len(items), *inner_dims)
    array[:] = items
    return array


def _build_string_indexer(
    vocabularies: dict[str, list[str]], output_cols: list[str]
) -> StringIndexerModel:
    """Build the indexer directly in the JVM, because ``from_arrays_of_labels`` pads shorter vocabularies with nulls."""
    java_string = SparkContext._jvm.java.lang.String
    labels = _to_java_array(
        java_string,
        [
            _to_java_array(java_string, categories)
            for categories in vocabularies.values()
        ],
        0,
    )
    indexer = StringIndexerModel(
        SparkContext._jvm.org.apache.spark.ml.feature.StringIndexerModel(labels)
    )
    return (
        indexer.setInputCols(list(vocabularies))
        .setOutputCols(output_cols)
        .setHandleInvalid("keep")
    )


def to_mllib_pipeline(preprocessing: Preprocessing) -> PipelineModel:
    """Convert fitted preprocessing to an MLlib pipeline.

    The pipeline adds ``<c>_imputed`` for numeric columns, ``<c>_idx`` and ``<c>_ohe`` for string columns,
    and ``features``.
    """
    stages = []
    fill_values = {}
    vocabularies = defaultdict(list)
    for slot in preprocessing.listed_slots:
        if slot.kind == "numeric":
            fill_values[slot.column_name] = slot.fill_value
        else:
            vocabularies[slot.column_name].append(slot.category)

    def add_casts(needs_cast: dict[str, bool]) -> list[str]:
        if any(needs_cast.values()):
            stages.append(
                _build_double_cast_stage(
                    [name for name, needed in needs_cast.items() if needed]
                )
            )
        return [name + _AS_DOUBLE * needed for name, needed in needs_cast.items()]

    imputed_cols, index_cols = [f"{name}_imputed" for name in fill_values], [
        f"{name}_idx" for name in vocabularies
    ]
    if fill_values:
        # Imputer truncates fill values to the column type. Fitting it on a single row makes that row its fill values.
        input_cols = add_casts(
            {
                name: name in INTEGER_FIELDS and not fill.is_integer()
                for name, fill in fill_values.items()
            }
        )
        schema = ", ".join(f"{quoted(name)} double" for name in input_cols)
        fill_values_df = create_small_df(
            preprocessing.slots.sparkSession, [list(fill_values.values())], schema
        )
        stages.append(
            Imputer(strategy="mean", inputCols=input_cols, outputCols=imputed_cols).fit(
                fill_values_df
            )
        )
    if vocabularies:
        stages.append(_build_string_indexer(vocabularies, index_cols))
        # OneHotEncoder names slots from the label metadata and fails on an empty label. Casting drops that metadata.
        index_cols = add_casts(
            {
                name: "" in categories
                for name, categories in zip(index_cols, vocabularies.values())
            }
        )
    return PipelineModel(
        stages
        + preprocessing.assembly(
            imputed_cols, index_cols, [f"{name}_ohe" for name in vocabularies]
        )
    )


def with_named_features(
    preprocessing: Preprocessing, *dfs: DataFrame
) -> Iterator[DataFrame]:
    """Yield each DataFrame with the ``to_mllib_pipeline`` columns and slot names and types in ``features`` metadata."""
    attrs = defaultdict(list)
    for slot in preprocessing.listed_slots:
        kind, suffix = (
            ("numeric", "imputed")
            if slot.kind == "numeric"
            else ("binary", f"ohe_{slot.category}")
        )
        attrs[kind].append({"idx": slot.slot, "name": f"{slot.column_name}_{suffix}"})
    pipeline = to_mllib_pipeline(preprocessing)
    for df in dfs:
        transformed_df = pipeline.transform(df)
        temp_cols = [
            name
            for name in transformed_df.columns
            if name.endswith(_AS_DOUBLE) and name not in df.columns
        ]
        metadata = {"ml_attr": {"attrs": attrs, "num_attrs": preprocessing.width}}
        yield transformed_df.drop(*temp_cols).withMetadata("features", metadata)


class TreeNode(NamedTuple):
    """A leaf, or a split node with its child node ids and ``gain`` (the impurity decrease per row)."""

    value: float
    left: int = -1
    right: int = -1
    slot: int = -1
    threshold: float = 0.0
    n_rows: int = 0
    gain: float = 0.0


Tree = Sequence[TreeNode] | Mapping[int, TreeNode]


def build_gbt_model(
    trees: Sequence[Tree], weights: Sequence[float], n_features: int
) -> GBTClassificationModel:
    """Build an MLlib GBT model from trees rooted at node 0, with only the statistics needed for feature importances."""
    spark_pkg = SparkContext._jvm.org.apache.spark
    java_double = SparkContext._jvm.double
    leaf_cls = spark_pkg.ml.tree.LeafNode
    internal_cls = spark_pkg.ml.tree.InternalNode
    split_cls = spark_pkg.ml.tree.ContinuousSplit
    tree_cls = spark_pkg.ml.regression.DecisionTreeRegressionModel
    stats_cls = spark_pkg.mllib.tree.impurity.VarianceCalculator

    @cache
    def build_stats(n_rows: int):
        stats = SparkContext._gateway.new_array(java_double, 3)
        stats[0] = float(n_rows)
        return stats_cls(stats, n_rows)

    def build_node(nodes: Tree, node_id: int):
        node = nodes[node_id]
        if node.left < 0:
            return leaf_cls(node.value, 0.0, build_stats(0))
        children = build_node(nodes, node.left), build_node(nodes, node.right)
        return internal_cls(
            node.value,
            0.0,
            node.gain,
            *children,
            split_cls(node.slot, node.threshold),
            build_stats(node.n_rows),
        )

    java_trees = _to_java_array(
        tree_cls,
        [
            tree_cls(f"tree_{i}", build_node(nodes, 0), n_features)
            for i, nodes in enumerate(trees)
        ],
    )
    java_model = spark_pkg.ml.classification.GBTClassificationModel(
        "boosted", java_trees, _to_java_array(java_double, weights), n_features, 2
    )
    return GBTClassificationModel(java_model)


def to_mllib_classifier(model: BoostedTrees) -> GBTClassificationModel:
    """Convert boosted trees to an MLlib model. Row counts and impurities are zero, as the node table omits them."""
    trees = defaultdict(dict)
    for row in model.node_rows:
        node = TreeNode(
            row.node_value, row.left_child, row.right_child, row.slot, row.threshold
        )
        trees[row.tree_no][row.node_no] = node
    weights = {
        row.tree_no: row.tree_weight for row in model.node_rows if row.node_no == 0
    }
    tree_ids = sorted(trees)
    return build_gbt_model(
        [trees[i] for i in tree_ids],
        [weights[i] for i in tree_ids],
        model.preprocessing.width,
    )


def read_tree_nodes(
    spark: SparkSession, classifier_folder: str, tree_weights: Sequence[float]
) -> DataFrame:
    """Read a saved MLlib GBT model into a node table.

    MLlib stores a split on a binary feature as the list of categories that go left. This is converted to a
    threshold split, with the children swapped if 1 goes left and 0 does not.
    """
    nodes_df = spark.read.parquet(f"{classifier_folder}/data").selectExpr(
        "treeID",
        "nodeData.*",
        "nodeData.split.numCategories > 0 AS is_listed",
        "nodeData.split.leftCategoriesOrThreshold AS test",
    )
    is_swapped = "is_listed AND test = array(1D)"
    return nodes_df.selectExpr(
        "bigint(treeID) AS tree_no",
        "bigint(id) AS node_no",
        f"bigint(IF({is_swapped}, rightChild, leftChild)) AS left_child",
        f"bigint(IF({is_swapped}, leftChild, rightChild)) AS right_child",
        "bigint(split.featureIndex) AS slot",
        "IF(is_listed, size(test) - 0.5D, coalesce(get(test, 0), 0D)) AS threshold",
        "prediction AS node_value",
        f"{array_sql(map(literal, tree_weights), 'double')}[treeID] AS tree_weight",
    )


class _IndexedColumn(NamedTuple):
    column_name: str
    labels: Sequence[str]


def _get_input_output_cols(stage: Transformer) -> list[tuple[str, str]]:
    if stage.isSet("inputCols"):
        return list(zip(stage.getInputCols(), stage.getOutputCols()))
    return [(stage.getInputCol(), stage.getOutputCol())]


def _trace_slots(stages: Sequence[Transformer], features_col: str) -> list[tuple]:
    """Trace column lineage through ``stages`` to describe each slot of ``features_col`` as in ``SLOTS_SCHEMA``."""
    source_cols: dict[str, str] = {}
    indexed_cols: dict[str, _IndexedColumn] = {}
    slots: dict[str, list[tuple]] = {}

    def get_upstream(outputs: dict, name: str):
        if name not in outputs:
            raise ValueError(
                f"cannot import {name}: a feature must be an imputed number or one-hot encoded text"
            )
        return outputs[name]

    for stage in stages:
        if isinstance(stage, ImputerModel) and math.isnan(stage.getMissingValue()):
            fill_values = stage.surrogateDF.first()
            for input_col, output_col in _get_input_output_cols(stage):
                fill = (
                    float(math.trunc(fill_values[input_col]))
                    if input_col in INTEGER_FIELDS
                    else fill_values[input_col]
                )
                slots[output_col] = [
                    (source_cols.get(input_col, input_col), "numeric", "", fill)
                ]
        elif isinstance(stage, StringIndexerModel):
            for (input_col, output_col), labels in zip(
                _get_input_output_cols(stage), stage.labelsArray
            ):
                indexed_cols[output_col] = _IndexedColumn(input_col, labels)
        elif isinstance(stage, OneHotEncoderModel):
            for (input_col, output_col), size in zip(
                _get_input_output_cols(stage), stage.categorySizes
            ):
                column_name, labels = get_upstream(
                    indexed_cols, source_cols.get(input_col, input_col)
                )
                width = (
                    size + (stage.getHandleInvalid() == "keep") - stage.getDropLast()
                )
                if width > len(labels):
                    raise ValueError(
                        f"cannot import {output_col}: it has a slot for unseen text"
                    )
                slots[output_col] = [
                    (column_name, "category", label, 0.0) for label in labels[:width]
                ]
        elif isinstance(stage, VectorAssembler):
            slots[stage.getOutputCol()] = [
                slot
                for name in stage.getInputCols()
                for slot in get_upstream(slots, name)
            ]
        elif isinstance(stage, VectorSlicer) and not stage.getNames():
            slots[stage.getOutputCol()] = [
                get_upstream(slots, stage.getInputCol())[i] for i in stage.getIndices()
            ]
        elif cast_cols := _get_cast_columns(stage):
            source_cols |= {name + _AS_DOUBLE: name for name in cast_cols}
        else:
            raise ValueError(f"cannot import the preprocessing stage {stage}")
    return get_upstream(slots, features_col)


def _get_cast_columns(stage: Transformer) -> list[str]:
    """Return the columns cast by a stage from ``_build_double_cast_stage``, or an empty list for any other stage."""
    statement = stage.getStatement() if isinstance(stage, SQLTransformer) else ""
    names = re.findall(r"CAST\(`(.+?)` AS DOUBLE\)", statement)
    return names if statement == _build_double_cast_stage(names).getStatement() else []


class MLlibModel(NamedTuple):
    """A preprocessing pipeline and GBT classifier loaded from MLlib's native format."""

    preprocessing: PipelineModel
    classifier: GBTClassificationModel
    classifier_folder: str

    @classmethod
    def load(cls, preprocessing_folder: str, classifier_folder: str) -> MLlibModel:
        """Load the pipeline and classifier without modifying their folders."""
        classifier = GBTClassificationModel.load(classifier_folder)
        return cls(
            PipelineModel.load(preprocessing_folder), classifier, classifier_folder
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Preprocess and score ``df`` using the native MLlib stages."""
        return self.classifier.transform(self.preprocessing.transform(df))

    def as_trees(self, spark: SparkSession) -> BoostedTrees:
        """Convert the model to ``BoostedTrees``. Raises a ``ValueError`` naming the stage if one is unsupported."""
        slots = _trace_slots(
            self.preprocessing.stages, self.classifier.getFeaturesCol()
        )
        if len(slots) != self.classifier.numFeatures:
            raise ValueError(
                f"the classifier takes {self.classifier.numFeatures} slots, but is given {len(slots)}"
            )
        slots_df = create_small_df(
            spark, [(i, *slot) for i, slot in enumerate(slots)], SLOTS_SCHEMA
        )
        nodes_df = read_tree_nodes(
            spark, self.classifier_folder, self.classifier.treeWeights
        )
        return BoostedTrees(Preprocessing(slots_df), nodes_df)
