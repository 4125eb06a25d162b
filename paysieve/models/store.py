"""Versioned model persistence.

A saved model consists of a ``model_features`` table, either a ``model_nodes`` table (boosted trees) or an MLlib
``classifier``, and the training run's ``report``. Each save writes a new version, which replaces the previous one
only after the write completes. A folder with the tables at its top level is treated as version 0.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from paysieve.models.classifiers import VectorModel
from paysieve.models.preprocessing import SLOTS_SCHEMA, Preprocessing
from paysieve.models.stock import read_tree_nodes
from paysieve.models.trees import NODES_SCHEMA, BoostedTrees
from paysieve.sources import files
from paysieve.sources.scratch import scratch_folder
from paysieve.sources.tables import read_parquet, table_path
from paysieve.sources.versions import latest_version, new_subfolder, publish_version

log = logging.getLogger(__name__)

Model = BoostedTrees | VectorModel


def _as_node_table(model: VectorModel) -> BoostedTrees:
    """Convert an MLlib GBT model to a node table. Saves it first, as the Python API does not expose the nodes."""
    spark = model.preprocessing.slots.sparkSession
    temp_path = f"{scratch_folder(spark, 'trees')}/classifier"
    model.classifier.save(temp_path)
    return BoostedTrees(
        model.preprocessing,
        read_tree_nodes(spark, temp_path, model.classifier.treeWeights),
    )


@contextmanager
def _write_next_version(preprocessing: Preprocessing, folder: str) -> Iterator[str]:
    """Write ``preprocessing`` to a new version, yield its path for further writes, and publish it on success."""
    spark = preprocessing.slots.sparkSession
    current_version = latest_version(spark, folder)
    subfolder = new_subfolder(current_version)
    preprocessing.slots.hint("rebalance").write.parquet(
        table_path(f"{folder}/{subfolder}", "model_features")
    )
    yield f"{folder}/{subfolder}"
    publish_version(spark, folder, current_version, {"subfolder": subfolder})


def _load_current_version(
    spark: SparkSession, folder: str
) -> tuple[Preprocessing, str, int]:
    version = latest_version(spark, folder)
    path = f"{folder}/{version.note['subfolder']}" if version.number else folder
    slots_df = read_parquet(spark, table_path(path, "model_features"), SLOTS_SCHEMA)
    return Preprocessing(slots_df), path, version.number


def save_preprocessing(preprocessing: Preprocessing, folder: str) -> None:
    """Save fitted preprocessing without a classifier, replacing the current version in ``folder``."""
    with _write_next_version(preprocessing, folder) as path:
        log.info("wrote preprocessing to %s", path)


def load_preprocessing(spark: SparkSession, folder: str) -> Preprocessing:
    """Load the current preprocessing from ``folder``."""
    return _load_current_version(spark, folder)[0]


def save_model(model: Model, folder: str, report_df: DataFrame | None = None) -> None:
    """Save ``model`` as the current version in ``folder``. An interrupted save leaves the previous version in place."""
    if isinstance(model, VectorModel) and isinstance(
        model.classifier, GBTClassificationModel
    ):
        model = _as_node_table(model)
    with _write_next_version(model.preprocessing, folder) as path:
        if isinstance(model, BoostedTrees):
            model.nodes.write.parquet(table_path(path, "model_nodes"))
        else:
            model.stages.save(f"{path}/classifier")
        if report_df is not None:
            report_df.coalesce(1).write.parquet(table_path(path, "report"))
        log.info("wrote the model to %s", path)


def load_versioned_model(spark: SparkSession, folder: str) -> tuple[Model, int]:
    """Load the current model from ``folder`` and return it with its version number."""
    preprocessing, path, version = _load_current_version(spark, folder)
    if files.exists(spark, f"{path}/classifier"):
        return (
            VectorModel(preprocessing, PipelineModel.load(f"{path}/classifier")),
            version,
        )
    return (
        BoostedTrees(
            preprocessing,
            read_parquet(spark, table_path(path, "model_nodes"), NODES_SCHEMA),
        ),
        version,
    )


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load the current model from ``folder``."""
    return load_versioned_model(spark, folder)[0]


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the training report saved with the current model in ``folder``."""
    return read_parquet(
        spark, table_path(_load_current_version(spark, folder)[1], "report")
    )
