"""Import and export boosted models as preprocessing and classifier folders in Spark's ML persistence format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.fields import KEY, PROBABILITY
from paysieve.functions.scores import prediction
from paysieve.functions.vectors import fraud_entry, vector_size
from paysieve.models.stock import MLlibModel, to_mllib_classifier, to_mllib_pipeline
from paysieve.models.store import load_model, save_model
from paysieve.models.trees import BoostedTrees
from paysieve.operators.columns import select_columns, normalize_names, require_columns
from paysieve.plans.inputs import read_joined
from paysieve.plans.scoring import write_predictions
from paysieve.session import handling_wide_rows
from paysieve.sources.scratch import scratch_folder
from paysieve.sources.tables import read_parquet, create_small_df


def import_model(
    spark: SparkSession,
    preprocessing_folder: str,
    classifier_folder: str,
    model_folder: str,
) -> DataFrame:
    """Save an externally trained model for batch and streaming scoring jobs, and return its feature slots."""
    save_model(
        MLlibModel.load(preprocessing_folder, classifier_folder).as_trees(spark),
        model_folder,
    )
    return load_model(spark, model_folder).preprocessing.slots


def score_with_imported_model(
    spark: SparkSession,
    input_path: str,
    preprocessing_folder: str,
    classifier_folder: str,
    output: str,
) -> DataFrame:
    """Score a Parquet table with an imported model, adding the original MLlib score as ``source_probability``."""
    source_model = MLlibModel.load(preprocessing_folder, classifier_folder)
    model = source_model.as_trees(spark)
    input_df = normalize_names(read_parquet(spark, input_path))
    require_columns(input_df.columns, model.preprocessing.columns)
    source_scores = source_model.transform(
        select_columns(input_df, dict.fromkeys([KEY, *model.preprocessing.columns]))
    )
    source_scores = source_scores.withColumn(
        "source_probability", fraud_entry(source_model.classifier.getProbabilityCol())
    )
    combined_scores = model.score(source_scores, [KEY, "source_probability"])
    with handling_wide_rows(spark):
        return write_predictions(
            combined_scores.select(
                KEY, PROBABILITY, "source_probability", prediction()
            ),
            output,
        )


def export_model(spark: SparkSession, model_folder: str, output: str) -> DataFrame:
    """Export a saved boosted model to ``preprocessing`` and ``classifier`` folders, and return their paths."""
    model = load_model(spark, model_folder)
    if not isinstance(model, BoostedTrees):
        raise ValueError(f"{model_folder} does not hold boosted trees")
    folders = f"{output}/preprocessing", f"{output}/classifier"
    for component, folder in zip(
        (to_mllib_pipeline(model.preprocessing), to_mllib_classifier(model)), folders
    ):
        component.write().overwrite().save(folder)
    return create_small_df(
        spark, [folders], "preprocessing_folder string, classifier_folder string"
    )


def export_deployed_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the deployed model, then score the test rows with plain MLlib using only the exported artifacts."""
    exported = MLlibModel.load(
        *export_model(spark, folder, output or scratch_folder(spark, "export")).first()
    )
    return exported.transform(read_joined(spark, folder, "test")).select(
        KEY,
        vector_size("features").alias("n_features"),
        fraud_entry("rawPrediction").alias("raw_score"),
        fraud_entry("probability").alias(PROBABILITY),
        "prediction",
    )
