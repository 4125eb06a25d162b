"""Logistic regression, random forest and gradient-boosted tree classifiers with default hyperparameters."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    Classifier,
    LogisticRegression,
    ProbabilisticClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from paysieve.fields import LABEL, PROBABILITY
from paysieve.functions.sql import quoted
from paysieve.functions.vectors import fraud_entry, nominal_metadata
from paysieve.models.boosting import Booster, bin_examples
from paysieve.models.forest import can_grow, grow_forest
from paysieve.models.preprocessing import Preprocessing
from paysieve.operators.columns import with_optimizer_barrier
from paysieve.operators.splits import SEED
from paysieve.session import run_concurrently
from paysieve.sources.tables import create_small_df

Learner = Classifier | Booster

# MLlib's random forest stores one int per row and feature. Above 1 GiB, train from sparse blocks instead.
MAX_DENSE_CELLS = 1 << 28


def make_logistic_regression(
    max_iterations: int = 10, reg_param: float = 0.01, tolerance: float = 1e-6
) -> LogisticRegression:
    """Create a logistic regression estimator with L2 regularization on standardized features."""
    return LogisticRegression(
        labelCol=LABEL, maxIter=max_iterations, regParam=reg_param, tol=tolerance
    )


def make_random_forest(
    n_trees: int = 50, max_depth: int = 10
) -> RandomForestClassifier:
    """Create a random forest estimator that trains on bootstrap samples."""
    return RandomForestClassifier(
        labelCol=LABEL, numTrees=n_trees, maxDepth=max_depth, seed=SEED
    )


def make_booster(
    n_trees: int = 50, max_depth: int = 5, learning_rate: float = 0.1
) -> Booster:
    """Create a gradient-boosted tree estimator with logistic loss."""
    return Booster(n_trees, max_depth, learning_rate, SEED)


def make_default_classifiers() -> dict[str, Learner]:
    """Return all three classifiers with default hyperparameters, keyed by name."""
    return {
        "logistic": make_logistic_regression(),
        "forest": make_random_forest(),
        "boosted": make_booster(),
    }


@dataclass(frozen=True)
class VectorModel:
    """Fitted preprocessing combined with the MLlib ``stages`` that classify its feature vectors."""

    preprocessing: Preprocessing
    stages: PipelineModel

    @property
    def classifier(self) -> ProbabilisticClassificationModel:
        """The fitted classifier."""
        return self.stages.stages[-1]

    @property
    def inputs(self) -> list[str]:
        """The input columns required for scoring."""
        return self.preprocessing.columns

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score ``df``, returning the ``keep`` columns, the fraud-class ``raw_score`` and ``fraud_probability``."""
        return self.score_vectors(
            self.preprocessing.vectors(self.preprocessing.pack(df, keep)), keep
        )

    def score_vectors(self, features_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Like ``score``, but for a DataFrame that already has a ``features`` column."""
        scored_df = self.stages.transform(features_df).select(
            *map(quoted, keep),
            fraud_entry("rawPrediction").alias("raw_score"),
            fraud_entry("probability").alias(PROBABILITY),
        )
        return with_optimizer_barrier(scored_df, PROBABILITY)


def fit_classifiers(
    classifiers: Sequence[Learner], preprocessing: Preprocessing, train_df: DataFrame
) -> list[VectorModel]:
    """Fit classifiers concurrently on all rows and features of the labelled vectors produced by ``preprocessing``.

    Above ``MAX_DENSE_CELLS``, a random forest uses the same algorithm and hyperparameters as MLlib's, but different
    random samples.
    """

    def prepare_training_df(label_metadata: dict) -> DataFrame:
        return train_df.withColumn(LABEL, train_df[LABEL].cast("double")).withMetadata(
            LABEL, label_metadata
        )

    sparse_forests = [
        clf
        for clf in classifiers
        if isinstance(clf, RandomForestClassifier) and can_grow(clf)
    ]
    if sparse_forests and train_df.count() * preprocessing.width <= MAX_DENSE_CELLS:
        sparse_forests = []
    seeds = {
        classifier.seed for classifier in classifiers if isinstance(classifier, Booster)
    }
    seeds |= {classifier.getSeed() for classifier in sparse_forests}
    binned = {
        seed: bin_examples(
            prepare_training_df({}), preprocessing.recipe(train_df), seed
        )
        for seed in seeds
    }

    def fit(classifier: Learner) -> VectorModel:
        if isinstance(classifier, Booster):
            return VectorModel(
                preprocessing,
                PipelineModel([classifier.fit_binned(binned[classifier.seed])]),
            )
        if classifier in sparse_forests:
            forest_model = grow_forest(
                train_df.sparkSession, classifier, binned[classifier.getSeed()]
            )
            return VectorModel(preprocessing, PipelineModel([forest_model]))
        # Declare both classes, or a forest trained without fraud examples would output no fraud probability.
        metadata = (
            nominal_metadata(2)
            if isinstance(classifier, RandomForestClassifier)
            else {}
        )
        return VectorModel(
            preprocessing,
            PipelineModel(
                [
                    classifier.fit(
                        prepare_training_df(metadata).select("features", LABEL)
                    )
                ]
            ),
        )

    return run_concurrently(
        train_df.sparkSession, [partial(fit, classifier) for classifier in classifiers]
    )


def column_importances(model: VectorModel) -> DataFrame:
    """Rank a freshly fitted tree model's input columns by impurity-based feature importance."""
    blocks = model.preprocessing.blocks
    slot_importances = model.classifier.featureImportances
    block_totals = Counter()
    for slot, importance in zip(
        slot_importances.indices.tolist(), slot_importances.values.tolist()
    ):
        block_totals[
            bisect_right(blocks, slot, key=lambda block: block.first_slot) - 1
        ] += importance
    rows = [
        (
            block.column_name,
            "numeric" if block.kind == "numeric" else "categorical",
            block.n_slots,
            float(block_totals[i]),
        )
        for i, block in enumerate(blocks)
    ]
    ranked_rows = enumerate(sorted(rows, key=lambda row: (-row[3], row[0])), start=1)
    return create_small_df(
        model.preprocessing.slots.sparkSession,
        [(*row, rank) for rank, row in ranked_rows],
        "column_name string, kind string, n_slots int, importance double, importance_rank int",
    )
