"""A document quality classifier: a factorization machine over hashed words, structural statistics and metadata.

The model is fitted on a bounded sample of labelled documents, broadcast, and applied to full texts without a shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from paysieve.llm.arrays import mark_run_starts, find_runs
from paysieve.llm.documents import sample_by_hash, text_or_empty
from paysieve.llm.factorization import FactorizationMachine, SparseRow, fit_machine
from paysieve.llm.hashing import hash_ngrams, hash_words

WORD_BITS, METADATA_SLOTS = 15, 1024
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in (
            string.ascii_uppercase,
            string.digits,
            ".,",
            "!?",
            "#$%&*+<=>@[\\]^_`{|}~",
            "\n",
        )
    ],
    float,
)
_SHORT_TEXT_WORDS = (8, 24, 64)
# Scale down word and metadata features so the model does not memorise noisy labels through rare words.
_WORD_SCALE = 0.3
_METADATA_SCALE = 0.3
_STRUCTURE_SCALE = 0.35
_MAX_DEVIATIONS = 6
_EPOCHS, _MIN_STEPS = 3, 6000


def extract_text_features(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a full UTF-8 text's structural statistics, word hash buckets, and the fraction of words in each bucket."""
    words = hash_words(text)
    lines = [line for line in text.splitlines() if line]
    n_words = max(len(words), 1)
    n_bytes = max(len(text), 1)
    buckets = np.sort(words >> 64 - WORD_BITS)
    starts, counts = find_runs(buckets)
    trigrams = np.sort(hash_ngrams(words, 3))
    stats = [
        *np.sqrt(
            _BYTE_CLASSES
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / n_bytes
        ),
        *(math.exp(-len(words) / scale) for scale in _SHORT_TEXT_WORDS),
        math.log(n_words),
        math.log(n_bytes / n_words),
        len(counts) / n_words,
        counts.max(initial=0) / n_words,
        (len(trigrams) - np.count_nonzero(mark_run_starts(trigrams))) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
    return (
        np.array(stats, np.float32),
        buckets[starts].astype(np.uint16),
        (counts / n_words).astype(np.float32),
    )


def _build_sparse_row(
    description: tuple, metadata: Sequence[int], mean: np.ndarray, spread: np.ndarray
) -> SparseRow:
    """Build a sparse feature vector laid out as words, metadata, structural statistics and a bias term."""
    (stats, words, term_freqs), metadata = description, np.array(
        sorted(set(metadata)), int
    )
    z_scores = ((stats - mean) / spread).clip(-_MAX_DEVIATIONS, _MAX_DEVIATIONS)
    indices = (
        words,
        metadata + 2**WORD_BITS,
        np.arange(len(stats) + 1) + 2**WORD_BITS + METADATA_SLOTS,
    )
    values = (
        np.sqrt(term_freqs) * _WORD_SCALE,
        [_METADATA_SCALE] * len(metadata),
        z_scores * _STRUCTURE_SCALE,
        [1.0],
    )
    return np.concatenate(indices), np.concatenate(values)


def _input_columns(
    text_col: str, metadata: Sequence[str | Column]
) -> tuple[Column, Column]:
    """Return the text as bytes and one hash bucket per metadata value. Null is treated as its own category."""
    buckets = [
        pmod(xxhash64(lit(index), value), lit(METADATA_SLOTS))
        for index, value in enumerate(metadata)
    ]
    return text_or_empty(text_col).cast("binary"), array(*buckets).cast("array<int>")


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size is fixed by the number of features and the rank: about 2 MB."""

    machine: FactorizationMachine
    centre: np.ndarray
    spread: np.ndarray
    metadata: Sequence[str | Column] = ()
    text_col: str = "text"

    def probability(self, documents: DataFrame) -> Column:
        """Return the probability of label 1 for each document. Null text is scored as empty."""
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (tuple(self.machine), self.centre, self.spread)
        )

        @arrow_udf("double")
        def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            parameters, *scaling = broadcast_model.value
            model = FactorizationMachine(*parameters)
            rows = zip(texts, metadata.to_pylist())
            vectors = (
                _build_sparse_row(
                    extract_text_features(text.as_py()), buckets, *scaling
                )
                for text, buckets in rows
            )
            return pa.array(
                [model.probability(*vector) for vector in vectors], pa.float64()
            )

        return score(*_input_columns(self.text_col, self.metadata))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 if the score is at least 0.5), overwriting columns with those names."""
        scored = documents.withColumn("score", self.probability(documents))
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def keep_good(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``min_score``, with their columns unchanged."""
        return documents.where(self.probability(documents) >= min_score)


def _featurize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = [extract_text_features(text.as_py()) for text in batch["text"]]
        batch = batch.drop_columns(["text"])
        for index, name in enumerate(("structure", "words", "shares")):
            batch = batch.append_column(
                name, pa.array([row[index].tobytes() for row in features], pa.binary())
            )
        yield batch


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str | Column] = (),
    max_examples: int = 10_000,
    rank: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a classifier on at most ``max_examples`` labelled documents, sampled by a hash of their id.

    Only features are collected to the driver: 6 bytes per distinct word, and at most 200 kB per document.
    ``metadata`` lists categorical columns or expressions of the documents. Labels other than 0 and 1, and labels
    without a matching document, are ignored. Multiple labels for an id are averaged, and documents are deduplicated
    by id. If there are no labelled documents, every score is 0.5.
    """
    texts = documents.select(col(id_col), *_input_columns(text_col, metadata)).toDF(
        "id", "text", "metadata"
    )
    valid_labels = (
        labels.select(col(id_col), col(label_col).cast("double"))
        .toDF("id", "label")
        .where("label IN (0, 1)")
    )
    matched_labels = (
        valid_labels.groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts.select("id"), "id", "left_semi")
    )
    sampled = texts.join(
        broadcast(
            sample_by_hash(matched_labels, matched_labels.count(), max_examples, "id")
        ),
        "id",
    )
    featurized = sampled.selectExpr(
        "xxhash64(id) AS id", "label", "metadata", "text"
    ).mapInArrow(
        _featurize_examples,
        "id long, label double, metadata array<int>, structure binary, words binary, shares binary",
    )
    deduped = (
        featurized.groupBy("id")
        .agg(F.min(struct(*featurized.columns)).alias("example"))
        .select("example.*")
    )
    examples = sorted(deduped.collect(), key=lambda example: example.id)

    stats_matrix = np.array(
        [np.frombuffer(example.structure, np.float32) for example in examples]
        or [extract_text_features(b"")[0]]
    )
    mean = stats_matrix.mean(axis=0)
    spread = stats_matrix.std(axis=0) + 0.01
    vectors = []
    for example, stats in zip(examples, stats_matrix):
        features = (
            stats,
            np.frombuffer(example.words, np.uint16),
            np.frombuffer(example.shares, np.float32),
        )
        vectors.append(_build_sparse_row(features, example.metadata, mean, spread))
    n_features = 2**WORD_BITS + METADATA_SLOTS + len(mean) + 1
    n_steps = max(_EPOCHS * len(vectors), _MIN_STEPS)
    model = fit_machine(
        vectors, [example.label for example in examples], n_features, rank, n_steps
    )
    return QualityModel(model, mean, spread, tuple(metadata), text_col)
