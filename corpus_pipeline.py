"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes the full output of
the previous stage. All but the last preserve the input schema and update ``n_chars`` when the text changes.
Every column is nullable, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from paysieve.llm.jaccard import JaccardJoin
from paysieve.llm.packing import pack
from paysieve.llm.personal_data import PiiRedactor
from paysieve.llm.queries import (
    SEQUENCE_TOKENS,
    tokenize_with_checksums,
    train_quality_classifier,
)
from paysieve.llm.suffix_dedup import SuffixDedup
from paysieve.sources.scratch import workspace
from paysieve.sources.tables import read_table


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labels in ``sf_dir``. Null text is treated as empty."""
    return train_quality_classifier(docs, sf_dir).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical rows and keep the lowest id in each cluster of near-duplicates.

    Clusters use a Jaccard threshold of 0.8 on 5-word shingles. Rows with no words or no id are kept unclustered.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicate(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte substring that has an earlier occurrence. Rows are kept even if their text ends up empty."""
    return _recompute_n_chars(SuffixDedup(min_bytes=100).remove(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact addresses, card and phone numbers, and identifiers detected from context. No rows are dropped."""
    return _recompute_n_chars(PiiRedactor().redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, returning each chunk's ``ids`` with its sequence and offset in that sequence."""
    return pack(tokenize_with_checksums(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_strings),
    ("personal_data", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        # Packing materializes its own result, so it stays valid after the intermediate tables are deleted.
        return STAGES[-1][1](spark, docs, sf_dir)
