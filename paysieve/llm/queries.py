"""Queries that run each corpus operator with its production settings on a full table from a table folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    log2,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from paysieve.llm.documents import text_or_empty
from paysieve.llm.jaccard import JaccardJoin
from paysieve.llm.kd_search import INNER_PRODUCT, exact_top_k
from paysieve.llm.multi_index import MultiIndex
from paysieve.llm.neighbours import is_finite
from paysieve.llm.packing import pack
from paysieve.llm.passage_dedup import PassageDedup
from paysieve.llm.personal_data import DISCOVERED, SEED_KINDS, PiiRedactor
from paysieve.llm.quality import QualityModel, fit_quality_model
from paysieve.llm.segmentation import PieceModel
from paysieve.llm.suffix_dedup import SuffixDedup
from paysieve.llm.tokens import tokenize_and_split
from paysieve.llm.urls import ALLOW, BLOCK, Rule, apply_url_rules
from paysieve.llm.vocabularies import resolve_vocabulary_path
from paysieve.sources.tables import read_table

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
SEQUENCE_TOKENS = 2048
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's distinct 4-word shingle count and its connected component.

    Documents are linked at a Jaccard similarity of at least 0.85. A component is labelled with its lowest document id.
    """
    components = JaccardJoin(shingle_words=4, threshold=0.85).components(
        _texts(spark, folder)
    )
    return components.select("doc_id", "n_shingles", "component_id")


def sampled_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and check whether it decodes to the original text."""
    model = PieceModel.load(resolve_vocabulary_path(PIECE_MODEL, tokenizer_folder))
    return model.decode(model.sample(_texts(spark, folder))).select(
        "doc_id",
        "ids",
        array_size("ids").cast("long").alias("n_pieces"),
        col("decoded").eqNullSafe(col("text")).alias("is_lossless"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and verdict (allow by default)."""
    verdicts = apply_url_rules(read_table(spark, folder, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that have an exact or near duplicate in an earlier document."""
    deduplicated = PassageDedup(min_words=50).remove(_texts(spark, folder))
    return deduplicated.select(
        "doc_id", "n_removed_words", "n_passages", "source_ids", "text"
    )


def tokenize_with_checksums(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces of at most ``SEQUENCE_TOKENS`` tokens and add a CRC32 of each piece's ids."""
    pieces = tokenize_and_split(
        documents,
        resolve_vocabulary_path(WORD_TOKENIZER, tokenizer_folder),
        SEQUENCE_TOKENS,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def best_fit_packing(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Assign each document piece to a training sequence and a position within it."""
    return pack(
        tokenize_with_checksums(_texts(spark, folder), tokenizer_folder).drop("ids"),
        SEQUENCE_TOKENS,
    )


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact top 10 neighbours by inner product for each id divisible by 100.

    Vector components are first quantized by scaling by 1024 and rounding down.
    """
    quantized = transform(
        "embedding", lambda x: when(is_finite(x), floor(x.cast("double") * 1024))
    )
    vectors = read_table(spark, folder, "embeddings").withColumn("embedding", quantized)
    return exact_top_k(
        vectors, vectors.where("vec_id % 100 = 0"), k=10, metric=INNER_PRODUCT
    )


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate top 5 cosine neighbours for each id divisible by 50, with recall measured on a sample."""
    vectors = read_table(spark, folder, "embeddings")
    k = 5
    index = MultiIndex.build(vectors)
    queries = vectors.where("vec_id % 50 = 0")
    n_probes = index.calibrate(queries, k)
    recall = lit(index.recall(queries, k, n_probes)).cast("double")
    return index.search(queries, k, n_probes).withColumn("sample_recall", recall)


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document removal statistics for exact deduplication of 100-byte substrings."""
    n_bytes = octet_length(text_or_empty("text")).cast("long")
    with_repeats = SuffixDedup(min_bytes=100).find(_texts(spark, folder))
    return with_repeats.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("repeats.kept")).alias("n_removed"),
        size("repeats.spans").cast("long").alias("n_spans"),
        sha2("repeats.kept", 256).alias("kept_sha256"),
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_quality_classifier(documents: DataFrame, folder: str) -> QualityModel:
    """Fit a classifier on the folder's labels, holding out a third. The metadata feature is log-bucketed ``n_chars``."""
    labels = read_table(documents.sparkSession, folder, "labels").where(~_is_held_out())
    return fit_quality_model(documents, labels, metadata=[floor(log2("n_chars"))])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it is in the holdout set."""
    documents = read_table(spark, folder, "documents")
    scored = train_quality_classifier(documents, folder).score(documents)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of validated PII spans, plus all spans including discovered ones."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    with_spans = PiiRedactor().find(_texts(spark, folder))
    return with_spans.select(
        "doc_id",
        *map(count_spans, SEED_KINDS),
        sha2(
            format_spans(F.filter("spans", lambda span: span.kind != DISCOVERED)), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
