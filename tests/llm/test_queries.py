"""Test the corpus queries on the stored tables."""

import hashlib
import math
import zlib

import pytest

from paysieve.llm import queries, queries_sql
from tests.helpers import assert_same_rows, read_stored_rows
from tests.llm.brute_force import (
    REFERENCE_PII_RULES,
    cosine,
    count_valid_sequences,
    nearest_neighbours,
    repeated_bytes,
    find_pii_seed_spans,
)

REFERENCE_SQL = {
    queries.jaccard_components: queries_sql.JACCARD_COMPONENTS,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.exact_neighbours: queries_sql.EXACT_NEIGHBOURS,
}


@pytest.fixture(scope="module")
def texts(tables):
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_stored_rows(tables, "documents")
    }


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, duck, tables, query):
    for name in ("documents", "pages", "embeddings"):
        duck.execute(f"CREATE OR REPLACE VIEW {name} AS FROM '{tables}/{name}.parquet'")
    expected = duck.sql(REFERENCE_SQL[query])
    actual = query(spark, tables)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())


def test_suffix_dedup(spark, tables, texts):
    expected = []
    for doc_id, spans, retained_bytes in repeated_bytes(texts.items(), 100):
        size = len(texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.suffix_dedup(spark, tables), expected)


def test_passage_dedup_removes_duplicate_windows_and_preserves_unrelated_documents(
    spark, tables, texts
):
    def hash_windows(text, width):
        tokens = text.encode().lower().split()
        return {
            hash(tuple(tokens[start : start + width]))
            for start in range(len(tokens) - width + 1)
        }

    retained_windows, seen_seeds = set(), set()
    for row in sorted(queries.passage_dedup(spark, tables).collect()):
        doc_windows = hash_windows(row.text or "", 50)
        doc_seeds = hash_windows(texts[row.doc_id], 7)
        assert retained_windows.isdisjoint(
            doc_windows & hash_windows(texts[row.doc_id], 50)
        )
        assert (row.text or "") == texts[row.doc_id] or len(doc_seeds & seen_seeds) > 10
        retained_windows |= doc_windows
        seen_seeds |= doc_seeds


def test_sampled_pieces_are_lossless(spark, tables, texts):
    assert_same_rows(
        queries.sampled_pieces(spark, tables).groupBy("is_lossless").count(),
        [(True, len(texts))],
    )


def test_best_fit_packing_wastes_under_one_percent(spark, tables, texts):
    pieces = queries.best_fit_packing(spark, tables).collect()
    assert {row.doc_id for row in pieces} == set(texts)
    assert count_valid_sequences(pieces, 2048) <= math.ceil(
        1.01 * sum(row.length for row in pieces) / 2048
    )


def test_approximate_neighbours_meet_recall_target(spark, tables):
    embeddings = {
        row["vec_id"]: row["embedding"]
        for row in read_stored_rows(tables, "embeddings")
        if row["embedding"]
    }
    ground_truth = {
        (row[0], row[2])
        for row in nearest_neighbours(
            embeddings, [i for i in embeddings if i % 50 == 0], 5, cosine
        )
    }
    actual = queries.approximate_neighbours(spark, tables).collect()
    assert len(actual) == len(ground_truth) and sum(
        (row.query_id, row.vec_id) in ground_truth for row in actual
    ) >= 0.9 * len(ground_truth)


def test_quality_scores_are_accurate_on_held_out_labels(spark, tables):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_stored_rows(tables, "labels")
        if row["quality"] is not None
    }
    scored = queries.quality_scores(spark, tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_personal_data(spark, tables, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = find_pii_seed_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind in REFERENCE_PII_RULES
                ),
                digest,
            )
        )
    assert_same_rows(queries.personal_data(spark, tables).drop("spans"), expected)
