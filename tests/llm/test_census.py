"""Test the fingerprint census against in-memory counts and check its physical plan."""

from collections import Counter

import numpy as np

from paysieve.llm.census import (
    MAX_BLOCK_BYTES,
    MIN_BLOCK_BYTES,
    Fingerprints,
    compute_block_size,
    judge_by_census,
)
from paysieve.llm.hashing import hash_words
from paysieve.sources.tables import create_small_df
from tests.helpers import assert_same_rows, physical_plan


def test_computes_counts_and_leaders_with_one_text_shuffle(spark):
    texts = {
        n: f"everywhere own{n} pair{n // 2} twice{n} twice{n}" for n in range(300)
    } | {300: ""}
    counts = Counter(word for text in texts.values() for word in text.split())
    leaders = {word: n for n, text in reversed(texts.items()) for word in text.split()}

    def compute_fingerprints(row):
        hashes = hash_words(row["text"])
        return Fingerprints(hashes, np.full(len(hashes), row["n"]))

    def emit_word_stats(row, _, actual_counts, actual_leaders):
        return zip(
            row["text"].decode().split(),
            actual_counts.tolist(),
            actual_leaders.tolist(),
        )

    df = create_small_df(
        spark,
        [(n, text.encode()) for n, text in texts.items()] * 2,
        "n bigint, text binary",
    )
    result_df = judge_by_census(
        df,
        compute_fingerprints,
        emit_word_stats,
        "word string, count long, leader long",
        block_bytes=500,
    )
    assert_same_rows(
        result_df, [(word, counts[word], leaders[word]) for word in counts.elements()]
    )
    assert "ReusedExchange" in physical_plan(result_df)


def test_block_size_scales_with_corpus_size_within_bounds():
    assert [compute_block_size(size) for size in (0, 10**14, 10**17)] == [
        MIN_BLOCK_BYTES,
        80_000_000,
        MAX_BLOCK_BYTES,
    ]
