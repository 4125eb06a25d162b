"""Tests for suffix arrays against ``sorted`` and substring deduplication against a brute-force reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm.suffix_array import build_suffix_array
from paysieve.llm.suffix_dedup import SuffixDedup
from tests.helpers import assert_same_rows
from tests.llm.brute_force import repeated_bytes
from tests.llm.corpora import (
    clashing_columns_preserved,
    create_documents_df,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)


def sorts_like_sorted(text):
    return build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(b"\x00ab\xff"), max_size=60), st.integers(1, 4))
def test_suffix_array_of_short_texts(symbols, n_repeats):
    assert sorts_like_sorted(bytes(symbols) * n_repeats)


def test_suffix_array_of_long_and_degenerate_texts():
    fibonacci = [b"b", b"a"]
    while len(fibonacci[-1]) < 2000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    increasing_runs = b"".join(b"a" * n + b"b" for n in range(60))
    texts = (
        b"a" * 3000,
        b"ba" * 1500,
        fibonacci[-1],
        increasing_runs,
        increasing_runs[::-1],
        random_text(1, 400).encode() * 2,
    )
    assert all(map(sorts_like_sorted, texts))


def repetitive_corpus():
    base_text = random_text(1, 150)
    shared_line = random_text(2, 10)
    texts = [apply_random_edits(base_text, seed, seed % 4) for seed in range(40)]
    texts += [
        f"{random_text(seed, 20)} {shared_line} {random_text(seed % 7 + 200, 20)}"
        for seed in range(10, 90)
    ]
    texts += [
        f"{delimiter}{random_text(n, 40).replace('é', '')[:n]}{delimiter}"
        for n in (99, 100, 101)
        for delimiter in "<>"
    ]
    texts += [
        "a" * 99,
        "a" * 101,
        "ab" * 300,
        "x" + "abc" * 34 + "ay",
        "é" * 120,
        random_text(4, 30) * 3,
        random_text(5, 300),
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "dedup",
    [
        SuffixDedup(),
        SuffixDedup(shard_bytes=6400, block_bytes=20_000),
        SuffixDedup(min_bytes=9),
    ],
    ids=repr,
)
def test_duplicate_spans_match_brute_force_regardless_of_sharding(spark, dedup):
    result_df = dedup.find(create_documents_df(spark, repetitive_corpus())).select(
        "doc_id", "repeats.spans", "repeats.kept"
    )
    assert_same_rows(result_df, repeated_bytes(repetitive_corpus(), dedup.min_bytes))


def test_dedup_handles_edge_case_rows(spark):
    passage = random_text(1, 30)
    long_text = random_text(2, 100_000)
    expected = [
        *((1, None, None), (2, "", ""), (None, passage, "")),
        *((3, f"é{passage}é", f"é{passage}é"),) * 2,
        # The characters around the passage share a UTF-8 byte with those above, so the span boundaries fall mid-character.
        (4, f"<\u0169{passage}è>", "<>"),
        *(
            (5, long_text, long_text),
            (5, "short", "short"),
            (6, f"new:{long_text[-500:]}", "new:"),
        ),
    ]
    df = with_clashing_columns(
        create_documents_df(spark, [row[:2] for row in expected])
    ).selectExpr("*", "text AS repeats")
    deduped_df = SuffixDedup().remove(df)
    assert deduped_df.columns == df.columns and clashing_columns_preserved(
        actual := deduped_df.collect()
    )
    assert_same_rows([(row.doc_id, row.repeats, row.text) for row in actual], expected)


def test_empty_table(spark):
    assert SuffixDedup().remove(create_documents_df(spark, [])).collect() == []


def test_dedup_recovers_from_worker_failures(spark, losing_workers):
    rows = repetitive_corpus()
    result_df = (
        SuffixDedup()
        .find(create_documents_df(spark, rows))
        .select("doc_id", "repeats.spans", "repeats.kept")
    )
    assert_same_rows(result_df, repeated_bytes(rows, 100))
