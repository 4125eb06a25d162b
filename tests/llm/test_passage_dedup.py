"""Test chaining and alignment against quadratic references, and passage detection against a brute-force window scan."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm import passage_dedup
from paysieve.llm.chaining import (
    GAP_COST,
    Anchor,
    chain_anchors,
    edit_distance,
    find_candidate_target_spans,
    join_all_seeds,
)
from paysieve.llm.documents import split_by_id_filter
from paysieve.llm.passage_dedup import PassageDedup
from paysieve.llm.sketches import may_match, build_source_sketch, build_target_sketch
from paysieve.sources.scratch import workspace
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    clashing_columns_preserved,
    create_documents_df,
    apply_random_edits,
    random_text,
    with_clashing_columns,
    words,
)


def table_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 2), max_size=12)] * 2)
def test_wavefront_edit_distance_matches_reference(left, right):
    assert edit_distance(left, right) == table_distance(left, right)


@settings(deadline=None, database=None)
@given(
    st.sets(
        st.builds(Anchor, st.integers(0, 99), st.integers(0, 99), st.integers(1, 20)),
        min_size=1,
        max_size=25,
    )
)
def test_first_chain_has_highest_score(anchors):
    def compute_gaps(before, after):
        return (
            after.target - before.target - before.length,
            after.source - before.source - before.length,
        )

    @cache
    def best_score_ending_at(last):
        predecessors = (
            anchor for anchor in anchors if min(compute_gaps(anchor, last)) >= 0
        )
        return last.length + max(
            [
                0,
                *(
                    best_score_ending_at(anchor)
                    - GAP_COST * sum(compute_gaps(anchor, last))
                    for anchor in predecessors
                ),
            ]
        )

    first_chain, *other_chains = chain_anchors(sorted(anchors), overlap=0)
    gaps = [
        gap for pair in zip(first_chain, first_chain[1:]) for gap in compute_gaps(*pair)
    ]
    assert sum(anchor.length for anchor in first_chain) - GAP_COST * sum(gaps) == max(
        map(best_score_ending_at, anchors)
    )
    assert min(gaps, default=0) >= 0 and sorted(
        sum(other_chains, first_chain)
    ) == sorted(anchors)


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 2), min_size=1, max_size=20)] * 2)
def test_anchors_cover_each_matching_seed_pair_once(left, right):
    matching_pairs = [
        (i, j)
        for i, left_seed in enumerate(left)
        for j, right_seed in enumerate(right)
        if left_seed == right_seed
    ]
    anchors = join_all_seeds(np.array(left), np.array(right), seed_words=1)
    assert (
        sorted(
            (i + step, j + step) for i, j, length in anchors for step in range(length)
        )
        == matching_pairs
    )
    assert not any((i - 1, j - 1) in matching_pairs for i, j, _ in anchors)


def test_aligns_fuzzy_passages_with_first_occurrence(spark):
    passage = words(1, 120)
    every_twelfth_replaced = [
        f"other{i}" if i % 12 == 6 else word for i, word in enumerate(passage)
    ]
    variants = {
        0: passage,
        1: every_twelfth_replaced,
        2: apply_random_edits(" ".join(passage), 2, 5)
        .upper()
        .replace("É", "é")
        .split(),
        3: passage[60:] + words(2, 80) + passage[:60],
        4: passage[:49],
        5: random.Random(0).sample(passage, 120),
    }
    texts = {
        i: words(10 + i, 30) + variant + words(20 + i, 30)
        for i, variant in variants.items()
    }
    actual = (
        PassageDedup()
        .passages(
            create_documents_df(
                spark, [(i, " ".join(text)) for i, text in texts.items()]
            )
        )
        .collect()
    )
    full_matches = [(1, 0, 30, 150, 30, 150), (2, 0, 30, len(texts[2]) - 30, 30, 150)]
    assert_same_rows(
        [row[:6] for row in actual],
        [*full_matches, (3, 0, 30, 90, 90, 150), (3, 0, 170, 230, 30, 90)],
    )
    for row in actual:
        matched_words = [
            word.lower() for word in texts[row.doc_id][row.start : row.end]
        ]
        assert row.edits == table_distance(
            matched_words, texts[0][row.source_start : row.source_end]
        )


def replace_words_at(passage, positions):
    return [f"other{i}" if i in positions else word for i, word in enumerate(passage)]


def matches(spark, texts, **options):
    return (
        PassageDedup(**options)
        .passages(create_documents_df(spark, enumerate(map(" ".join, texts))))
        .collect()
    )


def test_finds_passages_up_to_max_edit_ratio(spark):
    texts, expected = [], []
    for seed, (size, step) in enumerate([(54, 5), (64, 6), (68, 8), (204, 5)] * 5):
        passage = words(seed, size)
        positions = range(step - 1, size - 4, step)
        expected.append(
            (len(texts) + 1, len(texts), 30, 30 + size, 0, size, len(positions))
        )
        texts += [
            passage,
            words(100 + seed, 30)
            + replace_words_at(passage, positions)
            + words(200 + seed, 30),
        ]
    assert_same_rows(matches(spark, texts), expected)


def test_finds_passage_with_edits_clustered_at_both_ends(spark):
    passage = words(1, 50)
    texts = [passage, replace_words_at(passage, [4, 6, 9, 12, 14, 35, 37, 40, 43, 45])]
    assert_same_rows(matches(spark, texts), [(1, 0, 0, 50, 0, 50, 10)])


def test_loosely_chained_phrase_does_not_mask_passage_match(spark):
    passage, phrase = words(1, 54), words(2, 6)
    texts = [
        passage + words(3, 10) + phrase,
        replace_words_at(passage, range(4, 50, 5)) + words(3, 10)[::-1] + phrase,
    ]
    assert_same_rows(matches(spark, texts), [(1, 0, 0, 54, 0, 54, 10)])


def test_finds_all_exact_duplicates_even_if_all_seeds_occur_earlier(spark):
    passage = words(1, 70)
    rng = random.Random(2)
    lines = [words(seed, 9) for seed in range(100, 104)]
    texts = [
        passage[start : start + 25] + words(start + 2, 40) for start in range(0, 60, 5)
    ]
    texts += [
        words(seed, 20) + passage + words(seed + 10, 20) for seed in range(200, 203)
    ]
    texts += [sum(rng.choices(lines, k=25), []) for _ in range(15)]
    texts += [
        ["again"] * 60,
        ["again"] * 500,
        ["tick", "tock"] * 40,
        ["tock", "tick"] * 26,
    ]
    seen, duplicate_positions = set(), set()
    for doc_id, text in enumerate(texts):
        windows = [tuple(text[start : start + 50]) for start in range(len(text) - 49)]
        duplicate_positions |= {
            (doc_id, start + i)
            for start, window in enumerate(windows)
            if window in seen
            for i in range(50)
        }
        seen.update(windows)
    actual = (
        PassageDedup(block_bytes=3000)
        .passages(create_documents_df(spark, enumerate(map(" ".join, texts))))
        .collect()
    )
    assert duplicate_positions <= {
        (row.doc_id, pos) for row in actual for pos in range(row.start, row.end)
    }
    assert min(row.doc_id for row in actual) == 13
    for row in actual[::5]:
        pair = (
            texts[row.doc_id][row.start : row.end],
            texts[row.source_id][row.source_start : row.source_end],
        )
        assert table_distance(*pair) <= row.edits <= 0.2 * len(pair[0])


def test_near_duplicate_matches_source_when_earlier_fragments_contain_its_seeds(spark):
    passage = words(1, 70)
    texts = [passage[:45], passage[25:], passage, replace_words_at(passage, [35])]
    assert_same_rows(matches(spark, texts), [(3, 2, 0, 70, 0, 70, 1)])


def test_finds_source_that_is_neither_first_occurrence_nor_unresolved(spark):
    passage = words(1, 70)
    prefix = words(2, 30)
    suffix = words(3, 30)
    texts = [
        prefix + passage[:45],
        passage[25:] + suffix,
        prefix + passage + suffix,
        replace_words_at(passage, [35]),
    ]
    expected = [
        (2, 0, 0, 75, 0, 75, 0),
        (2, 1, 55, 130, 0, 75, 0),
        (3, 2, 0, 70, 30, 100, 1),
    ]
    assert_same_rows(matches(spark, texts, block_bytes=300), expected)


def test_finds_near_duplicate_when_source_repeats_all_seeds(spark):
    passage = words(1, 70)
    scrambled = [
        word for start in range(60, -1, -3) for word in passage[start : start + 10]
    ] * 4
    texts = [scrambled + passage, replace_words_at(passage, [35])]
    assert_same_rows(
        matches(spark, texts), [(1, 0, 0, 70, len(scrambled), len(scrambled) + 70, 1)]
    )


def test_common_lines_and_duplicate_sources_add_no_candidate_pairs(spark):
    line, passage = words(1, 14), words(2, 45)
    texts = [
        words(seed, 40) + line + words(seed + 100, 40) for seed in range(10, 30)
    ] * 2 + [passage] * 20
    texts += [
        line + words(3, 5) + line + words(4, 5) + line,
        passage + words(5, 5) + passage[:10],
    ]
    pair_counts = []
    with workspace(spark) as materialize:

        def materialize_and_count(df):
            df = materialize(df)
            if "source_variant" in df.columns:
                pair_counts.append(df.count())
            return df

        result_df = PassageDedup()._matches(
            create_documents_df(spark, enumerate(map(" ".join, texts))),
            materialize_and_count,
        )
        assert_same_rows(
            result_df.select("doc", "source", "start", "end"),
            [(20 + i, i, 0, 94) for i in range(20)],
        )
    assert pair_counts == [1]


def test_duplicate_cluster_after_unresolved_fragments_avoids_all_pairs_comparison(
    spark,
):
    texts = [
        [word for i in range(5) for word in ["again"] * 10 + words(10 * seed + i, 10)]
        for seed in (1, 2)
    ]
    texts += [["again"] * size for size in range(90, 60, -1)]
    pair_counts = []
    with workspace(spark) as materialize:

        def materialize_and_count(df):
            df = materialize(df)
            if "source_variant" in df.columns:
                pair_counts.append(df.count())
            return df

        actual = (
            PassageDedup()
            ._matches(
                create_documents_df(spark, enumerate(map(" ".join, texts))),
                materialize_and_count,
            )
            .collect()
        )
    removed_positions = {
        (row.doc, pos) for row in actual for pos in range(row.start, row.end)
    }
    assert removed_positions == {
        (doc_id, pos)
        for doc_id in range(3, len(texts))
        for pos in range(len(texts[doc_id]))
    }
    assert pair_counts == [3]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(4, 55), max_size=12),
    st.sets(st.integers(0, 99)),
    st.integers(1, 4),
)
def test_candidate_spans_cover_passage_within_edit_limit(
    edits, spurious_matches, width
):
    intact_seed_starts = {
        20 + pos
        for pos in range(61 - width)
        if not any(pos <= edit < pos + width for edit in edits)
    }
    spans = find_candidate_target_spans(
        np.array(sorted(intact_seed_starts | spurious_matches)),
        width,
        50,
        0.2,
        max_gap=60,
    )
    assert any(start <= 20 and 80 <= end for start, end in spans)


@pytest.fixture
def n_compared(monkeypatch):
    """Record the number of text pairs compared in each pass."""
    pair_counts = []
    original_flat_map = passage_dedup._flat_map

    def count_and_map(df, func, schema):
        if "source_text" in df.columns:
            pair_counts.append(df.count())
        return original_flat_map(df, func, schema)

    monkeypatch.setattr(passage_dedup, "_flat_map", count_and_map)
    return pair_counts


def test_texts_sharing_only_scattered_phrases_are_not_compared(spark, n_compared):
    phrases = [words(seed, 5) for seed in range(20)]
    orderings = [random.Random(seed).sample(phrases, 20) for seed in range(10)]
    texts = [
        [word for phrase in ordering for word in [*phrase, *[f"own{n}"] * 3]]
        for n, ordering in enumerate(orderings)
    ]
    assert_same_rows(matches(spark, [*texts, texts[5]]), [(10, 5, 0, 160, 0, 160, 0)])
    assert sum(n_compared) == 1


def test_shared_lines_with_low_word_overlap_avoid_all_pairs_comparison(
    spark, n_compared
):
    texts = [words(1, 20) + words(seed, 15) + words(2, 20) for seed in range(10, 50)]
    assert matches(spark, texts) == [] and max(n_compared) < len(texts)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 7), min_size=1), st.lists(st.integers(0, 3))),
        min_size=1,
    )
)
def test_sketch_filter_accepts_pairs_with_high_overlap_span(pairs):
    target_sketches = []
    source_sketches = []
    expected = []
    for encoded_target, source in pairs:
        target, is_covered = (
            np.array(encoded_target, np.uint64) // 2,
            np.array(encoded_target) % 2 == 1,
        )
        target_sketches.append(build_target_sketch(target, is_covered))
        source_sketches.append(build_source_sketch(np.array(source, np.uint64)))
        spans = [
            slice(start, end)
            for end in range(len(encoded_target) + 1)
            for start in range(end - 3)
        ]
        overlap_masks = [
            np.isin(target[span], source)
            for span in spans
            if not is_covered[span].all()
        ]
        expected.append(
            any(mask[0] and mask[-1] and mask.mean() >= 0.75 for mask in overlap_masks)
        )
    assert (
        may_match(
            pa.array(target_sketches),
            pa.array(source_sketches),
            min_words=4,
            max_edit_share=0.25,
        ).tolist()
        == expected
    )


def test_unchanged_documents_skip_join(spark, monkeypatch):
    original_attach = passage_dedup.attach
    joined_dfs = []
    monkeypatch.setattr(
        passage_dedup,
        "attach",
        lambda df, *args: joined_dfs.append(df) or original_attach(df, *args),
    )
    texts = [random_text(seed % 9, 60) for seed in range(10)]
    cleaned_df = PassageDedup().remove(create_documents_df(spark, enumerate(texts)))
    assert_same_rows(cleaned_df.select("doc_id", "text"), enumerate([*texts[:9], ""]))
    assert [row.doc_id for df in joined_dfs for row in df.collect()] == [9]


def test_split_by_id_filter_does_not_drop_or_duplicate_rows(spark):
    selected_ids = [None, -5, 63, 63, 64, 2**40]
    other_ids = [-6, 0, 0, 62, 65, 2**41]
    df = create_documents_df(
        spark, [(doc_id, "") for doc_id in selected_ids + other_ids]
    ).select("doc_id")
    split_dfs = split_by_id_filter(
        df,
        create_documents_df(spark, [(doc_id, "") for doc_id in selected_ids]).select(
            "doc_id"
        ),
        "doc_id",
    )
    for split_df, ids in zip(split_dfs, (selected_ids, other_ids)):
        assert_same_rows(split_df, zip(ids))


def test_edge_case_rows(spark):
    passage = random_text(1, 50)
    long_text = random_text(2, 100_000)
    expected = [
        *((1, None, None, 0, []), (2, "", "", 0, []), (None, passage, "", 50, [3])),
        *((3, passage, passage, 0, []),) * 2,
        *((4, f" Before\t{passage}\nafter ", " Before\tafter ", 50, [3]),) * 2,
        *(
            (5, long_text, long_text, 0, []),
            (5, "short", "short", 0, []),
            (6, f"{long_text} end", "end", 100_000, [5]),
        ),
    ]
    df = with_clashing_columns(
        create_documents_df(spark, [row[:2] for row in expected])
    )
    result_rows = (
        PassageDedup()
        .remove(df.selectExpr("*", "text AS source", "0 AS source_ids"))
        .collect()
    )
    actual = [
        (row.doc_id, row.source, row.text, row.n_removed_words, row.source_ids)
        for row in result_rows
    ]
    assert_same_rows(actual, expected)
    assert clashing_columns_preserved(result_rows)


def test_empty_table(spark):
    assert PassageDedup().remove(create_documents_df(spark, [])).collect() == []
