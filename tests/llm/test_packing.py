"""Test that packings are valid and near-optimal, lower bounds hold, and tokens round-trip through sequences."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paysieve.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    bin_count_lower_bound,
    pack,
)
from paysieve.llm.queries import WORD_TOKENIZER
from paysieve.llm.tokens import TOKEN_DTYPE, tokenize_and_split
from paysieve.llm.vocabularies import resolve_vocabulary_path
from paysieve.sources.tables import create_small_df
from tests.helpers import assert_same_rows
from tests.llm.brute_force import count_valid_sequences
from tests.llm.corpora import (
    clashing_columns_preserved,
    create_documents_df,
    random_text,
    with_clashing_columns,
)


def min_bin_count(lengths, capacity, bin_loads=()):
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    placements = {
        (*bin_loads[:i], load + first, *bin_loads[i + 1 :])
        for i, load in enumerate((*bin_loads, 0))
    }
    return min(
        min_bin_count(rest, capacity, placement)
        for placement in placements
        if max(placement) <= capacity
    )


@settings(deadline=None, database=None)
@given(
    st.integers(1, 30).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=7)
        )
    )
)
def test_optimum_is_between_lower_bound_and_best_fit(case):
    capacity = case[0]
    lengths = np.array(case[1], int)
    bin_ids, offsets = best_fit_decreasing(lengths, capacity)
    assert (offsets + lengths <= capacity).all()
    bounds = (
        math.ceil(lengths.sum() / capacity),
        bin_count_lower_bound(lengths, capacity),
        min_bin_count(case[1], capacity),
    )
    assert bounds[0] <= bounds[1] <= bounds[2] <= len(set(bin_ids))


def test_dual_feasible_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.array([34] * 30), 100) == 15
    assert bin_count_lower_bound(np.array([60] * 10 + [45] * 10), 100) == 15


def test_assigns_item_to_fullest_bin_with_capacity():
    bin_ids, offsets = best_fit_decreasing(np.array([7, 4, 4, 2]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 4, 8])


def test_exchanges_between_uncertified_partitions_reduce_sequence_count(spark):
    rng = random.Random(1)
    pieces_df = create_small_df(
        spark, [(rng.randint(15, 70),) for _ in range(3000)], "length int"
    )
    without_exchanges, with_exchanges = (
        pack(pieces_df, 100, partition_pieces=100, max_exchanges=n).collect()
        for n in (0, 3)
    )
    assert len(with_exchanges) == 3000 and count_valid_sequences(
        with_exchanges, 100
    ) < count_valid_sequences(without_exchanges, 100)


def test_edge_case_piece_lengths(spark):
    lengths = [None, -1, 0, 11, 10, 10, 5, 5, 5, 5]
    df = with_clashing_columns(
        create_small_df(spark, zip(lengths), "length int")
    ).selectExpr("*", "'old' AS offset")
    actual = pack(df, 10).collect()
    assert {row.length for row in actual if row.sequence_id is None} == {
        None,
        -1,
        0,
        11,
    }
    assert (
        len(actual) == 10
        and count_valid_sequences([row for row in actual if row.offset is not None], 10)
        == 4
    )
    assert clashing_columns_preserved(actual)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_sequences_preserve_all_tokens(spark, name):
    texts = [
        None,
        "",
        " \n",
        "It's  ΟΔΟΣ\xa0e \u0301\x1c1,5\x85\u3000İ",
        "a<|endoftext|>b",
        "a " * 63,
        "a " * 64,
    ]
    rows = [
        *enumerate([*texts, random_text(1, 20_000)]),
        (None, "no id"),
        (9, "twice"),
        (9, "twice"),
    ]
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_DTYPE,
        )
        expected.update(
            (doc_id, start // 64, start, ids[start : start + 64].tobytes())
            for start in range(0, len(ids), 64)
        )

    packed_df = pack(
        tokenize_and_split(
            with_clashing_columns(create_documents_df(spark, rows)),
            resolve_vocabulary_path(name),
            64,
        ),
        64,
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert count_valid_sequences(pieces, 64) == len(sequences)
    unpacked_ids = (
        sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] for row in pieces
    )
    assert (
        Counter((*row[:3], ids) for row, ids in zip(pieces, unpacked_ids)) == expected
    )


def test_empty_table(spark):
    assert (
        assemble_sequences(
            pack(
                tokenize_and_split(
                    create_documents_df(spark, []),
                    resolve_vocabulary_path(WORD_TOKENIZER),
                )
            )
        ).collect()
        == []
    )


def test_packs_each_piece_exactly_once_despite_worker_failures(spark, losing_workers):
    pieces_df = (
        spark.range(600)
        .selectExpr("id", "pmod(xxhash64(id), 30) + 20 AS length")
        .repartition(5, "length")
    )
    packed = pack(pieces_df, 100, partition_pieces=100).collect()
    assert_same_rows([(row.id, row.length) for row in packed], pieces_df)
    assert (
        count_valid_sequences(packed, 100)
        < 1.2 * sum(row.length for row in packed) / 100
    )
