"""Tests that sampled segmentations follow the expected distribution, are deterministic per key, and round-trip."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from paysieve.llm.lattice import Lattice
from paysieve.llm.queries import PIECE_MODEL
from paysieve.llm.segmentation import PieceModel
from paysieve.llm.vocabularies import resolve_vocabulary_path
from paysieve.sources.tables import create_small_df
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpora import (
    clashing_columns_preserved,
    create_documents_df,
    random_text,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "\t\r\n\0",
    "\u2581marks\u2581",
    "<s> <0x41>",
]
EDGE_CASE_TEXTS += ["e\u0301 \ufb01 \U0001f9ff 漢字"]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(resolve_vocabulary_path(PIECE_MODEL))


def test_segmentations_are_sampled_in_proportion_to_weight(model):
    piece_to_id = {
        piece: i for i, piece in enumerate(model.pieces) if i not in model.byte_ids
    }

    def list_segmentations(text):
        prefixes = [
            text[:n] for n in range(1, len(text) + 1) if text[:n] in piece_to_id
        ]
        return (
            [
                (piece_to_id[prefix], *rest)
                for prefix in prefixes
                for rest in list_segmentations(text[len(prefix) :])
            ]
            if text
            else [()]
        )

    text = " the été".encode()
    n_samples = 100_000
    log_weights = 0.2 * model.log_probabilities
    weights = {
        path: math.exp(log_weights[list(path)].sum())
        for path in list_segmentations(text)
    }
    lattice = Lattice.build(model.pieces, model.byte_ids, log_weights)
    row_indices = np.arange(n_samples + 1)
    sampled_ids, offsets = lattice.sample(
        np.frombuffer(text * n_samples, np.uint8),
        row_indices * len(text),
        row_indices[1:],
    )
    counts = Counter(
        tuple(sampled_ids[start:end].tolist()) for start, end in pairwise(offsets)
    )
    assert len(counts) > 20 and set(counts) <= set(weights)
    for path, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(counts[path] - expected) < 5 * math.sqrt(expected) + 2


def test_edge_case_texts_round_trip_with_model_and_sentencepiece(spark, model):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 400_000), "a" * 5000]
    df = create_documents_df(spark, [*enumerate(texts), (None, "no id")]).selectExpr(
        "*", "1 AS ids", "2 AS decoded"
    )
    decoded_df = model.decode(model.sample(with_clashing_columns(df)))
    actual = decoded_df.collect()
    processor = SentencePieceProcessor(model_file=resolve_vocabulary_path(PIECE_MODEL))
    assert len(actual) == len(texts) + 1 and all(
        row.decoded == row.text for row in actual
    )
    assert all(processor.decode(row.ids) == row.text for row in actual if row.text)
    assert [row.ids for row in actual[:2]] == [None, []]
    assert clashing_columns_preserved(actual) and "Exchange" not in physical_plan(
        decoded_df
    )


def test_sampling_depends_only_on_seed_key_and_text(spark, model):
    text = random_text(2, 60)
    df = create_documents_df(
        spark, [(1, text), (1, text), (2, text), (3, random_text(3, 500))]
    )
    baseline = model.sample(df).collect()
    assert baseline[0].ids == baseline[1].ids != baseline[2].ids
    assert_same_rows(
        model.sample(df.coalesce(1).sortWithinPartitions("doc_id", ascending=False)),
        baseline,
    )
    assert model.sample(df, seed=1).first().ids != baseline[0].ids


def test_decode_handles_control_and_invalid_token_ids(spark, model):
    df = create_small_df(
        spark,
        [([1, 2],), ([None, -1, 10**6],), ([model.byte_ids[0xFF]],)],
        "ids array<int>",
    )
    assert [row.decoded for row in model.decode(df).collect()] == [
        "",
        "\ufffd" * 3,
        "\ufffd",
    ]


def test_empty_table(spark, model):
    assert model.decode(model.sample(create_documents_df(spark, []))).collect() == []
