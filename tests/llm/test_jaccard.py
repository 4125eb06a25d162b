"""Test the Jaccard join and connected components against a brute-force all-pairs comparison."""

import random
import re
from contextlib import nullcontext
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from paysieve.llm import jaccard
from paysieve.llm.components import connected_components
from paysieve.llm.jaccard import JaccardJoin
from paysieve.llm.jaccard_tiles import Tile
from paysieve.sources.scratch import stage, workspace
from paysieve.sources.tables import create_small_df
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpora import (
    clashing_columns_preserved,
    create_documents_df,
    apply_random_edits,
    random_text,
    with_clashing_columns,
    words,
)


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def similar_pairs(sets, threshold):
    pairs = ((a, b) for a, b in combinations(sorted(sets), 2) if sets[a] & sets[b])
    scored = (
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in pairs
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored
        if similarity >= Fraction(str(threshold))
    ]


def component_min_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def near_duplicate_corpus():
    """Build a corpus of edited variants of one text, sliding windows, a shared passage, copies and a concatenation."""
    base_text = random_text(1, 120)
    long_text = words(2, 400)
    texts = [apply_random_edits(base_text, seed, seed % 5) for seed in range(90)]
    texts += [" ".join(long_text[start : start + 100]) for start in range(0, 300, 6)]
    texts += [f"{random_text(seed, 40)} {random_text(3, 60)}" for seed in range(10, 30)]
    texts += [
        random_text(4, 20),
        random_text(4, 23),
        random_text(5, 20),
        random_text(5, 24),
        random_text(6, 20),
        random_text(6, 25),
    ]
    texts += [random_text(7, 34), random_text(7, 37), " ".join(texts[90:])]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "width, threshold, tile_shingles", [(4, 0.85, 4000), (5, 0.8, 1 << 18)]
)
def test_components_match_brute_force(spark, width, threshold, tile_shingles):
    sets = {doc_id: shingles(text, width) for doc_id, text in near_duplicate_corpus()}
    roots = component_min_ids(sets, similar_pairs(sets, threshold))
    join = JaccardJoin(width, threshold, tile_shingles=tile_shingles, block_bytes=8000)
    result_df = join.components(
        create_documents_df(spark, near_duplicate_corpus())
    ).drop("text")
    assert_same_rows(
        result_df, [(doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in sets]
    )


def test_star_shaped_cluster_avoids_all_pairs_tiles(spark, monkeypatch):
    original = words(1, 80)
    left_row_counts = []
    original_grid = jaccard._grid
    copies = [
        [*original[: 5 + n % 70], f"edit{n}", *original[6 + n % 70 :]]
        for n in range(200)
    ]
    monkeypatch.setattr(
        jaccard,
        "_grid",
        lambda left, right: left_row_counts.append(left.count())
        or original_grid(left, right),
    )
    df = create_documents_df(spark, enumerate(map(" ".join, [*copies, original])))
    assert {
        row.component_id
        for row in JaccardJoin(tile_shingles=3000).components(df).collect()
    } == {0}
    assert left_row_counts == [0]


def test_shingle_sets_outside_canopies_are_scanned_once(spark, monkeypatch):
    scans = []

    def record_scans_and_stage(df):
        column_lists = re.findall(r"FileScan parquet \[(.*?)\]", physical_plan(df))
        scans.extend(re.findall(r"(\w+)#", columns) for columns in column_lists)
        return stage(df)

    monkeypatch.setattr(
        jaccard, "workspace", lambda _: nullcontext(record_scans_and_stage)
    )
    df = create_documents_df(
        spark, [(n, f"{random_text(1, 80)} end{n}") for n in range(30)]
    )
    assert {
        row.component_id
        for row in JaccardJoin(tile_shingles=3000).components(df).collect()
    } == {0}
    assert (
        sum("shared" in columns and "canopy" not in columns for columns in scans) == 1
    )


def test_pairs_and_membership_cover_all_edges(spark):
    sets = {doc_id: shingles(text, 5) for doc_id, text in near_duplicate_corpus()}
    representatives = {
        doc_id: min(other for other in sets if sets[other] == sets[doc_id])
        for doc_id in sets
    }
    edges_df, membership_df = JaccardJoin(tile_shingles=4000).pairs(
        create_documents_df(spark, near_duplicate_corpus())
    )
    assert_same_rows(
        edges_df,
        similar_pairs(
            {doc_id: sets[doc_id] for doc_id in representatives.values()}, 0.8
        ),
    )
    assert {doc_id: doc_id for doc_id in sets} | dict(
        membership_df.collect()
    ) == representatives


def test_extra_orderings_prune_candidates_without_losing_matches():
    rng = np.random.default_rng(0)
    sets = [
        np.r_[np.uint64(1), rng.integers(2, 2**63, 40, np.uint64)] for _ in range(30)
    ]
    sets.append(sets[0][:-1])
    records = (
        {"doc": i, "size": len(hashes), "side": 2, "shared": hashes.tobytes()}
        for i, hashes in enumerate(sets)
    )
    table = pa.Table.from_pylist(list(records))
    one_order_tile, three_order_tile = (
        Tile(table, Fraction(4, 5), n_orders) for n_orders in (1, 3)
    )
    assert [
        sum(len(others) for _, others in tile.candidates())
        for tile in (one_order_tile, three_order_tile)
    ] == [31 * 30 // 2, 1]
    assert (
        list(one_order_tile.pairs())
        == list(three_order_tile.pairs())
        == [(0, 30, 40 / 41)]
    )


def test_edge_case_rows(spark):
    long_text = random_text(7, 150_000)
    expected = [
        *(
            (1, None, 0, 1),
            (2, "", 0, 2),
            (3, " \t\n", 0, 3),
            (None, "two words", 1, None),
        ),
        *(
            (4, "Two WORDS", 1, 4),
            (5, "two\x0bwords\r", 1, 4),
            (5, "two\x0bwords\r", 1, 4),
        ),
        *(
            (6, "Été", 1, 6),
            (7, "été", 1, 7),
            (8, "two\xa0words", 1, 8),
            (9, "été", 1, 7),
            (9, "one id", 1, 7),
        ),
        *(
            (10, long_text, 149_996, 10),
            (11, f"{long_text} end", 149_997, 10),
            (-1, "a " * 99, 1, -1),
        ),
    ]
    df = with_clashing_columns(
        create_documents_df(spark, [row[:2] for row in expected])
    ).selectExpr("*", "0 AS component_id")
    actual = JaccardJoin().components(df).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.n_shingles, row.component_id) for row in actual],
        expected,
    )
    assert clashing_columns_preserved(actual)
    deduplicated_df = JaccardJoin().deduplicate(df)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (None, -1, 1, 2, 3, 4, 6, 7, 8, 10)],
    )


def test_empty_table(spark):
    assert JaccardJoin().components(create_documents_df(spark, [])).collect() == []


def test_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, node) for node in range(500, 600)),
        (7000, 7000),
    ]
    roots = component_min_ids({node for edge in edges for node in edge}, edges)
    with workspace(spark) as materialize:
        result_df = connected_components(
            create_small_df(spark, edges, "a bigint, b bigint"), materialize
        )
        assert_same_rows(
            result_df, [(node, root) for node, root in roots.items() if node != root]
        )


def test_components_tolerate_worker_failures(spark, losing_workers):
    rows = near_duplicate_corpus()
    sets = {doc_id: shingles(text, 5) for doc_id, text in rows}
    result_df = (
        JaccardJoin()
        .components(create_documents_df(spark, rows))
        .select("doc_id", "component_id")
    )
    assert_same_rows(
        result_df, component_min_ids(sets, similar_pairs(sets, 0.8)).items()
    )
