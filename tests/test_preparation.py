"""Tests for column normalization, joins, profiling and preprocessing on small edge-case datasets."""

import math
import random

import pytest

from paysieve.models import preprocessing
from paysieve.models.store import load_preprocessing, save_preprocessing
from paysieve.operators import categories, partitioning, profiling
from paysieve.operators.columns import align_schemas, normalize_names
from paysieve.operators.identity import attach_identity, check_keys
from paysieve.operators.medians import medians
from paysieve.operators.packing import pack
from paysieve.operators.splits import held_out_by_id, held_out_by_time
from paysieve.plans.inputs import read_joined
from paysieve.sources.tables import create_small_df
from tests.helpers import NAN, assert_same_rows, physical_plan


def test_align_schemas_normalizes_and_sorts_columns_and_keeps_label(spark):
    train = create_small_df(
        spark,
        [(1, 0, 2, 3, 4, 5)],
        "V2 int, isFraud int, id_01 int, V10 int, `a.b` int, only int",
    )
    test = create_small_df(
        spark, [(6, 7, 8, 9)], "` id-01 ` int, `a.b` int, V2 int, V10 int"
    )
    train, test = align_schemas(train, test)
    assert train.first().asDict() == {
        "V10": 3,
        "V2": 1,
        "a.b": 4,
        "id_01": 2,
        "isFraud": 0,
    }
    assert (train.columns, tuple(test.first())) == (
        ["V10", "V2", "a.b", "id_01", "isFraud"],
        (9, 8, 7, 6),
    )


def test_name_collision_error_lists_conflicting_columns(spark):
    with pytest.raises(ValueError, match="'id-01', 'id_01'"):
        normalize_names(create_small_df(spark, [], "`id-01` int, id_01 int, other int"))
    with pytest.raises(ValueError, match="'a-b', 'a_b'"):
        attach_identity(
            *(
                create_small_df(spark, [], f"TransactionID int, `{name}` int")
                for name in ("a-b", "a_b")
            )
        )


def test_check_keys_distinguishes_duplicates_from_conflicts(spark):
    def create_split(keys, records):
        transactions = create_small_df(
            spark, [(key,) for key in keys], "TransactionID bigint"
        )
        return transactions, create_small_df(
            spark, records, "TransactionID bigint, a double, b double"
        )

    records = [
        (1, NAN, None),
        (1, NAN, None),
        (2, 1.0, None),
        (2, None, 1.0),
        (9, 0.0, 0.0),
        (9, 0.0, 1.0),
    ]
    key_stats = check_keys(
        {"train": create_split([1, 2, 3], records), "test": create_split([3, 9], [])}
    )
    assert_same_rows(
        key_stats, [("train", 3, 6, 2, 3, 2, 2, 2, 1), ("test", 2, 0, 0, 0, 0, 0, 0, 1)]
    )


def test_profiling_counts_nan_and_null_separately_and_excludes_both_from_stats(spark):
    rows = [(1.0, None, ""), (None, None, None), (NAN, 5, "NaN"), (3.0, None, "")]
    df = create_small_df(spark, rows, "x double, y int, z string")
    assert_same_rows(
        profiling.null_counts(df),
        [("x", 4, 1, 1, 0.25), ("y", 4, 3, 0, 0.75), ("z", 4, 1, 0, 0.25)],
    )
    summary_df = profiling.describe(df, ["x", "y"])
    assert_same_rows(
        summary_df,
        [("x", 2, 2.0, math.sqrt(2), 1.0, 3.0), ("y", 1, 5.0, None, 5.0, 5.0)],
    )
    expected_cardinality = [
        ("x", "numeric", 2, 2, False),
        ("y", "numeric", 1, 1, True),
        ("z", "text", 3, 2, False),
    ]
    assert_same_rows(profiling.cardinality(df), expected_cardinality)


@pytest.mark.parametrize(
    ("n_payments", "record_keys"), [(30, [1, 2, 2, 2, 5, 99]), (30, []), (0, [1])]
)
def test_joined_null_counts_match_left_join(spark, n_payments, record_keys):
    rng = random.Random(1)

    def generate_table(keys, names):
        rows = [(key, *rng.choices([None, NAN, 0.0], k=len(names))) for key in keys]
        return rows, create_small_df(
            spark,
            rows,
            ", ".join(["TransactionID bigint", *(f"`{n}` double" for n in names)]),
        )

    transaction_cols = [f"V{i}" for i in range(18)]
    identity_cols = [f"id-{i}" for i in range(9)]
    (payments, transactions), (records, identity) = generate_table(
        range(n_payments), transaction_cols
    ), generate_table(record_keys, identity_cols)
    unmatched = [(None,) * len(identity_cols)]
    rows = [
        (*p, *match)
        for p in payments
        for match in [r[1:] for r in records if r[0] == p[0]] or unmatched
    ]
    expected = []
    for i, name in enumerate(["TransactionID", *transaction_cols, *identity_cols]):
        values = [row[i] for row in rows]
        null_fraction = values.count(None) / len(values) if values else None
        expected.append(
            (
                name.replace("-", "_"),
                len(values),
                values.count(None),
                values.count(NAN),
                null_fraction,
            )
        )
    assert_same_rows(profiling.joined_null_counts(transactions, identity), expected)


def test_cardinality_distinguishes_adjacent_large_ids_but_not_signed_zeros(spark):
    df = create_small_df(
        spark, [(2**62, 0.0), (2**62 + 1, -0.0)], "id bigint, zero double"
    )
    assert_same_rows(
        profiling.cardinality(df),
        [("id", "numeric", 2, 2, False), ("zero", "numeric", 2, 1, True)],
    )


def test_column_with_exactly_ninety_percent_nulls_is_kept(spark):
    rows = [
        (n, 1 if n < 2 else None, "a" if n < 1 else None, NAN, "b", True)
        for n in range(20)
    ]
    df = create_small_df(
        spark,
        rows,
        "TransactionID int, edge bigint, sparse string, nan float, text string, b boolean",
    )
    roles = profiling.column_roles(df)
    assert {row.column_name: row.column_role for row in roles.collect()} == dict(
        TransactionID="key",
        edge="numeric",
        sparse="dropped",
        nan="numeric",
        text="categorical",
        b="ignored",
    )
    assert profiling.drop_sparse(df, roles).columns == [
        "TransactionID",
        "edge",
        "nan",
        "text",
        "b",
    ]


def test_empty_table_keeps_all_columns(spark):
    empty_df = create_small_df(spark, [], "x double, y string")
    assert_same_rows(
        profiling.column_roles(empty_df),
        [("x", None, "numeric"), ("y", None, "categorical")],
    )
    assert_same_rows(
        profiling.describe(empty_df, ["x"]), [("x", 0, None, None, None, None)]
    )
    assert_same_rows(medians(pack(empty_df, ["x"])), [("x", 0, 0, 0.0)])


def test_missing_values_are_imputed_with_lower_training_median(spark, many_partitions):
    schema = "x double, whole bigint, never double"
    train = create_small_df(
        spark, [(x, 7, NAN) for x in (4.0, 1.0, None, 3.0, NAN, 2.0)], schema
    )
    test = create_small_df(
        spark, [(None, None, None), (NAN, 1, 9.0), (99.0, 2, NAN)], schema
    )
    imputed_df = preprocessing.impute_medians(
        test, medians(preprocessing.pack_features(train))
    )
    assert_same_rows(imputed_df, [(2.0, 7, 0.0), (2.0, 1, 9.0), (99.0, 2, 0.0)])
    assert imputed_df.dtypes == test.dtypes


def test_distribution_shift_of_disjoint_equal_and_empty_columns(spark, many_partitions):
    schema = "apart double, same double, gone double"
    train = create_small_df(spark, [(1.0, 1.0, 1.0), (2.0, 2.0, 3.0)], schema)
    test = create_small_df(spark, [(3.0, 2.0, None), (NAN, 1.0, NAN)], schema)
    expected = [
        ("apart", 0, 0.5, 1.5, 3, 1),
        ("same", 0, 0, 1.5, 1.5, 0),
        ("gone", 0, 1, 2, None, None),
    ]
    assert_same_rows(profiling.distribution_shift(train, test, train.columns), expected)


def test_vocabulary_is_ordered_by_frequency_then_code_point(spark, many_partitions):
    values = ["c", "c", "b", "B", "\U0001f600", "\uffee", "", None, None, None]
    vocabulary = categories.build_vocabularies(
        pack(
            create_small_df(spark, [(value,) for value in values], "t string"),
            text=["t"],
        )
    )
    expected = [
        (category, index, 6)
        for index, category in enumerate(["c", "", "B", "b", "\uffee", "\U0001f600"])
    ]
    assert_same_rows(
        vocabulary.select("category", "category_index", "block_width"), expected
    )


@pytest.mark.parametrize(
    "inline, broadcast",
    [(999, 999), (50, 999), (50, 0)],
    ids=["literal", "broadcast", "joined"],
)
def test_saved_preprocessing_encodes_special_characters_exactly(
    spark, tmp_path, monkeypatch, inline, broadcast
):
    monkeypatch.setattr(preprocessing, "MAX_INLINE_BYTES", inline)
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", broadcast)
    schema = "TransactionID int, x double, t string, u string"
    train = create_small_df(
        spark,
        [(1, 1.0, "it's", "u"), (2, 5.0, "${env:HOME}", "u"), (3, 9.0, "a\\", None)],
        schema,
    )
    save_preprocessing(
        preprocessing.fit_preprocessing(preprocessing.pack_features(train)),
        str(tmp_path),
    )
    preprocessor = load_preprocessing(spark, str(tmp_path))
    test = create_small_df(
        spark,
        [(4, None, "it's", "u"), (5, 0.0, "${env:HOME}", "U"), (6, NAN, None, None)],
        schema,
    )
    test = preprocessor.pack(test, ["TransactionID"])
    expected_encoded = [
        (4, 5, 1, [5.0], [3, 4]),
        (5, 5, 0, [0.0], [1]),
        (6, 5, 1, [5.0], []),
    ]
    assert_same_rows(preprocessor.encode(test), expected_encoded)
    expected_sparse = [
        (4, 5, [0, 3, 4], [5.0, 1.0, 1.0]),
        (5, 5, [1], [1.0]),
        (6, 5, [0], [5.0]),
    ]
    assert_same_rows(preprocessor.sparse_rows(test), expected_sparse)
    vectors = {
        key: list(vector.toArray())
        for key, vector in preprocessor.vectors(test).collect()
    }
    assert vectors == {4: [5, 0, 0, 1, 1], 5: [0, 1, 0, 0, 0], 6: [5, 0, 0, 0, 0]}


def test_sparse_indices_are_sorted_when_categorical_slots_come_first(spark):
    slots = [
        (0, "t", "category", "a", 0.0),
        (1, "x", "numeric", "", 7.0),
        (2, "y", "numeric", "", 0.0),
    ]
    preprocessor = preprocessing.Preprocessing(
        create_small_df(spark, slots, preprocessing.SLOTS_SCHEMA)
    )
    packed_df = preprocessor.pack(
        create_small_df(spark, [("a", None, -0.0)], "t string, x double, y double"), []
    )
    assert_same_rows(preprocessor.sparse_rows(packed_df), [(3, [0, 1], [1.0, 7.0])])


def test_large_input_is_packed_once_per_row_without_repartitioning(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(partitioning, "SMALL_INPUT_BYTES", 0)
    preprocessor = load_preprocessing(spark, tables)
    plan = physical_plan(
        preprocessor.encode(
            preprocessor.pack(read_joined(spark, tables, "test"), ["TransactionID"])
        )
    )
    assert plan.count("AS _numbers") == 1
    assert "REPARTITION" not in plan


def test_split_by_id_depends_on_seed_but_not_partitioning(spark):
    ids = spark.range(5000).toDF("TransactionID")
    held_out = set(ids.coalesce(1).where(held_out_by_id()).collect())
    assert held_out == set(ids.repartition(7).where(held_out_by_id()).collect())
    assert held_out != set(ids.where(held_out_by_id(seed=1)).collect())
    assert len(held_out) == pytest.approx(1000, abs=100)


def test_split_by_time_holds_out_whole_days(spark):
    times = create_small_df(
        spark, [(t,) for t in (-1, 86399, 86400, 172800)], "TransactionDT bigint"
    )
    assert_same_rows(times.where(held_out_by_time(times, 2)), [(86400,), (172800,)])
    assert times.where(held_out_by_time(times, 3)).count() == 3
