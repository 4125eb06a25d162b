"""Tests for raw CSV files, scratch storage and keyed table upserts."""

from dataclasses import replace
from itertools import permutations
from types import SimpleNamespace

import pytest

from paysieve.operators.labels import to_label_histories
from paysieve.plans.ledgers import label_table
from paysieve.sources import files, keyed_table
from paysieve.sources.scratch import checkpoint_folder, scratch_folder, workspace
from paysieve.sources.tables import REPORTS_SCHEMA, read_table, create_small_df
from paysieve.sources.text_files import read_numbered_lines
from paysieve.sources.versions import latest_version, publish_version
from tests.helpers import assert_same_rows, timestamp_at

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    '""',
    'say "x"',
    "\\",
    'a\\"',
    "#",
    "null",
    "NaN",
    "007",
]
EDGE_CASE_STRINGS += ["e\u0301", "\U0001f600"]


def build_label_histories(spark, rows):
    return to_label_histories(create_small_df(spark, rows, REPORTS_SCHEMA))


def write_raw_files(directory, **contents):
    directory.mkdir(exist_ok=True)
    for name, content in contents.items():
        (directory / f"{name}.csv").write_text(content)
    return str(directory)


def test_reading_and_staging_preserve_session_config_and_clean_up(spark, tables):
    session = spark.newSession()
    original_conf = session.conf.getAll
    with workspace(session) as materialize:
        (staged_file,) = materialize(
            read_table(session, tables, "model_nodes")
        ).inputFiles()
        assert files.exists(session, staged_file)
    assert not files.exists(session, staged_file)
    assert session.conf.getAll == original_conf


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    texts = [str(n) * (n % 4) for n in range(3000)]
    input_dir = write_raw_files(
        tmp_path, large="\ufeff" + "\r\n".join(texts), small="a\rb\n\nc\n"
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        lines = read_numbered_lines(spark, input_dir).selectExpr(
            "right(file_name, 9)", "line_no", "line_text"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [("large.csv", *line) for line in enumerate(texts, start=1)]
    assert_same_rows(
        lines,
        [
            *expected,
            ("small.csv", 1, "a\rb"),
            ("small.csv", 2, ""),
            ("small.csv", 3, "c"),
        ],
    )


def test_scratch_dir_is_under_checkpoint_dir(spark):
    scratch_dir = scratch_folder(spark, "trial")
    assert scratch_dir.startswith(spark.sparkContext.getCheckpointDir())
    assert spark.conf.get("spark.checkpoint.dir", "") in scratch_dir
    assert scratch_dir != scratch_folder(spark, "trial")


def test_cluster_without_shared_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(cluster_session)


def test_versions_increment_and_reject_conflicting_writes(spark, tmp_path):
    for number in range(10):
        current = latest_version(spark, str(tmp_path))
        assert (current.number, current.note.get("n", 0)) == (number, number)
        publish_version(spark, str(tmp_path), current, {"n": number + 1})
    with pytest.raises(FileExistsError):
        publish_version(spark, str(tmp_path), current, {"n": -1})


def test_upserts_are_order_independent_and_idempotent(spark, tmp_path):
    batches = [
        [(1, 7, 1, timestamp_at(0)), (4, 8, None, timestamp_at(0))],
        [
            (3, 7, 1, timestamp_at(9)),
            (2, 7, 0, timestamp_at(9)),
            (5, -(2**40), 0, timestamp_at(1)),
        ],
    ]
    for i, batch_order in enumerate(permutations(batches)):
        table = label_table(spark, str(tmp_path / str(i)))
        assert table.read().isEmpty()
        for batch in (*batch_order, [], batch_order[0]):
            table.upsert(build_label_histories(spark, batch))
        assert_same_rows(
            table.read(),
            [
                (7, 1, 3, timestamp_at(9), timestamp_at(0), True),
                (-(2**40), 0, 5, timestamp_at(1), timestamp_at(1), False),
            ],
        )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = label_table(spark, str(tmp_path))
    table.upsert(
        build_label_histories(
            spark, [(1, 1, 0, timestamp_at(0)), (2, 2**30, 0, timestamp_at(0))]
        )
    )
    files_before = set(table.read().inputFiles())
    table.upsert(build_label_histories(spark, [(3, 2, 1, timestamp_at(0))]))
    assert (
        len(files_before) == 2
        and len(files_before & set(table.read().inputFiles())) == 1
    )
    assert table.read().count() == 3
    (superseded_dir,) = table.superseded_folders()
    assert "/v000001-" in superseded_dir and superseded_dir.endswith("/part=0")


def test_retention_deletes_only_own_versions_without_breaking_readers(spark, tmp_path):
    label_table(spark, str(tmp_path)).upsert(
        build_label_histories(spark, [(0, 0, 0, timestamp_at(0))])
    )
    table = replace(
        label_table(spark, str(tmp_path)),
        retention=keyed_table.RetentionPolicy(versions=1, grace_seconds=0),
    )
    for batch_id in range(1, 21):
        snapshot_df = table.read()
        table.upsert(
            build_label_histories(
                spark,
                [(batch_id, batch_id if batch_id != 2 else 2**30, 0, timestamp_at(0))],
            )
        )
    assert (snapshot_df.count(), table.read().count()) == (20, 21)
    earlier_run = 1
    other_partition = 3
    previous = 20
    current = 21
    assert sorted(int(path.name[1:7]) for path in tmp_path.glob("v*")) == [
        earlier_run,
        other_partition,
        previous,
        current,
    ]


def test_retention_deletes_nothing_within_grace_period(spark, tmp_path):
    table = replace(
        label_table(spark, str(tmp_path)),
        retention=keyed_table.RetentionPolicy(versions=0),
    )
    for batch_id in range(3):
        table.upsert(
            build_label_histories(spark, [(batch_id, batch_id, 0, timestamp_at(0))])
        )
    assert len(table.superseded_folders()) == 2


def test_failure_before_publish_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    def fail_publish(*_):
        raise InterruptedError

    table = label_table(spark, str(tmp_path))
    table.upsert(build_label_histories(spark, [(1, 7, 0, timestamp_at(0))]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keyed_table, "publish_version", fail_publish)
        table.upsert(build_label_histories(spark, [(2, 7, 1, timestamp_at(5))]))
    assert table.read().first().isFraud == 0
    table.upsert(build_label_histories(spark, [(2, 7, 1, timestamp_at(5))]))
    assert_same_rows(table.read(), [(7, 1, 2, timestamp_at(5), timestamp_at(0), True)])
