"""Test that each pipeline stage takes effect and that clean documents pass through unchanged."""

import corpus_pipeline
from paysieve.sources.scratch import stage
from paysieve.sources.tables import read_table
from tests.helpers import append_parquet_file
from tests.llm.corpora import (
    clashing_columns_preserved,
    apply_random_edits,
    random_text,
    with_clashing_columns,
    words,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_texts = {i: random_text(i, 60 + 3 * i) for i in range(40)}
    passage = random_text(99, 60)
    # Synthetic test data: low-quality text, a near-duplicate, a repeated passage and an email address.
    low_quality_texts = {i: "$$$ ".join(words(i, 60 + i)) for i in range(40, 55)}
    injected_texts = {
        60: apply_random_edits(clean_texts[30], 1, 1),
        61: f"{random_text(61, 80)} {passage}",
        62: f"{random_text(62, 80)}\n{passage}",
    }
    injected_texts |= {
        63: f"{random_text(63, 150)} nobody@example.org",
        64: None,
        65: "",
    }
    rows = [
        (i, text, None, None, text and len(text) or None)
        for i, text in (clean_texts | low_quality_texts | injected_texts).items()
    ]
    append_parquet_file(
        spark,
        tmp_path / "documents.parquet",
        [*rows, rows[0], (None, random_text(66, 90), None, None, None)],
        DOCUMENTS_SCHEMA,
    )
    append_parquet_file(
        spark,
        tmp_path / "labels.parquet",
        [(i, int(i not in low_quality_texts), None) for i, *_ in rows],
        LABELS_SCHEMA,
    )

    docs_df, stage_outputs = (
        with_clashing_columns(read_table(spark, str(tmp_path), "documents")),
        [],
    )
    for _, transform in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, stage(
            transform(spark, docs_df, str(tmp_path))
        )
        assert docs_df.dtypes == input_dtypes and clashing_columns_preserved(
            actual := docs_df.collect()
        )
        stage_outputs.append({row.doc_id: row.text for row in actual})
    assert stage_outputs[0] == clean_texts | injected_texts | {
        None: random_text(66, 90)
    }
    assert stage_outputs[1] == {
        i: text for i, text in stage_outputs[0].items() if i != 60
    } and len(actual) == len(stage_outputs[1])
    assert stage_outputs[2] == stage_outputs[1] | {62: f"{random_text(62, 80)}\n"}
    assert stage_outputs[3] == stage_outputs[2] | {
        63: f"{random_text(63, 150)} <EMAIL>"
    }
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in actual
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](
            spark, docs_df, str(tmp_path)
        ).collect()
    } == set(stage_outputs[3])


def test_empty_corpus_returns_empty_packing_plan(spark, tmp_path):
    append_parquet_file(spark, tmp_path / "documents.parquet", [], DOCUMENTS_SCHEMA)
    append_parquet_file(spark, tmp_path / "labels.parquet", [], LABELS_SCHEMA)
    plan_df = corpus_pipeline.run(spark, str(tmp_path))
    assert plan_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert plan_df.collect() == []
