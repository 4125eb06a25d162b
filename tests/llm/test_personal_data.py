"""Test PII seed detection against reference regexes, and context-based discovery. All identifiers are synthetic."""

import random
import re

from paysieve.llm.personal_data import PiiRedactor
from paysieve.sources import scratch
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.brute_force import find_pii_seed_spans
from tests.llm.corpora import (
    clashing_columns_preserved,
    create_documents_df,
    random_text,
    with_clashing_columns,
)


def test_seeds_match_reference_regexes_on_random_text(spark):
    parts = [
        "a@b.co",
        "x.y+z@mail.example.org",
        "1.2.3.4",
        "255.0.0.256",
        "0010.0.249.199",
        "4111 1111 1111 1111",
    ]
    parts += ["4111111111111112", "378282246310005", "+1 (017) 555-0100", "+12345678"]
    parts += [*"  .-_@+%7é\n\U0001f600", " word "]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(1500)]
    actual = (
        PiiRedactor(max_passes=0)
        .find(create_documents_df(spark, enumerate(texts)))
        .collect()
    )
    spans = [
        (row.text, [span[:3] for span in row.spans if span.kind != "identifier"])
        for row in actual
    ]
    assert_same_rows(spans, [(text, find_pii_seed_spans(text)) for text in texts])
    seeds = {
        text[start:end] for text in texts for _, start, end in find_pii_seed_spans(text)
    }
    assert {
        row.text[span.start : span.end] for row in actual for span in row.spans
    } == seeds


def test_bootstraps_patterns_and_identifiers_from_seeds(spark):
    def build_mentions(context, values):
        return [
            f"{random_text(context + value, 5)} {context} {value} {random_text(value + context, 5)}"
            for value in values
        ]

    seeds = [f"user{n}@example.org" for n in range(200)]
    first_pass_identifiers = [f"user_{n}x" for n in range(20)]
    texts = build_mentions("write to", seeds + first_pass_identifiers) + build_mentions(
        "handle:", [*first_pass_identifiers, "second_hand"]
    )
    texts += build_mentions(
        "part number", [f"part-{n:04}" for n in range(50)] + seeds[:10]
    )
    texts += build_mentions("lucky hit", [seeds[0]] * 99 + ["bystander_1"])
    df = create_documents_df(spark, enumerate(texts))

    def find_identifiers(redactor):
        spans = (
            (row.text, span)
            for row in redactor.find(df).collect()
            for span in row.spans
        )
        return {
            (text[span.start : span.end], span.like)
            for text, span in spans
            if span.kind == "identifier"
        }

    assert find_identifiers(PiiRedactor(max_passes=1)) == {
        (value, "email") for value in first_pass_identifiers
    }
    assert find_identifiers(PiiRedactor()) == {
        (value, "email") for value in (*first_pass_identifiers, "second_hand")
    }
    trusted_patterns = {
        row.pattern for row in PiiRedactor().trusted_patterns(df).collect()
    }
    assert trusted_patterns == {"to <>", "write to <>", "handle: <>"}


def test_extra_seeds_bootstrap_new_pii_type(spark):
    df = create_documents_df(
        spark,
        [
            (n, f"{random_text(n, 5)} customer no. C-{n:05}, {random_text(-n, 5)}")
            for n in range(30)
        ],
    )
    seeds_df = spark.range(25).selectExpr(
        "format_string('C-%05d', id) AS value", "'customer' AS kind"
    )
    redacted = PiiRedactor(extra_seeds=seeds_df).redact(df).collect()
    assert len(redacted) == 30 and all(
        " customer no. <IDENTIFIER>, " in row.text for row in redacted
    )


def test_redacts_edge_case_rows_without_python_udfs(spark, monkeypatch):
    plans = []
    original_write = scratch._write_and_reread

    def record_plan_and_write(directory, df):
        plans.append(physical_plan(df))
        return original_write(directory, df)

    monkeypatch.setattr(scratch, "_write_and_reread", record_plan_and_write)
    repetitive_text = (
        f"{'a' * 300_000} @ {'1 ' * 100_000}, {'1' * 300_000}. x@{'y.' * 50_000}"
    )
    expected = [
        *(
            (1, None, None),
            (2, "", ""),
            (3, "clean 42", "clean 42"),
            (None, "a@b.co", "<EMAIL>"),
        ),
        *((4, "\ufeff\U0001f600 1.2.3.4\ufeff!", "\ufeff\U0001f600 <IP>\ufeff!"),) * 2,
        (4, "(root@10.0.0.1) +378282246310005", "(<EMAIL>) <PHONE>"),
        (
            5,
            repetitive_text,
            repetitive_text[: repetitive_text.index("x@")] + "<EMAIL>.",
        ),
        (6, "é a@b.co" * 20_000 + " ", "é <EMAIL>" * 20_000 + " "),
    ]
    df = with_clashing_columns(
        create_documents_df(spark, [row[:2] for row in expected])
    ).selectExpr("*", "text AS spans")
    redacted_df = PiiRedactor().redact(df)
    assert redacted_df.columns == df.columns and clashing_columns_preserved(
        actual := redacted_df.collect()
    )
    assert_same_rows([(row.doc_id, row.spans, row.text) for row in actual], expected)
    assert plans and not re.search(
        "Python|Arrow|Pandas", "".join([*plans, physical_plan(redacted_df)])
    )


def test_empty_table(spark):
    assert PiiRedactor().find(create_documents_df(spark, [])).collect() == []
