"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakerecon.llm import pii, queries
from lakerecon.llm.corpus import read_table
from lakerecon.llm.pii_examples import generate_synthetic_examples
from lakerecon.llm.pii_spans import RULE_BASED_KINDS, find_spans
from tests.llm.support import documents, generate_text
from tests.support.results import collect_sorted_rows


def brute_force_pii_spans(text):
    """Return rule-based PII spans using a naive reference implementation of each rule."""

    def digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_card(value):
        weighted = (
            digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(value)))
        )
        return (
            12 <= len(digits(value)) <= 19
            and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii_model(generate_synthetic_examples(spark))


def redact_texts(spark, model, texts):
    redacted_df = pii.redact_pii(documents(spark, enumerate(texts)), model)
    return [text for _, text in collect_sorted_rows(redacted_df, "doc_id", "text")]


TEXT_FRAGMENTS = [
    *"a@.+- ()\né0",
    "b.c",
    "x@y.z",
    "1.2",
    "256",
    "007",
    "+49",
    "0000",
    "4111111111111111",
]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_rule_based_spans_match_brute_force(text):
    assert sorted(find_spans(text)[0]) == sorted(brute_force_pii_spans(text))


@pytest.mark.parametrize(
    "piece", ["a", "1", "1.", "a@", "+1 ", "a:", "=", "a at ", "1 Aa", "a-"]
)
def test_find_spans_avoids_quadratic_time_on_repetitive_input(piece):
    start_time = time.process_time()
    find_spans(piece * 100_000 + "@1")
    assert time.process_time() - start_time < 10


def test_redacts_based_on_format_and_context(spark, model):
    hex_token = "3f9a1c0be47d52a86b1190fe2c3d4e5f6a7b8c9d"
    expected = {
        "😀 ann.lee@example.org, 192.0.2.7; +1 (555) 010-2345": "😀 [EMAIL], [IP]; [PHONE]",
        "paid by 4111 1111 1111 1111 today": "paid by [CARD] today",
        "both 7536784127813050 4111111111111111": "both 7536784127813050 [PAN]",
        "ask ann [at] example [dot] org about it": "ask [MAILBOX] about it",
        "from 2001:db8:85a3::8a2e:370:7334 again": "from [HOST] again",
        "please call 5550102345 or (555) 010-2345": "please call [TELEPHONE] or [TELEPHONE]",
        "SSN: 123-45-6789, born 1984-03-12": "SSN: [SSN], born [BIRTHDATE]",
        "pay to DE89 3704 0044 0532 0130 00 now": "pay to [IBAN] now",
        "she lives at 12 Example Street now": "she lives at [STREET] now",
        f'api_key = "{hex_token}"\npassword: Hunter22!x': 'api_key = "[SECRET]"\npassword: [SECRET]',
    }
    non_pii_texts = [
        f"fixed in commit {hex_token}",
        "order 5550102345 was released 1984-03-12 at 12:30:45",
        "the sum 4111111111111112 for 1999-2004, see 300.1.2.3 and version 1.22.3040",
        "look at example.com or https://example.org/docs/2020/index",
        "Note: something happened in 1969 New York",
    ]
    assert redact_texts(spark, model, [*expected, *non_pii_texts]) == [
        *expected.values(),
        *non_pii_texts,
    ]


def test_high_precision_and_recall_on_held_out_examples(spark, model):
    held_out_df = generate_synthetic_examples(spark, 8000).exceptAll(
        generate_synthetic_examples(spark)
    )
    rows = pii.find_pii(
        held_out_df.withColumn("true", F.col("spans")), model, keep=["true"]
    ).collect()
    true_spans = {(n, *span) for n, row in enumerate(rows) for span in row.true}
    predicted_spans = {
        (n, *span[:3]) for n, row in enumerate(rows) for span in row.spans
    }
    model_spans = {span for span in predicted_spans if span[1] not in RULE_BASED_KINDS}
    assert len(true_spans & model_spans) >= 0.97 * len(model_spans)
    assert len(true_spans & model_spans) >= 0.9 * len(true_spans) > 700


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(0, 90_000)
    edge_cases = [
        (None, "a@b.cc"),
        (1, None),
        (2, ""),
        *[(3, "+4111111111111111@1.2.3.4")] * 2,
    ]
    redacted_df = pii.redact_pii(
        documents(spark, [*edge_cases, (4, f"{long_text} a@b.cc")]), model
    )
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == [
        *[(None, "[EMAIL]"), (1, None), (2, "")],
        *[(3, "[EMAIL]"), (3, "[EMAIL]"), (4, f"{long_text} [EMAIL]")],
    ]
    assert pii.find_pii(documents(spark, []), model).isEmpty()


def test_fully_redacts_document_when_candidates_exceed_scoring_batch_size(spark, model):
    line = "SSN: 123-45-6789, born 1984-03-12\n"
    redacted_line = "SSN: [SSN], born [BIRTHDATE]\n"
    actual = redact_texts(spark, model, [line, line * 5000, "", line])
    assert actual == [redacted_line, redacted_line * 5000, "", redacted_line]


def test_untrained_model_redacts_only_rule_based_spans(spark):
    untrained_model = pii.fit_pii_model(generate_synthetic_examples(spark, 0))
    assert redact_texts(spark, untrained_model, ["a@b.cc SSN 123-45-6789"]) == [
        "[EMAIL] SSN 123-45-6789"
    ]


def test_sample_document_counts_and_digests_match_brute_force(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    texts = dict(
        collect_sorted_rows(read_table(spark, sf_dir, "documents"), "doc_id", "text")
    )
    rows = collect_sorted_rows(queries.personal_data(spark, sf_dir))
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans, model_span_count in rows:
        rule_spans = [
            ":".join(map(str, span)) for span in brute_force_pii_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in rule_spans)
            for kind in RULE_BASED_KINDS
        ]
        assert digest == hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in rule_spans] == rule_spans
        assert spans.count("secret") == texts[doc_id].lower().count('token = "')
        assert model_span_count == spans.count("secret") + spans.count("pan")
