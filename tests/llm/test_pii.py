"""Tests for PII masking and for detection against reference regexes. All names, numbers and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from lapsewatch.llm import pii, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_query_plan,
    make_document,
    make_dataframe,
    make_documents,
    prose,
    write_corpus,
)


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value: str) -> bool:
    checksum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0


PII_DEFINITIONS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

MASKING_CASES = {
    "🙂 Write to jo.doe@mail.example.com.": "🙂 Write to [EMAIL].",
    "\ufeffa@b.c_d@e.f\ufeff 10.0.0.255": "\ufeff[EMAIL][EMAIL]\ufeff [IP]",
    "+4222222222222 or 4111 1111 1111 1111": "[PHONE] or [CARD]",
    "call +1 (212) 555-0147 now": "call [PHONE] now",
    "call (212) 555-0147 now": "call [LOCAL_PHONE] now",
    "my ssn is 219-09-9999": "my ssn is [NATIONAL_ID]",
    "pay to GB82 WEST 1234 5698 7654 32 today": "pay to [ACCOUNT] today",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"': 'token = "[SECRET]"',
    "reach me: jo [at] example [dot] org": "reach me: [SPELLED_EMAIL]",
    "Dr. Maria García was born on 03/04/1975": "Dr. [NAME] was born on [BIRTH_DATE]",
    "they live at 12 Orchard Lane now": "they live at [ADDRESS] now",
}
NON_PII_TEXTS = [
    "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567 of 2020-01-02",
    "order 4111111111111112 and version 1.2.3.400",
    "under the General Public License in New York",
    "Gorhal Gorhal Gorhal Gorhal Selver Tuwen " * 50,
    prose(random.Random(7), 500),
    *EDGE_CASE_TEXTS,
]


def find_reference_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in PII_DEFINITIONS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_rule_based_spans_match_reference(spark, tmp_path, capsys):
    rng = random.Random(8)
    fragments = [*"@..++-- ()_aé🙂\n01", "255", "256", "00", "1.2.", "@b.c"]
    fragments += ["4111111111111111", "4222 2222 2222 2", "555 0147"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(600)]
    rows = [
        *make_documents([*texts, *MASKING_CASES, *NON_PII_TEXTS]),
        *[make_document(None, "a@b.c")] * 2,
    ]
    result = queries.personal_data_spans(spark, write_corpus(tmp_path, documents=rows))
    actual_rows = result.collect()
    for (doc_id, text, *_), row in zip(rows, actual_rows, strict=True):
        spans = find_reference_spans(text)
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in PII_DEFINITIONS
        )
        assert row[:6] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        ), text
        assert row.spans.startswith(",".join(spans))
    assert all(
        sum(row[f"n_{kind}"] for row in actual_rows) > 5 for kind in PII_DEFINITIONS
    )
    assert_native_query_plan(result, capsys)


def test_masks_pii_and_preserves_other_text(spark):
    long_text_case = {"a@b.co é " * 5_000: "[EMAIL] é " * 5_000}
    pathological_texts = [
        "1" * 100_000,
        "1 " * 50_000,
        "a" * 100_000 + " @ 1",
        "+1" + "(" * 100_000,
    ]
    expected = (
        MASKING_CASES
        | long_text_case
        | {text: text for text in [*NON_PII_TEXTS, *pathological_texts]}
    )
    docs = make_dataframe(spark, make_documents(expected), clashing="spans span kind")
    rows = pii.mask_spans(pii.find_spans(docs, pii.fit_span_model(docs))).collect()
    assert [row.text for row in rows] == list(expected.values())
    assert {(row.span, row.kind) for row in rows} == {("mine", "mine")}


def test_expectation_maximisation_recovers_accuracies_and_informative_feature():
    rng = np.random.default_rng(9)
    accuracies = np.array([0.95, 0.9, 0.8, 0.65])
    y_true = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((len(y_true), 4)) < accuracies, y_true, -y_true) * (
        rng.random((len(y_true), 4)) < 0.8
    )
    informative_feature = (y_true > 0) == (rng.random(y_true.shape) < 0.8)
    features = np.hstack([informative_feature, ~informative_feature]).astype(float)
    is_certain = np.zeros(len(y_true), bool)
    counts = np.ones(len(y_true))
    estimated_accuracies, weights = pii.expectation_maximisation(
        votes, features, is_certain, counts
    )
    assert estimated_accuracies == pytest.approx(accuracies, abs=0.02)
    assert weights[0] > 0.5 and weights[1] < -0.5


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.personal_data_spans(spark, write_corpus(tmp_path)).collect() == []
