"""Test rule-based secret spans against a regex reference, and the entropy scan on random keys and non-secrets."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.queries import secret_report
from tallyhouse.llm.secret_scan import (
    WINDOW,
    find_secrets,
    secret_spans,
    window_entropies,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_df,
    make_documents,
    stored,
    with_conflicting_columns,
)

# All keys and passwords in this file are synthetic test data.
FAKE_SECRET = "q7Zr2LmX9vB4tKp1Wc8NdYs3"
NON_SECRET_TEXTS = [
    "123e4567-e89b-12d3-a456-426614174000",
    f"sha256-{FAKE_SECRET}",
    "AbstractSingletonProxyFactoryBean",
    "XMLHttpRequestUploadHandler2",
    "Donaudampfschifffahrtsgesellschaft",
    "org/wiki/List_of_Olympic_Games_2024",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "31415926535897932384626",
    "a1a1a1a1a1a1a1a1a1a1a1",
]


def reference_rule_spans(text):
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_regex, text or "", re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text or "")
        if len(match[0]) >= 24
    ]
    return sorted(
        spans, key=lambda span: (span[1], ["assign", "access", "hex"].index(span[0]))
    )


@given(st.text("abcdeF01+", max_size=80))
def test_incremental_entropy_matches_brute_force(value):
    window_counts = [
        Counter(value[start : start + WINDOW]).values()
        for start in range(len(value) - WINDOW + 1)
    ]
    expected = [
        -sum(n / WINDOW * math.log2(n / WINDOW) for n in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(value)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "letters",
    [
        "ABCDEF",
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.ascii_letters + "+/",
    ],
)
def test_detects_random_keys_for_each_character_set(letters):
    rng = random.Random(0)
    keys = ["".join(rng.choices(letters + string.digits, k=32)) for _ in range(500)]
    assert sum(secret_spans(f"é {key}.") == [("entropy", 2, 34)] for key in keys) >= 485


def test_entropy_scan_ignores_non_secrets_and_allow_listed_strings():
    assert [text for text in NON_SECRET_TEXTS if secret_spans(text)] == []
    assert secret_spans(f"{'a' * 20}z{FAKE_SECRET}") == [("entropy", 0, 45)]
    assert secret_spans(f"{FAKE_SECRET} token={FAKE_SECRET}", allow_list=["^q7"]) == [
        ("assign", 25, 55)
    ]


def test_rule_spans_match_reference_on_fuzzed_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(0)
    parts = [
        "Token",
        "PASSWD",
        "api_key",
        "ſecret",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "Q7XZ90PL",
        "0fe1ab93cd",
        "x",
        "😀",
    ]
    long_texts = ["a" * 1_000_000, "token" + " " * 200_000, f"{FAKE_SECRET} " * 5000]
    texts = [
        *EDGE_CASE_TEXTS,
        *long_texts,
        *("".join(rng.choices(parts, k=50)) for _ in range(600)),
    ]
    rows = [*enumerate(texts), (None, "secret=abcdef"), (None, "secret=abcdef")]
    actual = find_secrets(
        with_conflicting_columns(make_df(spark, rows), "secret_spans")
    ).collect()
    rule_spans = [
        [tuple(span) for span in row.secret_spans if span.kind != "entropy"]
        for row in actual
    ]
    assert rule_spans == [reference_rule_spans(text) for _, text in rows]
    assert {span.kind for row in actual for span in row.secret_spans} == {
        "assign",
        "access",
        "hex",
        "entropy",
    }
    assert find_secrets(make_documents(spark, [])).collect() == []


def test_report_matches_reference_without_false_positives_on_prose(spark, medium_data):
    expected = {}
    for doc in stored(medium_data, "documents"):
        spans = reference_rule_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected[doc["doc_id"]] = (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    assert {
        row[0]: row[1:] for row in secret_report(spark, medium_data).collect()
    } == expected
