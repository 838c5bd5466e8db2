"""Test rule-based PII spans against a Python regex reference, and the span model on held-out sentences."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.pii.boosting import (
    BoostedTrees,
    logistic,
    fit_platt_scaling,
    threshold_for_precision,
)
from tallyhouse.llm.pii.detection import (
    find_personal_data,
    fit_span_model,
    redact_personal_data,
)
from tallyhouse.llm.pii.examples import generate_synthetic_examples
from tallyhouse.llm.pii.patterns import CANDIDATE_PATTERNS, RULES
from tallyhouse.llm.queries import personal_data_report
from tallyhouse.llm.spans import redact_spans
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_df,
    make_documents,
    get_physical_plan,
    stored,
    with_conflicting_columns,
)

# All addresses and numbers in this file are synthetic test data.
REDACTIONS = {
    "😀 write to a.b@mail.example.com or 10.0.0.1.": "😀 write to [EMAIL] or [IP].",
    "Reach Sam on (415) 555-0134 tonight": "Reach Sam on [PHONE] tonight",
    "phone: 4155550134": "phone: [PHONE]",
    "sam [at] example [dot] org wrote": "[EMAIL] wrote",
    "from zoë@example.org": "from [EMAIL]",
    "paid 4111111111111111 27.65.93.188 today": "paid [CARD] [IP] today",
    "SSN 123-45-6789": "SSN [NATIONAL_ID]",
    "to DE89 3704 0044 0532 0130 00 by Friday": "to [IBAN] by Friday",
    "peer 2001:db8::8a2e:370:7334 left": "peer [IP] left",
}
NON_PII_TEXTS = [
    "order 4155550134 shipped",
    "on 2024-05-17 at 12:30:45 we met",
    "about 1.234.567 people, pi is 3.14159265",
    "ISBN 978-3-16-148410-0",
    "npm install left-pad@latest",
    "we met at noon, 1990-2005",
    "Licensed under the Apache License, Version 2.0.",
]


def reference_rule_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (regex, is_valid) in rules.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_rule_spans_match_reference_on_fuzzed_edge_case_and_duplicate_rows(
    spark, model
):
    rng = random.Random(0)
    parts = [
        "a",
        "@",
        ".",
        "b.c",
        "x@y.z",
        "_",
        "+1",
        " ",
        "-",
        "(",
        "255.",
        "256.",
        "007.",
        "1",
        "4111",
        "4111111111111111",
        "😀",
        "\n",
        "٣",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(parts, k=40)) for _ in range(400)),
    ]
    rows = [*enumerate(texts), (None, "1.2.3.4"), (None, "1.2.3.4")]
    actual = find_personal_data(
        with_conflicting_columns(make_df(spark, rows), "pii_spans", "kind", "values"),
        model,
    ).collect()
    assert [[span[:3] for span in row.pii_spans if span.by_rule] for row in actual] == [
        reference_rule_spans(text) for _, text in rows
    ]
    assert {span.kind for row in actual for span in row.pii_spans if span.by_rule} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert find_personal_data(make_documents(spark, []), model).collect() == []


def test_redacts_long_runs_and_many_spans_in_linear_time(spark, model):
    texts = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "x@" + "y." * 100_000 + "z",
        "é 10.0.0.1" * 20_000,
    ]
    redacted_df = redact_personal_data(
        make_documents(spark, texts).repartition(4), model
    )
    actual = [row.text for row in sorted(redacted_df.collect())]
    assert actual == [texts[0], texts[1], "[EMAIL]", "é [IP]" * 20_000]


def test_model_redacts_pii_missed_by_rules_and_preserves_non_pii(spark, model):
    unchanged_texts = [*NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    redacted_df = redact_personal_data(
        with_conflicting_columns(
            make_documents(spark, [*REDACTIONS, *unchanged_texts])
        ),
        model,
    )
    assert [row.text for row in redacted_df.collect()] == [
        *REDACTIONS.values(),
        *unchanged_texts,
    ]


def test_redacts_obfuscated_emails_with_mixed_case_and_literal_dots(spark, model):
    expected = {
        "sam [AT] example.com": "[EMAIL]",
        "sam(AT)example.org": "[EMAIL]",
        "sam [At] example [Dot] org": "[EMAIL]",
        "email: sam at example.com": "email: [EMAIL]",
        "mail me at sam.jones [at] example.org": "mail me at [EMAIL]",
        "mail me at sam.jones@example.org": "mail me at [EMAIL]",
        "the manual is hosted at example.com": "the manual is hosted at example.com",
    }
    parts = product(
        ["jo", "samantha", "sam.jones"],
        [" [AT] ", "(At)"],
        ["ex", "example"],
        [".org", " (DOT) org"],
    )
    expected |= dict.fromkeys(map("".join, parts), "[EMAIL]")
    redacted_df = redact_personal_data(make_documents(spark, list(expected)), model)
    assert [row.text for row in redacted_df.collect()] == list(expected.values())


def test_every_pattern_match_also_matches_its_hint(spark):
    def make_obfuscated_variants(word):
        templates = (" {} ", "[{}]", "({})", " [{}] ", " ({})", "[{}) ", "({}]")
        return [
            template.format(case_fn(word))
            for template in templates
            for case_fn in (str.lower, str.upper, str.title)
        ]

    parts = product(
        ["sam"],
        make_obfuscated_variants("at"),
        ["example", "é-7"],
        [".", *make_obfuscated_variants("dot")],
        ["org"],
    )
    texts_df = (
        make_documents(spark, list(map("".join, parts)))
        .select("text")
        .union(generate_synthetic_examples(spark).select("text"))
    )
    for pattern in RULES + CANDIDATE_PATTERNS:
        matches_df = texts_df.select(
            F.explode(F.regexp_extract_all("text", F.lit(pattern.regex), 0)).alias(
                "value"
            )
        )
        rows = matches_df.withColumn(
            "hinted", F.col("value").rlike(pattern.hint)
        ).collect()
        assert rows and [row.value for row in rows if not row.hinted] == [], pattern


def test_recall_and_false_positive_rate_on_held_out_examples(spark, model):
    rows = find_personal_data(
        generate_synthetic_examples(spark, 1500, seed=99), model
    ).collect()
    detected = [
        any(
            span.start <= row.spans[0].start and span.end >= row.spans[0].end
            for span in row.pii_spans
        )
        for row in rows
        if row.spans
    ]
    false_positives = [
        any(not span.by_rule for span in row.pii_spans) for row in rows if not row.spans
    ]
    assert np.mean(detected) > 0.96 and np.mean(false_positives) < 0.03


def test_boosted_trees_learn_xor_and_sql_margins_match_numpy(spark):
    samples = np.random.default_rng(0).integers(0, 6, (400, 4))
    labels = (samples[:, 0] > 3) ^ (samples[:, 2] > 1)
    trees = BoostedTrees.fit(samples, labels, trees=10, depth=3, rate=0.5)
    assert ((trees.margins(samples) > 0) == labels).all()
    margins_df = make_df(
        spark, [(sample,) for sample in samples.tolist()], "x array<int>"
    ).select(trees.margin_of(F.col("x")))
    assert [row[0] for row in margins_df.collect()] == pytest.approx(
        trees.margins(samples).tolist()
    )


def test_platt_scaling_recovers_coefficients_and_thresholds_meet_target_precision():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    outcomes = rng.random(20_000) < logistic(margins / 2 - 1)
    assert fit_platt_scaling(margins, outcomes) == pytest.approx((0.5, -1), abs=0.06)
    probabilities = np.array([0.2, 0.6, 0.7, 0.8, 0.9])
    labels = np.array([1, 0, 0, 1, 1])
    assert [
        threshold_for_precision(probabilities, labels, precision)
        for precision in (0.5, 0.9)
    ] == [0.5, 0.8]
    assert threshold_for_precision(probabilities, 1 - labels, 0.9) == 1


def test_merges_overlapping_spans_into_one_tag(spark):
    spans = [
        {"kind": kind, "start": start, "end": end}
        for kind, start, end in [("b", 3, 6), ("a", 1, 4), ("c", 4, 5), ("d", 6, 7)]
    ]
    df = make_df(
        spark,
        [("\ufeff😀23456\ufeff8", spans)],
        "text string, spans array<struct<kind string, start int, end int>>",
    )
    assert (
        df.select(redact_spans(F.col("text"), F.col("spans"))).first()[0]
        == "\ufeff[A][D]\ufeff8"
    )


def test_fit_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_span_model(generate_synthetic_examples(spark, 0))


def test_report_matches_reference_without_python_udfs_or_shuffles(spark, medium_data):
    report_df = personal_data_report(spark, medium_data)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(report_df))
    rows_by_doc_id = {row.doc_id: row for row in report_df.collect()}
    for doc in stored(medium_data, "documents"):
        spans, row = reference_rule_spans(doc["text"]), rows_by_doc_id[doc["doc_id"]]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)
