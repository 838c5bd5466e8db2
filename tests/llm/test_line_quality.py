"""Tests for counts against pure Python, the CRF against enumeration, and predictions against held-out labels."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tallyhouse.llm.crf import ChainCrf
from tallyhouse.llm.line_quality import PRIOR_MODEL, fit_line_model, classify_documents
from tallyhouse.llm.queries import read_corpus_table, quality_verdicts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_df,
    make_documents,
    get_physical_plan,
    generate_prose,
    stored,
    with_conflicting_columns,
    split_ascii_words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABEL_SCHEMA = "doc_id long, quality int"


def reference_counts(text):
    words = split_ascii_words(text)
    lines = [line for line in (text or "").split("\n") if split_ascii_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 10 or 5 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def score(model, features, labels):
    return (features @ model.weights) @ labels + sum(
        model.transitions[pair] for pair in pairwise(labels)
    )


@pytest.mark.parametrize("seed", range(10))
def test_crf_decoding_likelihood_and_gradient_match_enumeration(seed):
    rng = np.random.default_rng(seed)
    model = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)) * 2)
    features = rng.normal(size=(7, 3))
    scores = {
        labels: score(model, features, labels) for labels in product((0, 1), repeat=7)
    }
    best_path = list(max(scores, key=scores.get))
    assert (
        model.viterbi(np.vstack([features, features]), np.array([0, 7, 7, 14])).tolist()
        == best_path + best_path
    )

    labels = rng.integers(0, 2, (1, 7))
    loss, gradient = model.negative_log_likelihood(features[None], labels)
    assert loss == pytest.approx(
        np.logaddexp.reduce(list(scores.values())) - scores[tuple(labels[0])]
    )
    step = rng.normal(size=7) * 1e-6
    perturbed = ChainCrf(
        model.weights + step[:3], model.transitions + step[3:].reshape(2, 2)
    )
    assert perturbed.negative_log_likelihood(features[None], labels)[
        0
    ] - loss == pytest.approx(gradient @ step, abs=1e-9)


def test_counts_match_reference_for_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(0)
    fuzz_texts = [
        "".join(rng.choices(["a ", "b ", "é\n", "\n", "#", "a\n", "\r"], k=n))
        for n in range(120)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        "x " * 700_000,
        "y" * 1_500_000,
        *[generate_prose(rng, 40)] * 2,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    classified_df = classify_documents(
        with_conflicting_columns(make_df(spark, rows), "kept", "N_WORDS"), PRIOR_MODEL
    )
    actual = classified_df.collect()
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in actual] == [
        reference_counts(text) for _, text in rows
    ]
    assert (
        not any(row.kept for row in actual if row.base_failed)
        and actual[-3].kept
        and actual[-4].kept
    )
    assert {row["a.b"] for row in actual} == {
        "extra"
    } and "Exchange" not in get_physical_plan(classified_df)
    assert classify_documents(make_documents(spark, []), PRIOR_MODEL).collect() == []
    assert [
        row.kept
        for row in classify_documents(
            make_documents(spark, [None]), PRIOR_MODEL
        ).collect()
    ] == [False]


def test_fitted_model_predicts_held_out_labels_and_flags_boilerplate_lines(
    spark, medium_data
):
    docs_df, labels_df = (
        read_corpus_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    model = fit_line_model(docs_df, labels_df.where("doc_id % 2 = 0"))
    assert not np.allclose(model.weights, PRIOR_MODEL.weights)
    held_out_df = (
        classify_documents(docs_df, model)
        .where("NOT base_failed")
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    )
    confusion_matrix = Counter((row.quality, row.kept) for row in held_out_df.collect())
    assert confusion_matrix[1, False] == 0 and confusion_matrix[0, False] >= 9 * max(
        confusion_matrix[0, True], 1
    )

    menu = "Home | About | Contact | Login | Search | Terms | Jobs"
    rng = random.Random(1)
    texts = [
        f"{menu}\n\n{generate_prose(rng, 42)}\nBUY!! NOW!! WIN!! CASH!!",
        f"{menu} | Shop | Help\n{generate_prose(rng, 4)}",
    ]
    article, stub = classify_documents(make_documents(spark, texts), model).collect()
    assert (article.boilerplate_lines, article.kept, stub.base_failed, stub.kept) == (
        [0, 5],
        True,
        False,
        False,
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, None), (None, 0), (2, 0), (99, 0)]]
)
def test_falls_back_to_prior_model_when_a_class_is_missing(spark, labels):
    docs_df = make_documents(spark, ["good text.", "more text.", None])
    assert fit_line_model(docs_df, make_df(spark, labels, LABEL_SCHEMA)) is PRIOR_MODEL


def test_sample_corpus_counts_match_reference(spark, small_data):
    actual = {
        row.doc_id: tuple(row[1:7])
        for row in quality_verdicts(spark, small_data).collect()
    }
    assert actual == {
        row["doc_id"]: reference_counts(row["text"])
        for row in stored(small_data, "documents")
    }
