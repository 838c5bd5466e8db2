"""Tests for the prefix-filtered Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.jaccard_join import jaccard_join
from tallyhouse.llm.links import compare_tiles
from tallyhouse.llm.prefix_filter import find_similar_pairs
from tallyhouse.llm.queries import shingle_classes
from tallyhouse.llm.shingles import build_shingle_sets
from tallyhouse.operators import skew
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_df,
    make_documents,
    generate_prose,
    stored,
    with_conflicting_columns,
    split_ascii_words,
)


def reference_shingles(text, width):
    words = [word.encode().lower() for word in split_ascii_words(text)]
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def expected_components(rows, width, threshold_pct):
    sets = [reference_shingles(text, width) for _, text in rows]

    def is_linked(i, j):
        overlap = len(sets[i] & sets[j])
        return overlap and 100 * overlap >= threshold_pct * (
            len(sets[i]) + len(sets[j]) - overlap
        )

    sizes = {doc_id: len(shingles) for (doc_id, _), shingles in zip(rows, sets)}
    return [
        (doc_id, sizes[doc_id], label, n_links)
        for doc_id, n_links, label in brute_force_components(
            [row[0] for row in rows], is_linked
        )
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"new{rng.randrange(20)}"
        ] * rng.randrange(2)
    return " ".join(words)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_filtered_pair_search_matches_brute_force(threshold):
    rng = random.Random(0)
    bases = [rng.sample(range(80), rng.randint(1, 40)) for _ in range(12)] + [
        range(9000)
    ]
    sets = [
        {token for token in rng.choice(bases) if rng.random() > 0.04}
        | {rng.randrange(4)}
        for _ in range(160)
    ]
    tokens = [np.array(sorted(s)).tobytes() for s in sets]
    root = np.arange(160) % 100
    compared = np.arange(160) % 7 == 0
    tile = pa.table(
        {"size": list(map(len, sets)), "tokens": tokens, "root": root, "met": compared}
    )
    similar = np.array(
        [[len(a & b) >= threshold * len(a | b) for b in sets] for a in sets]
    )
    similar &= (root[:, None] != root) & ~(compared[:, None] & compared)
    for left, right, expected in (
        (tile, tile, np.triu(similar, 1)),
        (tile[:70], tile[70:], similar[:70, 70:]),
    ):
        actual = np.zeros(expected.shape, int)
        for pairs in find_similar_pairs(left, right, threshold):
            np.add.at(actual, pairs, 1)
        assert expected.any() and (actual == expected).all()


@pytest.mark.parametrize(
    ("width", "percent", "counting"),
    [(3, 90, True), (3, 90, False), (5, 80, False), (1, 50, True)],
)
def test_clusters_across_tiles_with_skew_and_edge_case_texts(
    spark, monkeypatch, width, percent, counting
):
    rng = random.Random(width)
    hot_text = generate_prose(rng, 120)
    passage = generate_prose(rng, 70)
    long_text = generate_prose(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "two\tWORDS",
        "ÉCOLE",
        "école",
        long_text,
        apply_random_edits(rng, long_text, 200),
        *[hot_text] * 110,
    ]
    texts += [apply_random_edits(rng, hot_text, rng.randint(1, 6)) for _ in range(90)]
    texts += [f"{passage} {generate_prose(rng, rng.randint(1, 30))}" for _ in range(60)]
    texts += [
        " ".join(f"w{n}" for n in range(start, start + 60)) for start in range(0, 60, 2)
    ]
    texts += [
        " ".join(f"tie{n}" for n in range(count + width - 1))
        for count in (10, percent // 10)
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    rows += [rows[3], rows[-1], rows[-2], rows[0]]
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "size", "n_links", "component_id", "leads"
    )
    result = jaccard_join(
        docs_df,
        words_per_shingle=width,
        threshold=percent / 100,
        count_links=counting,
        tile_rows=12,
    )

    expected = expected_components(rows, width, percent)
    assert sorted(map(tuple, result.classes().collect())) == [
        row if counting else row[:3] for row in expected
    ]
    if counting:
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    deduped_df = result.survivors()
    expected_ids = [row[0] for row in expected if not row[3]] + list(
        {row[2] for row in expected if row[3]}
    )
    assert deduped_df.columns == docs_df.columns and Counter(
        row.doc_id for row in deduped_df.collect()
    ) == Counter(expected_ids)


def test_passage_shared_by_all_documents_yields_no_join_candidates(spark):
    rng = random.Random(0)
    passage = generate_prose(rng, 80)
    docs_df = make_documents(
        spark,
        [
            f"{passage} " + " ".join(f"own{n}-{i}" for i in range(20))
            for n in range(200)
        ],
    )
    keyed_df = docs_df.select(
        F.col("doc_id").alias("id"), F.unhex(F.md5("text")).alias("key"), "text"
    )
    sets = build_shingle_sets(keyed_df, 3, Fraction(9, 10), 1 << 20).collect()
    assert len(sets) == 200 and {row.prefix for row in sets} == {None}


def test_large_near_duplicate_group_is_clustered_with_linear_work(spark, monkeypatch):
    def spy_compare_tiles(tiled_df, compare):
        row_counts.append(tiled_df.count())
        return compare_tiles(tiled_df, compare)

    rng, row_counts = random.Random(0), []
    original = generate_prose(rng, 300)
    monkeypatch.setattr("tallyhouse.llm.jaccard_join.compare_tiles", spy_compare_tiles)
    docs_df = make_documents(
        spark, [original, *(apply_random_edits(rng, original, 3) for _ in range(3000))]
    )
    assert {
        row.component_id
        for row in jaccard_join(docs_df, tile_rows=50).classes().collect()
    } == {0}
    assert sum(row_counts) < 4 * 3000


def test_handles_empty_input_blank_texts_and_null_ids(spark):
    empty_result = jaccard_join(make_documents(spark, []))
    assert empty_result.classes().collect() == empty_result.survivors().collect() == []
    rows = [(0, None), (1, " "), (None, "a b"), (7, "A B"), (None, "c"), (None, "C")]
    result = jaccard_join(make_df(spark, rows), count_links=True)
    expected = [
        (0, 0, 0, 0),
        (1, 0, 1, 0),
        (None, 1, 7, 1),
        (7, 1, 7, 1),
        (None, 1, None, 1),
        (None, 1, None, 1),
    ]
    assert Counter(map(tuple, result.classes().collect())) == Counter(expected)
    assert Counter(row.doc_id for row in result.survivors().collect()) == Counter(
        [0, 1, 7, None]
    )


def test_sample_corpus_clusters_match_brute_force(spark, small_data):
    rows = [(row["doc_id"], row["text"]) for row in stored(small_data, "documents")]
    expected = expected_components(rows, 3, 90)
    assert any(n_links for *_, n_links in expected)
    assert sorted(map(tuple, shingle_classes(spark, small_data).collect())) == expected
