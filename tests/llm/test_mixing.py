"""Tests that source mixing meets its targets, stays proportional throughout the schedule and is deterministic."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import mixing
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.queries import mix_usage, plan_production_mix
from tallyhouse.llm.source_targets import (
    cyclic_weights,
    compute_source_targets,
    weights_by_name,
)
from tallyhouse.operators import skew
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_prose,
    stored,
    with_conflicting_columns,
    split_ascii_words,
)


def redistribute_capped_targets(sizes, weights):
    capped = set()
    while True:
        uncapped = [i for i in range(len(sizes)) if i not in capped]
        remaining_budget = 1.5 * sum(sizes) - sum(2 * sizes[i] for i in capped)
        uncapped_weight = sum(weights[i] for i in uncapped)
        targets = {i: remaining_budget * weights[i] / uncapped_weight for i in uncapped}
        if not (over_cap := {i for i in uncapped if targets[i] > 2 * sizes[i]}):
            return [targets.get(i, 2 * sizes[i]) for i in range(len(sizes))]
        capped |= over_cap


def assert_meets_targets(usage, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_ascii_words(text))
    sources = sorted(name for name in sizes if name is not None) + [None] * (
        None in sizes
    )
    targets = dict(
        zip(
            sources,
            redistribute_capped_targets(
                [sizes[name] for name in sources], (3, 1, 2) * len(sources)
            ),
        )
    )
    assert Counter((row.doc_id, row["size"]) for row in usage) == Counter(
        (doc_id, len(split_ascii_words(text))) for doc_id, text, _ in rows
    )
    for source in sources:
        source_usage = [row for row in usage if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_usage
        )
        assert sum(row.taken for row in source_usage) == pytest.approx(
            targets[source], abs=0.501
        )
        epochs = [row.taken / row["size"] for row in source_usage if row["size"]] or [0]
        assert (
            max(epochs) <= min(min(epochs) + 1, 2)
            and sum(n_epochs % 1 > 0 for n_epochs in epochs) <= 1
        )


@pytest.mark.parametrize("count", [1, 8, 150_000])
def test_targets_match_iterative_redistribution_for_any_source_count(spark, count):
    sizes_df = spark.range(count).selectExpr(
        "string(id) AS source", "shiftleft(id % 7, int(id % 23)) AS size"
    )
    actual = (
        compute_source_targets(sizes_df, cyclic_weights(3, 1, 2), 1.5, 2)
        .toArrow()
        .sort_by("number")
        .to_pydict()
    )
    sizes = [i % 7 << i % 23 for i in sorted(range(count), key=str)]
    assert actual["number"] == list(range(count)) and actual["source_size"] == sizes
    assert actual["target"] == pytest.approx(
        redistribute_capped_targets(sizes, (3, 1, 2) * count)
    )


def test_targets_with_size_based_missing_and_negative_weights(spark):
    sizes_df = make_df(
        spark, [("a", 100), ("b", 900), (None, 400)], "source string, size long"
    )

    def collect_targets(weight):
        return [
            row.target
            for row in compute_source_targets(sizes_df, weight, 0.3, 2)
            .sort("number")
            .collect()
        ]

    assert collect_targets(F.sqrt("source_size")) == pytest.approx([70, 210, 140])
    assert collect_targets(F.when(F.col("source") == "a", 0.1)) == [200, 0, 0]
    assert collect_targets(weights_by_name({})) == [0, 0, 0]
    with pytest.raises(ValueError, match="negative"):
        collect_targets(weights_by_name({"a": 1, None: -1}))


def test_meets_targets_deterministically_with_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(0)
    sources = ["hot"] * 5 + ["Z", "a", "", "\uffff", "😀", None]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 20_000),
        *(generate_prose(rng, rng.randint(1, 400)) for _ in range(150)),
    ]
    rows = [(doc_id, text, rng.choice(sources)) for doc_id, text in enumerate(texts)]
    rows += [
        (900, "tiny source", "tiny"),
        (901, None, "wordless"),
        (None, "no id", "a"),
        *[rows[20]] * 3,
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "size", "taken", "times", "col"
    )
    mix = plan_production_mix(docs_df)
    usage = mix.usage().collect()
    mixed_df = mix.rows()
    assert_meets_targets(usage, rows)
    assert sorted(usage) == sorted(
        plan_production_mix(docs_df.repartition(3)).usage().collect()
    )
    expected = Counter(
        row.doc_id
        for row in usage
        if row.taken
        for _ in range(int(row.taken / row["size"] + 0.5))
    )
    assert (
        mixed_df.columns == docs_df.columns
        and Counter(row.doc_id for row in mixed_df.collect()) == expected
    )


def test_blocks_are_full_and_every_schedule_prefix_is_proportional(spark):
    weights = {"a": 5, "b": 3, "c": 2}
    rows = [(n, "word " * (1 + n % 40), "abcd"[n % 4]) for n in range(1200)]
    blocks = defaultdict(list)
    mix = mix_sources(make_df(spark, rows), weights, budget=0.8, block_words=16)
    for chunk in mix.schedule.sort("slot", "offset").collect():
        assert chunk.offset == sum(row.words for row in blocks[chunk.slot])
        assert (
            0
            <= chunk.first_word
            < chunk.first_word + chunk.words
            <= 1 + chunk.doc_id % 40
        )
        blocks[chunk.slot].append(chunk)
    assert (
        sum(sum(row.words for row in chunks) != 16 for chunks in blocks.values()) <= 3
        and len(blocks) > 1000
    )

    block_counts = Counter()
    for count, chunks in enumerate(blocks.values(), 1):
        (source,) = {row.source for row in chunks}
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - count * weight / 10) < 4
            for name, weight in weights.items()
        )
    doc_order = [
        row.doc_id
        for chunks in blocks.values()
        for row in chunks
        if row.source == "a" and row.epoch == 0
    ]
    assert "d" not in block_counts and doc_order != sorted(doc_order)
    doc_starts = {
        (row.slot, row.doc_id)
        for chunks in blocks.values()
        for row in chunks
        if not row.first_word
    }
    assert (
        len(
            doc_starts
            ^ {(row.place, row.doc_id) for row in mix.rows("place").collect()}
        )
        <= 3
    )


def test_empty_input_yields_empty_mix(spark):
    mix = plan_production_mix(make_df(spark, []))
    assert mix.usage().collect() == mix.rows().collect() == []


def test_schedule_is_unchanged_when_sources_exceed_broadcast_limit(spark, monkeypatch):
    docs_df = make_df(
        spark,
        [
            (n, "word " * (n % 90), f"host{n // 2}" if n % 3 else None)
            for n in range(900)
        ],
    )
    expected = sorted(plan_production_mix(docs_df).schedule.collect())
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(mixing, "ROWS_PER_STRETCH", 64)
    assert (
        sorted(plan_production_mix(docs_df).schedule.collect()) == expected
        and len(expected) > 900
    )


def test_sample_corpus_mix_meets_targets(spark, small_data):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in stored(small_data, "documents")
    ]
    assert_meets_targets(mix_usage(spark, small_data).collect(), rows)
