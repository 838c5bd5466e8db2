"""Test random keys, prefix sums and connected components, including on skewed data."""

import random
from itertools import accumulate

from pyspark.sql import functions as F

from tallyhouse.llm import spreading
from tallyhouse.llm.columns import count_at_most, running
from tallyhouse.llm.links import connected_components
from tests.llm.samples import brute_force_components, make_df


def test_running_sums_and_binary_search_match_python(spark):
    arrays = [sorted(random.Random(n).choices(range(40), k=n)) for n in range(20)]
    df = make_df(spark, [(values,) for values in arrays], "v array<int>")
    actual = df.select(
        running(F.col("v"), lambda acc, x: acc + x),
        count_at_most(F.col("v"), F.lit(20)),
    ).collect()
    assert [tuple(row) for row in actual] == [
        (list(accumulate(values)), sum(v <= 20 for v in values)) for values in arrays
    ]


def test_random_keys_are_unique_for_duplicate_rows_and_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(spreading, "COPIES_PER_TASK", 7)
    docs_df = make_df(
        spark,
        [(1, "same")] * 50 + [(None, "a"), (None, "b"), (None, None), (2, "same")],
    )
    random_keys = [
        sorted(row.lot for row in spreading.with_random_keys(df, "doc_id", 3).collect())
        for df in (docs_df, docs_df.repartition(5))
    ]
    assert (
        random_keys[0] == random_keys[1]
        and len(set(random_keys[0])) == len(random_keys[0]) == 54
    )


def test_exclusive_prefix_sum_matches_sequential_scan(spark):
    df = spark.range(300).select("id", (F.col("id") % 3 == 0).alias("group"))
    prefix_sums_df = spreading.with_prefix_sum(
        df,
        "before",
        F.col("id"),
        by=["group"],
        stretch=F.floor(F.col("id") / 17),
        order=["id"],
    )
    expected = {
        i: sum(j for j in range(i) if (j % 3 == 0) == (i % 3 == 0)) for i in range(300)
    }
    assert {row.id: row.before for row in prefix_sums_df.collect()} == expected


def test_connected_components_match_brute_force_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(120), 120)
    edges = {*zip(chain, chain[1:]), *((399, leaf) for leaf in range(200, 399))}
    edges |= {tuple(rng.sample(range(120, 200), 2)) for _ in range(60)}
    nodes = sorted({node for edge in edges for node in edge})
    expected = brute_force_components(
        nodes, lambda i, j: {(nodes[i], nodes[j]), (nodes[j], nodes[i])} & edges
    )
    components_df = connected_components(
        make_df(
            spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
        )
    )
    assert sorted(map(tuple, components_df.collect())) == [
        (node, root) for node, _, root in expected
    ]
