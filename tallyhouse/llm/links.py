"""Groups near duplicates into connected components without materializing every similarity link of a dense cluster.

A *node* is a distinct value that represents ``copies`` rows. Nodes are partitioned into *tiles* of bounded size.
Each task compares two tiles and emits one row per linked node, regardless of how many links it finds.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import salted_lookup_join
from tallyhouse.storage.scratch import materialize

# Yields batches of linked row indices for two tiles. A self-comparison receives the same object twice and yields i < j.
Comparison = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]


def compare_tiles(candidates: DataFrame, compare: Comparison) -> DataFrame:
    """Return one row per tile pair and linked ``node``, with its linked row count (``links``) and local ``root``.

    ``candidates`` has one row per ``node`` and ``partner`` tile to compare it with, including its own. Each row has
    ``tile``, ``copies`` and any columns ``compare`` needs. Two nodes are compared in at most one tile pair.
    """

    def summarize_tile_pair(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node").combine_chunks()
        nodes, copies, tiles = (
            rows[name].to_numpy() for name in ("node", "copies", "tile")
        )
        left = np.flatnonzero(tiles == rows["low"][0].as_py())
        right = np.flatnonzero(tiles == rows["high"][0].as_py())
        sides = (
            (rows, rows)
            if len(left) == len(right) == len(rows)
            else (rows.take(left), rows.take(right))
        )
        link_counts = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for i, j in compare(*sides) if len(left) and len(right) else ():
            left_idx, right_idx = left[i], right[j]
            np.add.at(link_counts, left_idx, copies[right_idx])
            np.add.at(link_counts, right_idx, copies[left_idx])
            roots = _union_pairs(roots, left_idx, right_idx)
        is_linked = link_counts > 0
        return pa.table(
            {
                "node": nodes[is_linked],
                "links": link_counts[is_linked],
                "root": nodes[roots[is_linked]],
            }
        )

    pairs = candidates.withColumns(
        {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
    )
    matches = (
        pairs.drop("partner")
        .groupBy("low", "high")
        .applyInArrow(summarize_tile_pair, "node long, links long, root long")
    )
    return materialize(matches, "links")


def connected_components(matches: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``root``.

    In each iteration, every node takes its smallest neighbor as parent. Edges to a parent are redirected to the
    grandparent, and other edges to the parents of their endpoints. Path lengths halve until every component is a star.
    """
    high, low = F.col("high"), F.col("low")
    edges = matches.where("node > root").selectExpr("node AS high", "root AS low")
    while True:
        edges = materialize(edges.distinct(), "edges")
        endpoints = edges.select("low", F.explode(F.array(high, low)).alias("node"))
        degrees = F.count("*").alias("degree"), F.count_if(F.col("node") > low).alias(
            "smaller"
        )
        nodes = materialize(
            endpoints.groupBy("node").agg(F.min(low).alias("root"), *degrees), "parents"
        )
        n_unconverged, total_degree = nodes.agg(
            F.count_if(F.expr("smaller > 0 AND degree > 1")), F.sum("degree")
        ).first()
        if not n_unconverged:
            return nodes.select("node", "root")

        for endpoint, opposite in (("high", low), ("low", high)):
            parents = nodes.select(
                F.col("node").alias(endpoint),
                F.col("root").alias(f"above_{endpoint}"),
                "degree",
            )
            edges = salted_lookup_join(
                edges,
                parents,
                endpoint,
                uses=F.col("degree"),
                total_uses=total_degree,
                salt=opposite,
            ).drop("degree")
        new_endpoints = F.when(low == F.col("above_high"), high).otherwise(
            F.col("above_high")
        ), F.col("above_low")
        edges = edges.select(
            F.greatest(*new_endpoints).alias("high"),
            F.least(*new_endpoints).alias("low"),
        ).where(high > low)


def with_link_counts(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``n_links``, the number of other rows linked to each row of a node, including its exact duplicates."""
    with_counts = nodes.join(
        matches.groupBy("node").agg(F.sum("links").alias("n_links")), "node", "left"
    )
    return with_counts.withColumn(
        "n_links", F.zeroifnull("n_links") + F.col("copies") - 1
    )


def with_components(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``component_id``, ``leads`` and ``alone`` to nodes, using the output of :func:`connected_components`.

    ``nodes`` has ``node``, a unique ``key``, ``copies`` and ``first_id`` (the smallest id among the node's rows).
    ``component_id`` is the smallest id in the component, and ``leads`` marks the one canonical node that has it, with
    ties broken by key. ``alone`` is true if the component contains a single row.
    """
    sort_key = F.struct(F.col("first_id").isNull().alias("unknown"), "first_id", "key")
    linked = materialize(
        nodes.select("node", sort_key.alias("rank")).join(roots, "node"), "linked"
    )
    canonical_nodes = linked.groupBy("root").agg(
        F.min("rank").alias("leader"), F.count("*").alias("members")
    )
    linked = salted_lookup_join(
        linked,
        canonical_nodes,
        "root",
        uses=F.col("members"),
        total_uses=linked.count(),
        salt=F.col("node"),
    )
    return nodes.join(linked.select("node", "leader"), "node", "left").select(
        *nodes.columns,
        F.coalesce("leader.first_id", "first_id").alias("component_id"),
        F.coalesce(F.col("leader.key") == F.col("key"), F.lit(True)).alias("leads"),
        (F.isnull("leader") & (F.col("copies") == 1)).alias("alone"),
    )


def assign_row_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Join rows to their node's columns on ``key``. Unmatched rows use their own ``id`` as ``component_id``."""
    total_rows = components.agg(F.sum("copies")).first()[0] or 0
    joined = salted_lookup_join(
        rows,
        components,
        "key",
        uses=F.col("copies"),
        total_uses=total_rows,
        salt=F.col("id"),
    )
    return joined.withColumn("component_id", F.coalesce("component_id", "id"))


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the pairs with vectorized union-find and return each element's root, the smallest member of its set."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
