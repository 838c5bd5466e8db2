"""Exact Jaccard similarity self-join on document word n-grams, using prefix filtering with the rarest tokens first."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import WORD_PATTERN, quoted_col, clean_text_col
from tallyhouse.llm.links import (
    assign_row_components,
    compare_tiles,
    connected_components,
    with_components,
    with_link_counts,
)
from tallyhouse.llm.prefix_filter import find_similar_pairs
from tallyhouse.llm.shingles import build_shingle_sets
from tallyhouse.llm.spreading import has_duplicate_ids
from tallyhouse.llm.workers import add_library_to_worker_path
from tallyhouse.operators.skew import is_broadcastable, salted_lookup_join
from tallyhouse.storage.scratch import keep, materialize, work_folder

SHINGLES_PER_TILE_ROW = 1024


@dataclass(frozen=True)
class JaccardJoinResult:
    """The result of :func:`jaccard_join`."""

    _rows: DataFrame
    _texts: DataFrame
    _id_col: str

    def classes(self) -> DataFrame:
        """Return each input row's id, ``n_shingles``, ``component_id`` and, if links were counted, ``n_links``.

        ``component_id`` is the smallest id in the connected component. ``n_links`` counts other directly linked rows.
        """
        link_cols = ["n_links"] if "n_links" in self._texts.columns else []
        members = assign_row_components(self._rows.drop("record"), self._texts).fillna(
            0, ["size", *link_cols]
        )
        return members.select("id", "size", "component_id", *link_cols).toDF(
            self._id_col, "n_shingles", "component_id", *link_cols
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated input: all unlinked rows, plus one row with the smallest id per component."""
        linked = self._texts.where("NOT alone").select(
            "key", "copies", "leads", "component_id"
        )
        if is_broadcastable(linked):
            members = self._rows.join(F.broadcast(linked), "key", "left")
        else:
            members = assign_row_components(self._rows, linked)
        is_singleton = F.isnull("leads")
        is_canonical = F.expr("leads AND id <=> component_id")
        if has_duplicate_ids(self._rows, "id"):
            return (
                members.where(is_singleton)
                .union(members.where(is_canonical).dropDuplicates(["key"]))
                .select("record.*")
            )
        return members.where(is_singleton | is_canonical).select("record.*")


def jaccard_join(
    docs: DataFrame,
    *,
    words_per_shingle: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    tile_rows: int = 384,
    batch_bytes: int = 8 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> JaccardJoinResult:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace, and only A-Z is lowercased. A text shorter than ``words_per_shingle``
    becomes a single shingle. Shingles are compared by 56-bit hash. No sampling or capping is applied:

    1. Deduplicate identical texts and sort each shingle set by corpus-wide shingle frequency.
    2. Partition texts with a shared prefix shingle into tiles of about ``tile_rows``, colocating most near duplicates.
    3. Join on prefix shingles, applying the length and positional filters, to find each text's candidate tiles.
    4. For each tile pair, apply the prefix, length, positional and suffix filters and verify each candidate pair once.

    Exact duplicates add no comparisons, and near-duplicate clusters are never expanded to one row per pair. Each text
    is first compared only with the hub (most central text) of each of its prefix shingles, which connects a cluster
    in linear time. A second pass compares candidates that are still in different components. With ``count_links``,
    all candidates are verified instead: task size stays bounded, but runtime is quadratic in the number of distinct
    texts in a cluster. Both modes produce the same components.

    Null texts and texts without words are never linked. Duplicate rows link to each other and get identical results.
    A null id is never the ``component_id`` of a component that has a non-null id. Other columns are ignored.
    Empty input produces empty output.
    """
    if not 0 < threshold <= 1 or min(words_per_shingle, tile_rows, batch_bytes) < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and the sizes positive"
        )
    add_library_to_worker_path(docs.sparkSession)
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    text = clean_text_col(text_col)
    doc_id = quoted_col(id_col).alias("id")
    has_words = text.rlike(WORD_PATTERN)
    key = F.substring(F.unhex(F.sha2(text, 256)), 1, 16)

    with work_folder(docs.sparkSession):
        texts = docs.where(has_words).select(
            doc_id, key.alias("key"), text.alias("text")
        )
        sets = build_shingle_sets(texts, words_per_shingle, ratio, batch_bytes)
        sets = materialize(
            sets.withColumn("node", F.monotonically_increasing_id()), "shingle-sets"
        )
        nodes, candidate_sets = sets.select(
            "node", "key", "copies", "first_id", "size"
        ), sets.dropna(subset="anchor")
        postings = _build_postings(candidate_sets, ratio, tile_rows)
        if count_links:
            matches = _verify_candidates(
                candidate_sets,
                _find_candidate_tiles(postings, F.lit(True), F.col("node")),
                ratio,
            )
            nodes, roots = with_link_counts(nodes, matches), connected_components(
                matches
            )
        else:
            roots = _find_components_via_hubs(candidate_sets, postings, ratio)
        components = keep(with_components(nodes, roots), "text-classes")
    rows = docs.select(
        F.struct("*").alias("record"), doc_id, F.when(has_words, key).alias("key")
    )
    return JaccardJoinResult(rows, components, id_col)


def _build_postings(sets: DataFrame, threshold: Fraction, tile_rows: int) -> DataFrame:
    """Build an inverted index with one row per ``node`` and prefix ``token``, plus ``size``, ``tile`` and ``reach``.

    Texts are tiled by anchor; anchors with many or long texts are split evenly across tiles. If a token is the first
    one two sets share, their overlap cannot exceed the tokens remaining in either set from that position. ``reach``
    is the resulting upper bound on the size of a matching set. It implements the length filter at the first position
    and the positional filter at later ones.
    """
    num = threshold.numerator
    denom = threshold.denominator
    size = F.col("size")
    weight = F.greatest(F.lit(1), size / SHINGLES_PER_TILE_ROW)
    anchors = sets.groupBy("anchor").agg(
        F.count("*").alias("texts"), F.ceil(F.sum(weight) / tile_rows).alias("parts")
    )
    prefixes = sets.select("node", "anchor", "size", "prefix")
    joined = salted_lookup_join(
        prefixes,
        anchors,
        "anchor",
        uses=F.col("texts"),
        total_uses=sets.count(),
        salt=F.col("node"),
    )
    tile = F.xxhash64("anchor", F.pmod(F.xxhash64("node"), "parts")).alias("tile")

    suffix_len = _int_divide(size * num + denom - 1, denom) - 1
    exploded = joined.select(
        "node",
        "size",
        tile,
        (suffix_len + F.size("prefix")).alias("shared"),
        F.posexplode("prefix"),
    )
    max_match_size = (
        _int_divide((F.col("shared") - F.col("pos")) * (num + denom), num) - size
    )
    return materialize(
        exploded.select(
            "node",
            "size",
            "tile",
            F.col("col").alias("token"),
            max_match_size.alias("reach"),
        ),
        "postings",
    )


def _find_components_via_hubs(
    sets: DataFrame, postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find the connected components, skipping verification of pairs that are already transitively connected."""
    # Use the node with the highest reach as the hub: near duplicates with fewer unique edits have a higher reach.
    hub = F.max_by("node", F.struct("reach", "node")).alias("node")
    token_count = F.count("*").alias("uses")
    hubs = materialize(
        postings.groupBy("token").agg(hub, token_count).where("uses > 1"), "hubs"
    )
    with_hubs = postings.join(hubs, ["token", "node"], "left")
    first_pass = materialize(
        _find_candidate_tiles(with_hubs, F.isnotnull("uses"), F.col("node")),
        "hub-meetings",
    )
    roots = connected_components(_verify_candidates(sets, first_pass, threshold))

    # If two postings of a token are in different components, at least one is outside the hub's component.
    root = F.coalesce("root", "node")
    hub_roots = hubs.join(roots, "node", "left").select(
        "token", "uses", root.alias("hub_root")
    )
    labeled = postings.join(roots, "node", "left")
    n_postings = postings.count()
    labeled = salted_lookup_join(
        labeled,
        hub_roots,
        "token",
        uses=F.col("uses"),
        total_uses=n_postings,
        salt=F.col("node"),
    )
    labeled = materialize(labeled.dropna(subset="hub_root"), "classed-postings")
    second_pass = materialize(
        _find_candidate_tiles(labeled, root != F.col("hub_root"), root),
        "other-meetings",
    )
    if second_pass.isEmpty():
        return roots
    candidates = second_pass.join(
        first_pass.withColumn("met", F.lit(True)), first_pass.columns, "left"
    ).join(roots, "node", "left")
    return connected_components(
        _verify_candidates(sets, candidates, threshold)
        .select(*roots.columns)
        .union(roots)
    )


def _find_candidate_tiles(
    postings: DataFrame, is_probe: Column, root: Column
) -> DataFrame:
    """Return each ``node`` with its ``tile`` and every ``partner`` tile that may contain a match.

    Two postings of a token are candidates if one satisfies ``is_probe``, they pass the size filter and their ``root``
    differs. The token join uses per-tile aggregates of probe and non-probe postings, so it may yield false positives.
    """
    postings = postings.withColumn("hosting", is_probe)
    summaries = postings.groupBy("token", "tile", "hosting").agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.when(F.min(root) == F.max(root), F.min(root)).alias("only_root"),
    )
    summary_struct = F.struct(*summaries.columns)
    probes = summaries.where("hosting").select("token", summary_struct.alias("host"))
    roots_may_differ = F.coalesce(
        F.col("only_root") != F.col("host.only_root"), F.lit(True)
    )
    pairs = summaries.join(probes, "token").where(
        roots_may_differ
        & _passes_size_filter("least_size", "most_reach", F.col("host"))
    )
    sides = summary_struct, F.col("host")
    both_directions = F.array(
        *(
            F.struct(left.alias("own"), right.alias("other"))
            for left, right in (sides, sides[::-1])
        )
    )
    tile_pairs = pairs.select(F.inline(both_directions)).select(
        "own.token", "own.tile", "own.hosting", "other"
    )
    candidates = postings.join(tile_pairs, ["token", "tile", "hosting"]).where(
        _passes_size_filter("size", "reach", F.col("other"))
    )
    return candidates.select(
        "node", "tile", F.col("other.tile").alias("partner")
    ).distinct()


def _passes_size_filter(size_col: str, reach_col: str, summary: Column) -> Column:
    return (F.col(size_col) <= summary["most_reach"]) & (
        F.col(reach_col) >= summary["least_size"]
    )


def _verify_candidates(
    sets: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return verified links. Candidates may include ``root`` (known component) and ``met`` (already compared)."""
    candidate_sets = sets.select("node", "copies", "size", "tokens").join(
        candidates, "node"
    )
    defaults = {"root": F.col("node"), "met": F.lit(False)}
    state_cols = {
        name: F.coalesce(name, value) if name in candidates.columns else value
        for name, value in defaults.items()
    }
    return compare_tiles(
        candidate_sets.withColumns(state_cols),
        lambda left, right: find_similar_pairs(left, right, threshold),
    )


def _int_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
