"""Mixes sources to target weights using a low-discrepancy schedule of fixed-size word blocks."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import WORD_PATTERN, temp_column_name
from tallyhouse.llm.source_targets import (
    source_key,
    compute_source_targets,
    weights_by_name,
)
from tallyhouse.llm.spreading import with_random_keys, with_prefix_sum
from tallyhouse.operators.skew import skew_aware_join, broadcast_if_small
from tallyhouse.storage.scratch import materialize

ROWS_PER_STRETCH = 1 << 17
MIN_RANGE_BITS = 7


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources. ``lot`` is a unique key for each input row, including duplicates.

    ``schedule`` has one row per document chunk in a block: ``slot`` (block read order, not consecutive), ``offset``
    (word offset in the block), ``source``, ``doc_id``, ``lot``, ``size``, ``epoch``, ``first_word`` (word offset in
    the document) and ``words``.
    """

    schedule: DataFrame
    _documents: DataFrame
    _records: DataFrame

    def usage(self) -> DataFrame:
        """Return ``lot``, ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` per input row."""
        words_taken = self.schedule.groupBy("lot").agg(F.sum("words").alias("taken"))
        documents = self._documents.select(
            "lot", "doc_id", "source", "size", "source_size", "target"
        )
        return documents.join(words_taken, "lot", "left").fillna(0, "taken")

    def rows(self, slot_col: str | None = None) -> DataFrame:
        """Return each input row once per time it is sampled. Sort by ``slot_col``, if given, for schedule order.

        Texts are never truncated: the document that crosses a source's target is included if at least half of it
        is scheduled.
        """
        doc_epochs = self.schedule.groupBy("lot", "epoch", "size").agg(
            F.min("slot").alias("slot"), F.sum("words").alias("words")
        )
        slots = (
            doc_epochs.where("2 * words >= size")
            .groupBy("lot")
            .agg(F.collect_list("slot").alias("slots"))
        )
        sampled = self._records.join(
            broadcast_if_small(materialize(slots, "mix-slots")), "lot"
        )
        temp_col = temp_column_name()
        exploded = sampled.select("record.*", F.explode("slots").alias(temp_col))
        return (
            exploded.drop(slot_col).withColumnRenamed(temp_col, slot_col)
            if slot_col
            else exploded.drop(temp_col)
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column,
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, with sources interleaved proportionally throughout.

    ``weights`` maps sources to weights (default 0), or is an expression accepted by :func:`compute_source_targets`.
    Each source's documents are reshuffled every epoch, concatenated and split into blocks of ``block_words``.
    A van der Corput sequence assigns a source to each slot, and a source's n-th slot gets its n-th block.
    Every source meets its target word count exactly, and repeats a document only after using all its others.
    The result depends only on the input rows and the seed.

    Null is treated as a regular source. Texts that are null or have no words have size 0 and are never sampled.
    Rows with null or duplicate ids, and duplicate rows, count as separate documents. Other columns are ignored, and
    empty input gives an empty mix. High-cardinality and heavily skewed sources are supported.
    """
    if budget < 0 or min(max_epochs, block_words) < 1:
        raise ValueError(
            "budget must not be negative; max_epochs and block_words must be positive"
        )
    records = with_random_keys(docs, id_col, seed)
    record = F.col("record")
    size = (
        F.coalesce(F.regexp_count(record[text_col], F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    doc_metadata = records.select(
        "lot",
        record[id_col].alias("doc_id"),
        record[source_col].cast("string").alias("source"),
        size,
    )
    sizes = materialize(doc_metadata, "mix-sizes")

    weight = weights if isinstance(weights, Column) else weights_by_name(weights)
    quotas = compute_source_targets(sizes, weight, budget, max_epochs).withColumn(
        "quota", F.rint("target").cast("long")
    )
    documents = skew_aware_join(
        sizes.withColumn("source_key", source_key()), quotas, "source_key"
    )
    slots = _rank_slots(quotas, block_words)
    chunks = _split_into_blocks(documents, sizes.count(), block_words).join(
        slots, ["number", "block"]
    )
    schedule = chunks.select(
        "slot",
        "offset",
        "source",
        "doc_id",
        "lot",
        "size",
        "epoch",
        "first_word",
        "words",
    )
    return MixPlan(schedule, documents, records)


def _rank_slots(quotas: DataFrame, block_words: int) -> DataFrame:
    """Return each ``slot`` with its source index (``number``) and its rank within that source (``block``).

    The first 2^k van der Corput points hit each of 2^k equal cells exactly once. A source is assigned one cell per
    block, so it gets exactly that many slots; points in unassigned cells are dropped. A point's source index is
    the number of cumulative weight boundaries at or before it.
    """
    num_blocks = F.call_function(
        "div", F.col("quota") + block_words - 1, F.lit(block_words)
    )
    num_cells = quotas.agg(F.sum(num_blocks)).first()[0] or 0
    bits = max(num_cells - 1, 1).bit_length()
    shift = max(0, bits - _range_bits(num_cells))

    source_bucket = F.floor(F.col("number") / ROWS_PER_STRETCH)
    starts = with_prefix_sum(
        quotas, "start", num_blocks, by=[], stretch=source_bucket, order=["number"]
    )
    edges = starts.groupBy((F.col("start") + num_blocks).alias("cell")).agg(
        F.count("*").alias("edges")
    )
    cell = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    points = quotas.sparkSession.range(
        0, 1 << bits, numPartitions=max(8, (1 << bits) // (8 * ROWS_PER_STRETCH))
    )
    points = points.select(F.col("id").alias("slot"), cell.alias("cell")).where(
        F.col("cell") < num_cells
    )

    combined = points.unionByName(edges, allowMissingColumns=True)
    edge_count = F.zeroifnull("edges")
    cell_bucket = F.shiftright("cell", shift)
    slot_bucket = F.shiftright("slot", shift)
    assigned = with_prefix_sum(
        combined,
        "number",
        edge_count,
        by=[],
        stretch=cell_bucket,
        order=["cell", "slot"],
    )
    slots = materialize(
        assigned.dropna(subset="slot").select("slot", "number"), "mix-points"
    )
    return with_prefix_sum(
        slots, "block", F.lit(1), by=["number"], stretch=slot_bucket, order=["slot"]
    )


def _split_into_blocks(
    documents: DataFrame, num_docs: int, block_words: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota and split documents at block boundaries."""
    last_epoch = F.call_function("div", F.col("quota") - 1, F.col("source_size"))
    epochs = documents.where("size > 0 AND quota > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    bits = _range_bits(num_docs)
    bucket = F.shiftleft("epoch", bits) + F.shiftright("turn", 64 - bits)
    epochs = epochs.withColumn("turn", F.xxhash64("epoch", "lot"))
    with_offsets = with_prefix_sum(
        epochs, "begin", F.col("size"), by=["number"], stretch=bucket, order=["turn"]
    )

    begin = F.col("begin")
    end = F.least(F.col("begin") + F.col("size"), F.col("quota"))
    first_block, last_block = (
        F.call_function("div", pos, F.lit(block_words)) for pos in (begin, end - 1)
    )
    chunks = with_offsets.where("begin < quota").withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )
    block_begin = F.col("block") * block_words
    start = F.greatest(begin, block_begin)
    stop = F.least(end, block_begin + block_words)
    return chunks.withColumns(
        {
            "offset": start - block_begin,
            "first_word": start - begin,
            "words": stop - start,
        }
    )


def _range_bits(rows: int) -> int:
    return max(MIN_RANGE_BITS, (rows // ROWS_PER_STRETCH).bit_length())
