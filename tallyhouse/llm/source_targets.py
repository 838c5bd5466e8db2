"""Compute each source's target word count in a mix. Sources stay in a DataFrame, so this scales to one per web host."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import array_literal
from tallyhouse.llm.spreading import with_prefix_sum
from tallyhouse.storage.scratch import keep, materialize, work_folder

# Decimal sums are order-independent, so reruns produce bit-identical targets.
WEIGHT_TYPE = "decimal(38, 18)"
# ``monotonically_increasing_id`` stores the partition id above these low bits.
ROW_BITS = 33


def source_key() -> Column:
    """Return a non-null string key for ``source`` that sorts by code point, with the null source last."""
    return F.coalesce(F.concat(F.lit("+"), F.col("source")), F.lit("null"))


def cyclic_weights(*weights: float) -> Column:
    """Assign the given weights to the sources in round-robin order."""
    return F.get(
        array_literal(weights, "double"), (F.col("number") % len(weights)).cast("int")
    )


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name, defaulting to 0 for unlisted sources."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def compute_source_targets(
    sizes: DataFrame, weight: Column, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate ``budget`` times the total size across sources in proportion to their weights.

    Each source is capped at ``max_epochs`` times its size, and any excess is redistributed to the other sources.

    The input needs ``source`` and ``size`` columns. The output has one row per source with ``source_key``, ``number``
    (the zero-based index in key order), ``source_size`` and ``target``. ``weight`` may reference ``source``, ``number``
    and ``source_size``, e.g. ``pow(source_size, 0.3)``. Null weights count as 0; negative weights raise ``ValueError``.
    """
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_key", source_key())
    )
    with work_folder(sizes.sparkSession):
        ordered = materialize(
            totals.orderBy("source_key").withColumn(
                "place", F.monotonically_increasing_id()
            ),
            "order",
        )
        partition_id = F.shiftright("place", ROW_BITS)
        indexed = with_prefix_sum(
            ordered, "number", F.lit(1), by=[], stretch=partition_id, order=["place"]
        )
        sources = keep(
            indexed.withColumn("weight", F.zeroifnull(weight).cast(WEIGHT_TYPE)),
            "mix-sources",
        )

    cap = F.col("source_size") * max_epochs
    target = F.least(
        F.col("weight") * _solve_words_per_weight(sources, cap, budget),
        cap.cast("double"),
    )
    return sources.select("source_key", "number", "source_size", target.alias("target"))


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Find the words per unit of weight at which the capped sources fill the budget, or as much of it as they can.

    Redistributing the excess is Newton's method on a concave function, so the rate increases monotonically and
    converges in a few passes.
    """
    weight = F.col("weight")
    total_size, uncapped_weight, min_weight = sources.agg(
        F.sum("source_size"), F.sum(weight), F.min(weight)
    ).first()
    if min_weight is not None and min_weight < 0:
        raise ValueError("weights must not be negative")
    rate, capped_words = 0.0, 0
    while (
        uncapped_weight
        and (
            next_rate := float(
                (Fraction(budget) * total_size - capped_words)
                / Fraction(uncapped_weight)
            )
        )
        > rate
    ):
        rate = next_rate
        is_capped = weight * next_rate > cap
        sums = F.sum(F.when(is_capped, cap).otherwise(0)), F.sum(
            F.when(~is_capped, weight)
        )
        capped_words, uncapped_weight = sources.agg(*sums).first()
    return rate
