"""Shuffle a corpus into shards with equal row counts, using a two-pass external shuffle in pure Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import count_at_most, powers_of_two, let, quoted_col
from tallyhouse.llm.spreading import with_random_keys, with_prefix_sum

MIN_BUCKETS = 256
BUCKETS_PER_TASK = 8
TASKS_PER_RANGE = 256
ROW_OVERHEAD_BYTES = 128


def fisher_yates(draws: Column) -> Column:
    """Return the permutation of 0, 1, ... obtained by swapping positions ``i`` and ``draws[i] <= i``, last to first.

    SQL arrays are immutable, so the swaps are traced instead of applied, in O(n log n). Step ``i`` takes the value
    at its target position: either the initial value or the one written by the latest swap with the same target. Each
    swap writes the value from its own position, which may come from an earlier swap; pointer doubling resolves
    these chains.
    """

    def trace_swaps(targets: Column, sorted_swaps: Column) -> Column:
        def find_previous_swap(place: Column, step: Column) -> Column:
            swap = F.get(
                sorted_swaps,
                count_at_most(sorted_swaps, _pack_position_step(place, step)),
            )
            return F.when(
                F.shiftright(swap, 32) == place, swap.bitwiseAND(0xFFFFFFFF).cast("int")
            )

        parents = F.transform(
            targets, lambda _, step: F.coalesce(find_previous_swap(step, step), step)
        )
        roots = F.aggregate(
            powers_of_two(F.size(targets)),
            parents,
            lambda acc, _: F.transform(acc, lambda i: acc[i]),
        )
        return let(
            roots,
            lambda values: F.transform(
                targets,
                lambda place, step: F.coalesce(
                    values[find_previous_swap(place, step)], place
                ),
            ),
        )

    return let(
        draws,
        lambda targets: let(
            F.sort_array(F.transform(targets, _pack_position_step)),
            lambda swaps: trace_swaps(targets, swaps),
        ),
    )


def shuffle_into_shards(
    docs: DataFrame,
    shards: int,
    *,
    bucket_bytes: int = 8 << 20,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Shuffle all rows uniformly at random and assign each a ``shard`` and a consecutive ``slot`` within it.

    The first pass partitions the rows by a seeded hash into buckets of at most about ``bucket_bytes``. The second
    shuffles each bucket in memory with Fisher-Yates. The concatenated buckets are split into shards whose row counts
    differ by at most one. The texts cross the network once, and the result is deterministic for given rows and seed.

    Every row is preserved, including those with null, empty or duplicate values; duplicate texts and rows are
    distributed like any others. Existing ``shard`` and ``slot`` columns are replaced. Empty input produces empty
    output.
    """
    if min(shards, bucket_bytes) < 1:
        raise ValueError("shards and bucket_bytes must be positive")
    num_rows, text_bytes = docs.agg(
        F.count("*"), F.sum(F.octet_length(quoted_col(text_col)))
    ).first()
    num_buckets = max(
        MIN_BUCKETS,
        ((text_bytes or 0) + num_rows * ROW_OVERHEAD_BYTES) // bucket_bytes + 1,
    )
    num_tasks = -(-num_buckets // BUCKETS_PER_TASK)
    bucketed = with_random_keys(docs, id_col, seed).withColumn(
        "bucket", F.pmod("lot", F.lit(num_buckets))
    )

    # Order buckets by the task that processes them, so that the output files are in slot order.
    sizes = (
        bucketed.groupBy("bucket")
        .count()
        .withColumn("task", F.pmod(F.hash("bucket"), F.lit(num_tasks)))
    )
    task_range = F.floor(F.col("task") / TASKS_PER_RANGE)
    offsets = with_prefix_sum(
        sizes,
        "start",
        F.col("count"),
        by=[],
        stretch=task_range,
        order=["task", "bucket"],
    )

    records = F.collect_list(F.struct("lot", "record")).alias("held")
    grouped = bucketed.repartition(num_tasks, "bucket").groupBy("bucket").agg(records)
    with_offsets = grouped.join(
        offsets.select("bucket", "start").hint("shuffle_hash"), "bucket"
    )
    shuffled = with_offsets.select(
        "start", F.posexplode(_shuffle_bucket(F.col("held"), F.col("bucket"), seed))
    )

    position = F.col("start") + F.col("pos")
    total = F.lit(max(num_rows, 1)).cast("long")
    shard = F.call_function("div", position * shards, total)
    slot = position - F.call_function("div", shard * total + shards - 1, F.lit(shards))
    data_cols = [
        F.col("col")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    return shuffled.select(
        *data_cols, shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(shuffled: DataFrame, path: str) -> DataFrame:
    """Write shuffled rows to a new directory and read them back. A shard's files sort by name into slot order."""
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return shuffled.sparkSession.read.schema(shuffled.schema).parquet(path)


def _shuffle_bucket(records: Column, bucket: Column, seed: int) -> Column:
    """Shuffle a bucket's records with Fisher-Yates, sorting by random key first so arrival order does not matter."""
    sorted_keys = F.sort_array(
        F.transform(records, lambda record, i: F.struct(record["lot"], i.alias("at")))
    )
    draws = F.transform(
        records,
        lambda _, step: F.pmod(F.xxhash64(F.lit(seed), bucket, step), step + 1).cast(
            "int"
        ),
    )
    return let(
        sorted_keys,
        lambda keys: F.transform(
            fisher_yates(draws), lambda i: records[keys[i]["at"]]["record"]
        ),
    )


def _pack_position_step(place: Column, step: Column) -> Column:
    return F.shiftleft(place.cast("long"), 32) + step
