"""Build the set of word n-grams (shingles) of each distinct text, ordered by ascending document frequency.

One row per n-gram would be many times larger than the corpus. Instead, the texts are hash-partitioned into *batches*
and the n-gram hash range is split into the same number of *buckets*. Each batch sends each bucket one packed request
with its n-grams and their counts, and receives one packed response with their corpus frequencies. Even an n-gram that
occurs in a third of all texts therefore costs only one entry per batch.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.prefix_filter import prefix_length
from tallyhouse.llm.texts import (
    Buffer,
    binary_array,
    sizes_to_bounds,
    split_words,
    segment_sums,
)

MIN_BATCHES = 48
HASH_BITS = 56
LEVELS_PER_DOUBLING = 3

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(
    texts: Buffer, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles, and the offsets of each text.

    ASCII letters are lowercased. A text shorter than one shingle yields a single shingle of all its words, or none
    if it has no words.
    """
    sets = []
    for chunk in texts.slices(4 << 20):
        words = split_words(
            Buffer(np.frombuffer(chunk.data.tobytes().lower(), np.uint8), chunk.bounds)
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, Buffer.of(words.vocabulary).strings()), np.uint64
        )[words.codes]
        shingle_hashes = _hash_shingles(hashes, words_per_shingle)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < words_per_shingle:
                sets.append(_hash_shingles(hashes[start:end], max(end - start, 1)))
            else:
                ordered = np.sort(shingle_hashes[start : end - words_per_shingle + 1])
                sets.append(
                    np.concatenate(
                        [ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]]
                    )
                )
    return np.concatenate(sets), sizes_to_bounds(np.array(list(map(len, sets))))


def build_shingle_sets(
    texts: DataFrame, words_per_shingle: int, threshold: Fraction, batch_bytes: int
) -> DataFrame:
    """Return ``copies``, ``first_id`` and shingle set ``size`` per distinct key of ``id``, ``key``, ``text`` rows.

    Shingles unique to one text sort first and cannot match, so they are only counted. A text whose prefix extends
    past them also gets ``tokens``, its remaining shingles as ascending 64-bit integers whose high bits increase with
    frequency; ``prefix``, the tokens within its prefix; and an ``anchor`` that near-duplicates usually share.
    """
    num_batches = max(
        MIN_BATCHES,
        (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // batch_bytes + 1,
    )
    id_type = texts.schema["id"].dataType.simpleString()
    preaggregated = texts.mapInArrow(
        _deduplicate_texts, f"key binary, text string, copies long, first_id {id_type}"
    )
    batched = preaggregated.withColumn(
        "batch", F.pmod(F.xxhash64("key"), F.lit(num_batches))
    ).repartition("batch")
    distinct = batched.groupBy("batch", "key").agg(
        F.first("text").alias("text"),
        F.sum("copies").alias("copies"),
        F.min("first_id").alias("first_id"),
    )

    def build_requests(batch: pa.Table) -> pa.Table:
        return _build_frequency_requests(batch, words_per_shingle, num_batches)

    def build_sets(batch: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_ordered_sets(batch, responses, words_per_shingle, threshold)

    requests = distinct.groupBy("batch").applyInArrow(
        build_requests, "asker long, bucket long, hashes binary, counts binary"
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _build_frequency_responses, "asker long, bucket long, levels binary"
    )
    schema = f"key binary, copies long, first_id {id_type}, size long, anchor long, prefix array<long>, tokens binary"
    return (
        distinct.groupBy("batch")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(build_sets, schema)
    )


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def _deduplicate_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts map-side, as Spark's partial aggregation would if the shuffle were on the text key."""
    for batch in batches:
        indexed = pa.table(
            {"key": batch["key"], "id": batch["id"], "row": np.arange(len(batch))}
        )
        grouped = indexed.group_by("key", use_threads=False).aggregate(
            [("row", "min"), ("row", "count"), ("id", "min")]
        )
        columns = [
            grouped["key"],
            batch["text"].take(grouped["row_min"]),
            grouped["row_count"],
            grouped["id_min"],
        ]
        yield from pa.table(columns, ["key", "text", "copies", "first_id"]).to_batches()


def _build_frequency_requests(
    batch: pa.Table, words_per_shingle: int, num_buckets: int
) -> pa.Table:
    """Bucket a batch's distinct shingle hashes by their upper 32 bits, and pack their lower 32 bits and counts."""
    hashes, counts = np.unique(
        shingle_sets(Buffer.of(batch["text"]), words_per_shingle)[0], return_counts=True
    )
    bucket_ids, sizes = np.unique(
        (hashes >> 32) * np.uint64(num_buckets) >> 32, return_counts=True
    )
    return pa.table(
        {
            "asker": np.full(len(bucket_ids), batch["batch"][0].as_py()),
            "bucket": bucket_ids.astype(np.int64),
            "hashes": binary_array(
                hashes.astype(np.uint32), sizes_to_bounds(sizes)
            ).cast(pa.binary()),
            "counts": binary_array(
                np.minimum(counts, 0xFFFF).astype(np.uint16), sizes_to_bounds(sizes)
            ).cast(pa.binary()),
        }
    )


def _build_frequency_responses(requests: pa.Table) -> pa.Table:
    """Return the document frequency of each requested shingle as one log-scale byte, where 0 means a single text.

    Shingles in a bucket whose lower 32 bits collide are counted together. This can only overestimate a frequency,
    and does so consistently across batches, so it adds a few candidate pairs but never drops a match.
    """
    hashes = Buffer.of(requests["hashes"])
    counts = Buffer.of(requests["counts"])
    shingle_ids = np.unique(hashes.data.view(np.uint32), return_inverse=True)[1]
    frequency = np.bincount(shingle_ids, counts.data.view(np.uint16))
    levels = np.minimum(LEVELS_PER_DOUBLING * np.log2(frequency), 127).astype(np.uint8)[
        shingle_ids
    ]
    packed = binary_array(levels, hashes.bounds // 4).cast(pa.binary())
    return requests.select(["asker", "bucket"]).append_column("levels", packed)


def _build_ordered_sets(
    batch: pa.Table, responses: pa.Table, words_per_shingle: int, threshold: Fraction
) -> pa.Table:
    hashes, bounds = shingle_sets(Buffer.of(batch["text"]), words_per_shingle)
    levels = Buffer.of(responses.sort_by("bucket")["levels"]).data[
        np.unique(hashes, return_inverse=True)[1]
    ]
    sizes = np.diff(bounds)
    shared_prefix_lengths = prefix_length(sizes, threshold) - segment_sums(
        levels == 0, bounds
    )

    anchors, prefixes, packed = ([None] * len(batch) for _ in range(3))
    for i in np.flatnonzero(shared_prefix_lengths > 0):
        segment = slice(bounds[i], bounds[i + 1])
        tokens = levels[segment].astype(np.int64) << HASH_BITS | (
            hashes[segment] >> 64 - HASH_BITS
        ).astype(np.int64)
        tokens = np.sort(tokens[levels[segment] > 0])
        # Use the frequency level a third of the way in, to skip both rare shingles from edits and common phrases.
        typical_level = tokens[len(tokens) // 3] >> HASH_BITS
        anchors[i] = tokens[np.searchsorted(tokens, typical_level << HASH_BITS)]
        prefixes[i], packed[i] = tokens[: shared_prefix_lengths[i]], tokens.tobytes()
    return pa.table(
        {
            **{name: batch[name] for name in ("key", "copies", "first_id")},
            "size": sizes,
            "anchor": pa.array(anchors, pa.int64()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "tokens": pa.array(packed, pa.binary()),
        }
    )
