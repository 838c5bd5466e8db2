"""Packs documents into training sequences, running first-fit decreasing independently on random groups."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import quoted_col, clean_text_col
from tallyhouse.llm.spreading import with_random_keys
from tallyhouse.llm.texts import Buffer, sizes_to_bounds, segment_ids
from tallyhouse.llm.tokens import worker_encoder
from tallyhouse.llm.workers import add_library_to_worker_path
from tallyhouse.storage.files import Folder

ROW_OVERHEAD_BYTES = 64
GROUP_SHIFT = 32


@dataclass(frozen=True)
class SequenceFormat:
    """Sequences hold up to ``length`` tokens and are padded to that length unless their size is a power of two."""

    length: int = 1024
    end_id: int = 0
    pad_id: int = 0

    def padded_length(self, n_tokens: int) -> int:
        """Return the length of a sequence of ``n_tokens`` tokens after padding."""
        return n_tokens if n_tokens.bit_count() == 1 else self.length


class TournamentTree:
    """Tracks the remaining capacity of each bin. Each internal node stores the maximum of its two children."""

    def __init__(self, num_bins: int, capacity: int):
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Place an item in the first bin that fits it and return the bin index. Runs in O(log num_bins)."""
        remaining, node = self._room, 1
        if size > remaining[1]:
            raise ValueError(f"no bin has room for {size}")
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        bin_index = node - self._leaves
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return bin_index


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """Return each item's bin index, placing the largest items first and breaking ties by input order."""
    tree = TournamentTree(len(sizes), capacity)
    bins = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        bins[item] = tree.place(sizes[item])
    return bins


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    fmt: SequenceFormat = SequenceFormat(),
    *,
    group_bytes: int = 4 << 20,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per training sequence.

    Every token, including the end token appended to each document, appears in exactly one sequence. Documents are
    randomly assigned to groups of about ``group_bytes`` of text; this is the only shuffle of the text. A document is
    split only if it exceeds the sequence length. The result depends only on the input rows and the seed.

    ``token_ids`` holds little-endian uint32 ids; any after the first ``n_tokens`` are padding. The array columns
    describe the chunks in order: ``doc_ids``, ``starts`` (token offset in the document), ``lengths``, ``offsets``
    (token offset in the sequence) and ``doc_tokens``. ``sequence_id`` values are not consecutive.

    A null or empty text produces only the end token. Every row is packed, including duplicate rows and rows with
    null or duplicate ids. Other columns are ignored, and empty input produces no sequences.
    """
    if min(fmt.length, group_bytes) < 1:
        raise ValueError("sequence length and group_bytes must be positive")
    spark = docs.sparkSession
    add_library_to_worker_path(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Folder(spark, tokenizer_path).read_text("")
    )
    texts = docs.select(
        quoted_col(id_col).alias("doc_id"), clean_text_col(text_col).alias("text")
    )
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    group = F.pmod("lot", F.lit(total_bytes // group_bytes + 1))

    def tokenize_and_pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("lot")
        ids, bounds = worker_encoder(tokenizer_broadcast.value).encode(
            Buffer.of(table["text"])
        )
        ids = np.insert(ids, bounds[1:], fmt.end_id)
        bounds = bounds + np.arange(len(bounds))
        return _pack_group(
            table["doc_id"].combine_chunks(),
            ids,
            bounds,
            table["group"][0].as_py(),
            fmt,
        )

    output_schema = (
        f"sequence_id long, n_tokens long, token_ids binary, doc_ids array<{texts.dtypes[0][1]}>, "
        "starts array<long>, lengths array<long>, offsets array<long>, doc_tokens array<long>"
    )
    keyed_texts = with_random_keys(texts, "doc_id", seed).select(
        "record.*", "lot", group.alias("group")
    )
    return keyed_texts.groupBy("group").applyInArrow(tokenize_and_pack, output_schema)


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per document chunk, with its token ids in ``piece_ids``."""
    chunks = F.inline(
        F.arrays_zip("doc_ids", "starts", "lengths", "offsets", "doc_tokens")
    )
    exploded = sequences.select(
        "sequence_id",
        "token_ids",
        chunks.alias("doc_id", "start", "length", "offset", "doc_tokens"),
    )
    piece_ids = F.substring(
        "token_ids",
        (4 * F.col("offset") + 1).cast("int"),
        (4 * F.col("length")).cast("int"),
    )
    return exploded.withColumn("piece_ids", piece_ids).drop("token_ids")


def _pack_group(
    doc_ids: pa.Array,
    ids: np.ndarray,
    bounds: np.ndarray,
    group: int,
    fmt: SequenceFormat,
) -> pa.Table:
    """Split one group's documents into chunks, bin-pack the chunks, and copy their token ids into sequences."""
    doc_tokens = np.diff(bounds)
    first_chunk = sizes_to_bounds(-(-doc_tokens // fmt.length))
    doc_idx = segment_ids(first_chunk)
    start = (np.arange(len(doc_idx)) - first_chunk[doc_idx]) * fmt.length
    length = np.minimum(doc_tokens[doc_idx] - start, fmt.length)
    seq_idx = np.array(first_fit_decreasing(length.tolist(), fmt.length))

    order = np.argsort(seq_idx, kind="stable")
    doc_idx = doc_idx[order]
    start = start[order]
    length = length[order]
    seq_idx = seq_idx[order]
    chunk_bounds = sizes_to_bounds(np.bincount(seq_idx))
    token_bounds = sizes_to_bounds(length)
    offset = token_bounds[:-1] - token_bounds[chunk_bounds[seq_idx]]
    n_tokens = np.diff(token_bounds[chunk_bounds])

    padded = np.full((len(n_tokens), fmt.length), fmt.pad_id, "<u4")
    for row, dst, src, count in np.column_stack(
        [seq_idx, offset, bounds[doc_idx] + start, length]
    ).tolist():
        padded[row, dst : dst + count] = ids[src : src + count]
    chunk_columns = {
        "doc_ids": doc_ids.take(doc_idx),
        "starts": start,
        "lengths": length,
        "offsets": offset,
        "doc_tokens": doc_tokens[doc_idx],
    }
    return pa.table(
        {
            "sequence_id": (group << GROUP_SHIFT) + np.arange(len(n_tokens)),
            "n_tokens": n_tokens,
            "token_ids": [
                row[: fmt.padded_length(n)].tobytes()
                for row, n in zip(padded, n_tokens.tolist())
            ],
            **{
                name: pa.ListArray.from_arrays(chunk_bounds, values)
                for name, values in chunk_columns.items()
            },
        }
    )
