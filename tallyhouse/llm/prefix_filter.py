"""Set similarity join filters, vectorized over all row pairs of two tiles.

Based on Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallyhouse.llm.texts import Buffer, segment_ids

SUFFIX_PARTS = 4
TOKENS_PER_PRODUCT = 4096


def prefix_length(size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the prefix length that guarantees any two sets meeting the threshold share a prefix token."""
    return size + (-size * threshold.numerator // threshold.denominator) + 1


@dataclass(frozen=True)
class _TokenSets:
    """The shared tokens of a tile's sets, rank-encoded in ``[0, span)``. ``sizes`` also counts unshared tokens."""

    sizes: np.ndarray
    bounds: np.ndarray
    owner: np.ndarray
    tokens: np.ndarray
    span: int

    def prefix_ends(self, threshold: Fraction) -> np.ndarray:
        return self.bounds[1:] - self.sizes + prefix_length(self.sizes, threshold)

    def past(self, set_ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """For each set and token pair, return the offset where that set's strictly greater tokens begin."""
        return np.searchsorted(
            self.owner * self.span + self.tokens,
            set_ids * self.span + tokens,
            side="right",
        )

    def before(self, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that precede their set's offset in ``ends``."""
        return np.arange(len(self.tokens)) < ends[self.owner]


def find_similar_pairs(
    left: pa.Table, right: pa.Table, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs with Jaccard similarity >= ``threshold``. Rows have ``size`` and ``tokens``.

    A pair is skipped if both rows have the same ``root`` or both are flagged as already compared (``met``).
    """
    lhs, rhs = _numbered(left, right)
    numerator = threshold.numerator
    denominator = threshold.denominator
    lhs_ends = lhs.prefix_ends(threshold)
    rhs_ends = rhs.prefix_ends(threshold)

    # Prefix and length filters: the prefixes must intersect, and the smaller set must fit the required overlap.
    prefix_overlap = _count_overlaps(
        lhs, lhs.before(lhs_ends), rhs, rhs.before(rhs_ends)
    )
    min_overlap = -(
        -numerator * np.add.outer(lhs.sizes, rhs.sizes) // (numerator + denominator)
    )
    is_candidate = (prefix_overlap > 0) & (
        np.minimum.outer(lhs.sizes, rhs.sizes) >= min_overlap
    )
    for name, skip_op in (("root", np.equal), ("met", np.logical_and)):
        is_candidate &= ~skip_op.outer(left[name].to_numpy(), right[name].to_numpy())
    i, j = np.nonzero(np.triu(is_candidate, 1) if right is left else is_candidate)

    # Positional filter: the overlap is exact up to the end of the earlier prefix, so enough tokens must remain after it.
    last_counted = np.minimum(lhs.tokens[lhs_ends[i] - 1], rhs.tokens[rhs_ends[j] - 1])
    lhs_starts, rhs_starts = lhs.past(i, last_counted), rhs.past(j, last_counted)
    deficit = (min_overlap - prefix_overlap)[i, j]
    is_candidate = (
        np.minimum(lhs.bounds[i + 1] - lhs_starts, rhs.bounds[j + 1] - rhs_starts)
        >= deficit
    )
    i, j, lhs_starts, rhs_starts, deficit = (
        arr[is_candidate] for arr in (i, j, lhs_starts, rhs_starts, deficit)
    )

    # Suffix filter: split both suffixes at the same pivot tokens; each part's overlap is bounded by its shorter side.
    lhs_splits = (
        lhs_starts
        + (lhs.bounds[i + 1] - lhs_starts)
        * np.arange(SUFFIX_PARTS + 1)[:, None]
        // SUFFIX_PARTS
    )
    rhs_splits = np.where(
        lhs_splits > lhs_starts, rhs.past(j, lhs.tokens[lhs_splits - 1]), rhs_starts
    )
    is_candidate = (
        np.minimum(np.diff(lhs_splits, axis=0), np.diff(rhs_splits, axis=0)).sum(axis=0)
        >= deficit
    )
    i, j = i[is_candidate], j[is_candidate]

    if len(i):
        is_similar = (
            _count_overlaps(lhs, np.isin(lhs.owner, i), rhs, np.isin(rhs.owner, j))
            >= min_overlap
        )[i, j]
        yield i[is_similar], j[is_similar]


def _numbered(left: pa.Table, right: pa.Table) -> tuple[_TokenSets, _TokenSets]:
    tiles = [left] if right is left else [left, right]
    buffers = [Buffer.of(tile["tokens"]) for tile in tiles]
    vocab, token_ids = np.unique(
        np.concatenate([buf.data.view(np.int64) for buf in buffers]),
        return_inverse=True,
    )
    sets = [
        _TokenSets(
            tile["size"].to_numpy(),
            buf.bounds // 8,
            segment_ids(buf.bounds // 8),
            tokens,
            len(vocab),
        )
        for tile, buf, tokens in zip(
            tiles, buffers, np.split(token_ids, [buffers[0].bounds[-1] // 8])
        )
    ]
    return sets[0], sets[-1]


def _count_overlaps(
    lhs: _TokenSets, lhs_mask: np.ndarray, rhs: _TokenSets, rhs_mask: np.ndarray
) -> np.ndarray:
    """Count the selected tokens each pair of sets shares, using incidence matrix products over tokens in both tiles."""
    sides = [(lhs, lhs_mask), (rhs, rhs_mask)]
    in_both = np.logical_and(
        *(np.bincount(sets.tokens[mask], minlength=sets.span) for sets, mask in sides)
    )
    token_to_column = np.where(in_both, np.cumsum(in_both) - 1, -1)
    width = int(in_both.sum())
    entries = [
        (len(sets.sizes), sets.owner[mask], token_to_column[sets.tokens[mask]])
        for sets, mask in sides
    ]

    counts = np.zeros((len(lhs.sizes), len(rhs.sizes)), np.int64)
    for batch_start in range(0, width, TOKENS_PER_PRODUCT):
        matrices = []
        for height, rows, columns in entries:
            matrix = np.zeros(
                (height, min(TOKENS_PER_PRODUCT, width - batch_start)), np.float32
            )
            in_batch = (columns >= batch_start) & (
                columns < batch_start + TOKENS_PER_PRODUCT
            )
            matrix[rows[in_batch], columns[in_batch] - batch_start] = 1
            matrices.append(matrix)
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    return counts
