"""Vectorized, language-independent counts and features for each non-blank line in a batch of texts."""

import unicodedata
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.texts import (
    Buffer,
    Words,
    dictionary_encode_segments,
    segment_ids,
    split_words,
    segment_sums,
)

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".?…。？।"
REPEAT_WINDOW = 5

FEATURES = (
    "constant",
    "log_words",
    "ends_sentence",
    "repeats_a_line",
    "symbol_share",
    "capital_share",
    "digit_share",
    "exclamation_share",
    "punctuation_share",
    "letterless_word_share",
    "repeated_word_share",
    "stutter_share",
)


class CharKind(IntEnum):
    """The character class of a byte. ``NONE`` covers whitespace and UTF-8 continuation bytes."""

    NONE, LETTER, CAPITAL, DIGIT, SYMBOL, EXCLAMATION, SENTENCE_END, OTHER = range(8)


class Lines(NamedTuple):
    """Statistics for each non-blank line. Text ``i`` spans entries ``bounds[i]`` to ``bounds[i + 1] - 1``."""

    bounds: np.ndarray
    numbers: np.ndarray
    words: np.ndarray
    word_chars: np.ndarray
    symbols: np.ndarray
    is_duplicate: np.ndarray
    repeated_words: np.ndarray
    features: np.ndarray


def measure_lines(texts: Buffer) -> Lines:
    """Split texts on line feeds and compute line features. ``numbers`` are 0-based per text and count blank lines."""
    data = texts.data
    words = split_words(texts)
    kinds = _classify_bytes(texts.data)
    line_offsets = np.union1d(texts.bounds, np.flatnonzero(data == 0x0A) + 1)
    first_words = np.searchsorted(words.starts, line_offsets)
    non_blank = np.flatnonzero(np.diff(first_words))
    word_bounds = np.append(first_words[non_blank], len(words.starts))
    starts = line_offsets[non_blank]
    ends = line_offsets[non_blank + 1] - (data[line_offsets[non_blank + 1] - 1] == 0x0A)
    bounds = np.searchsorted(starts, texts.bounds)
    text_ids = segment_ids(bounds)

    bin_ids = (
        np.repeat(
            np.arange(len(line_offsets) - 1) * len(CharKind), np.diff(line_offsets)
        )
        + kinds
    )
    char_counts = (
        np.bincount(bin_ids, minlength=(len(line_offsets) - 1) * len(CharKind))
        .reshape(-1, len(CharKind))[non_blank]
        .T
    )
    n_words = np.diff(word_bounds)
    word_chars = char_counts.sum(axis=0) - char_counts[CharKind.NONE]
    repeated_words = segment_sums(_flag_repeated_ngrams(words), word_bounds)
    is_duplicate = np.ones(len(starts), bool)
    line_keys = (
        text_ids * len(starts) + dictionary_encode_segments(data, starts, ends)[0]
    )
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False

    repeats_previous_word = np.diff(words.codes, prepend=-1) == 0
    repeats_previous_word[word_bounds[:-1]] = False
    # Weight ratios by log word count, since they are more informative on longer lines.
    log_words = np.log1p(n_words)
    per_char = log_words / word_chars
    per_word = log_words / n_words
    feature_values = {
        "constant": np.ones(len(starts)),
        "log_words": log_words,
        "ends_sentence": kinds[ends - 1 - (data[ends - 1] == 0x0D)]
        == CharKind.SENTENCE_END,
        "repeats_a_line": is_duplicate,
        "symbol_share": char_counts[CharKind.SYMBOL] * per_char,
        "capital_share": char_counts[CharKind.CAPITAL] * per_char,
        "digit_share": char_counts[CharKind.DIGIT] * per_char,
        "exclamation_share": char_counts[CharKind.EXCLAMATION] * per_char,
        "punctuation_share": char_counts[CharKind.OTHER] * per_char,
        "letterless_word_share": segment_sums(
            kinds[words.starts] > CharKind.DIGIT, word_bounds
        )
        * per_word,
        "repeated_word_share": repeated_words * per_word,
        "stutter_share": segment_sums(repeats_previous_word, word_bounds) * per_word,
    }
    line_numbers = non_blank - np.searchsorted(line_offsets, texts.bounds)[text_ids]
    features = np.column_stack([feature_values[name] for name in FEATURES])
    return Lines(
        bounds,
        line_numbers,
        n_words,
        word_chars,
        char_counts[CharKind.SYMBOL],
        is_duplicate,
        repeated_words,
        features,
    )


def _flag_repeated_ngrams(words: Words) -> np.ndarray:
    """Flag words in n-grams that repeat within a text. Extends n-grams one word at a time, pruning unique ones."""
    text_ids = segment_ids(words.bounds)
    starts = np.flatnonzero(
        np.arange(len(text_ids)) + REPEAT_WINDOW <= words.bounds[text_ids + 1]
    )
    ngram_ids = text_ids[starts]
    for offset in range(REPEAT_WINDOW):
        extended_keys = pa.array(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
        ngram_ids = (
            extended_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        duplicate_idx = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
        starts = starts[duplicate_idx]
        ngram_ids = ngram_ids[duplicate_idx]
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    table = _build_char_kind_table()
    kinds = np.frombuffer(
        bytearray(data).translate(table[:128].tobytes() + bytes(128)), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    kinds[non_ascii[data[non_ascii] >= 0xC0]] = table[
        np.minimum(code_points, len(table) - 1)
    ]
    return kinds


@cache
def _build_char_kind_table() -> np.ndarray:
    """Build a ``CharKind`` lookup table for the Basic Multilingual Plane. Higher code points use the last entry."""
    by_category = {"L": CharKind.LETTER, "M": CharKind.LETTER, "N": CharKind.DIGIT}
    categories = map(unicodedata.category, map(chr, range(0x10000)))
    table = np.array(
        [
            CharKind.CAPITAL if cat == "Lu" else by_category.get(cat[0], CharKind.OTHER)
            for cat in categories
        ],
        np.uint8,
    )
    overrides = {
        " \t\n\v\f\r": CharKind.NONE,
        SYMBOLS: CharKind.SYMBOL,
        "!": CharKind.EXCLAMATION,
        SENTENCE_ENDS: CharKind.SENTENCE_END,
    }
    for characters, kind in overrides.items():
        table[list(map(ord, characters))] = kind
    return table
