"""Batch tokenization with a word cache, so that each distinct word is tokenized only once."""

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm.texts import Buffer, binary_array, sizes_to_bounds

CACHE_BYTES = 80 << 20
BYTES_PER_CACHE_ENTRY = 130
WORDS_PER_STRING = 512
BYTES_PER_CALL = 1 << 17


class Encoder:
    """Encoder for a ``tokenizers`` JSON definition. Special tokens in the input are treated as ordinary text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: Buffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text."""
        ids, counts = [np.empty(0, np.uint32)], []
        for chunk in texts.slices(BYTES_PER_CALL):
            strings = list(map(bytes.decode, chunk.strings()))
            encoded = [
                result.ids
                for result in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            counts.extend(map(len, encoded))
        return np.concatenate(ids), sizes_to_bounds(np.array(counts, np.int64))


class WordEncoder(Encoder):
    """Encoder that produces the same ids from a word cache, for byte-level tokenizers whose tokens never span words."""

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    @staticmethod
    def suits(definition: dict) -> bool:
        """Return whether a tokenizer splits at every boundary from :func:`_flag_word_ends` and preserves all bytes."""
        pre_tokenizer = definition.get("pre_tokenizer") or {}
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not definition.get("normalizer")
            and not any(
                map(
                    definition["model"].get,
                    ("continuing_subword_prefix", "end_of_word_suffix", "dropout"),
                )
            )
            and all(token["special"] for token in definition.get("added_tokens", []))
        )

    def encode(self, texts: Buffer) -> tuple[np.ndarray, np.ndarray]:
        is_boundary = _flag_word_ends(texts.data)
        is_boundary[texts.bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = binary_array(texts.data, word_bounds).dictionary_encode()
        distinct = Buffer.of(words.dictionary).strings()
        if self._known_bytes > CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        self._learn([word for word in distinct if word not in self._known])
        ids = Buffer.of(
            pa.array(list(map(self._known.get, distinct)), pa.large_binary()).take(
                words.indices
            )
        )
        return (
            ids.data.view(np.uint32),
            ids.bounds[np.searchsorted(word_bounds, texts.bounds)] // 4,
        )

    def _learn(self, words: list[bytes]) -> None:
        """Encode and cache words. They are concatenated for a 2x speedup, and the ids are split by byte length."""
        data, bounds = Buffer.of(pa.array(words, pa.large_binary()))
        needs_split = ~_flag_word_ends(data)[bounds]
        needs_split[::WORDS_PER_STRING] = True
        ids = super().encode(Buffer(data, bounds[needs_split]))[0]
        id_bounds = np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), bounds)
        self._known.update(
            zip(words, Buffer(ids.view(np.uint8), 4 * id_bounds).strings())
        )
        self._known_bytes += (
            data.nbytes + ids.nbytes + BYTES_PER_CACHE_ENTRY * len(words)
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this process's encoder, which reuses its word cache across tasks and is single-threaded by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return (
        WordEncoder(definition)
        if WordEncoder.suits(json.loads(definition))
        else Encoder(definition)
    )


def _flag_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets 0 to ``len(data)`` that marks where a word is guaranteed to end.

    A word ends at a space that follows a one- or two-byte non-whitespace character, and at a comma or period that
    follows a lowercase ASCII letter.
    """
    lead = data[:-2]
    previous = data[1:-1]
    current = data[2:]
    after_non_space = (previous > 0x20) & (previous < 0x7F) | (lead >= 0xC3) & (
        lead <= 0xDF
    )
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    flags = np.zeros(len(data) + 1, bool)
    flags[2:-1] = (current == ord(" ")) & after_non_space | (
        (current == ord(",")) | (current == ord("."))
    ) & after_letter
    return flags
