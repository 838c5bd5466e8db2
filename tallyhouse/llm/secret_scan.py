"""Detect credentials using regex rules and sliding-window entropy over key-like strings."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import clean_text_col, with_struct_fields
from tallyhouse.llm.workers import add_library_to_worker_path

WINDOW = 20

# Each rule is (regex, minimum length). The minimum applies to the last group, or to the whole match if there is none.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("AKIA[A-Z0-9]{16,}", 20),
    "hex": ("[0-9a-f]{24,}", 24),
}
ENTROPY_KIND = "entropy"
CANDIDATE_PATTERN = rf"[A-Za-z0-9+/_-]{{{WINDOW},}}={{0,2}}"


class CharacterClass(NamedTuple):
    """An alphabet, the character groups a key must contain, and the window entropy threshold in bits per character."""

    alphabet: str
    mixes: tuple[str, ...]
    min_bits: float


# About 99% of random windows over each alphabet reach its threshold.
CHARACTER_CLASSES = (
    CharacterClass("[0-9a-f]", ("[0-9]", "[a-f]"), 2.9),
    CharacterClass("[0-9A-F]", ("[0-9]", "[A-F]"), 2.9),
    CharacterClass("[0-9a-z]", ("[0-9]", "[a-z]"), 3.4),
    CharacterClass("[0-9A-Z]", ("[0-9]", "[A-Z]"), 3.4),
    CharacterClass("[A-Za-z0-9+/_-]", ("[A-Z]", "[a-z]"), 3.6),
)

# High-entropy strings that are not secrets: UUIDs, integrity digests, placeholders, alphabets and base64 images.
ALLOW_LIST = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme|your[_-]|x{6}",
    r"(?i)abcdefgh|01234567",
    r"^(iVBORw0KGgo|/9j/4|R0lGOD)",
)
MAX_WORD_SHARE = 0.7
MAX_NUMBERED_WORDS = 2

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_WORD = re.compile(r"[A-Z]?[a-z]{3,}|[A-Z]{3,}(?![a-z])|[A-Z][a-z]{2}")
_ENTROPY_TERMS = [count * math.log2(count or 1) for count in range(WINDOW + 1)]


def window_entropies(value: str) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each sliding window, updating only two counts and their terms per step."""
    counts, term_sum = Counter(), 0.0
    for i, incoming in enumerate(value):
        if i >= WINDOW:
            outgoing = value[i - WINDOW]
            counts[outgoing] -= 1
            term_sum += (
                _ENTROPY_TERMS[counts[outgoing]] - _ENTROPY_TERMS[counts[outgoing] + 1]
            )
        counts[incoming] += 1
        term_sum += (
            _ENTROPY_TERMS[counts[incoming]] - _ENTROPY_TERMS[counts[incoming] - 1]
        )
        if i >= WINDOW - 1:
            yield math.log2(WINDOW) - term_sum / WINDOW


def looks_random(candidate: str) -> bool:
    """Return whether any run of one character class has all its required character groups and a high-entropy window."""
    return any(
        all(re.search(pattern, run) for pattern in charset.mixes)
        and any(bits >= charset.min_bits for bits in window_entropies(run))
        for charset in CHARACTER_CLASSES
        for run in re.findall(f"{charset.alphabet}{{{WINDOW},}}", candidate)
    )


def secret_spans(
    text: str, allow_list: Sequence[str] = ALLOW_LIST
) -> list[tuple[str, int, int]]:
    """Return secrets as ``(kind, start, end)``, sorted by start and then by kind in ``RULES`` order, entropy last.

    The allow-list applies only to entropy findings. These are also suppressed when rule matches fully cover them,
    or when the string is mostly words, such as an identifier or a path.
    """
    spans = [
        (kind, *match.span())
        for kind, (regex, min_length) in RULES.items()
        for match in re.finditer(regex, text, re.ASCII)
        if len(match[match.lastindex or 0]) >= min_length
    ]
    covered = np.zeros(len(text), bool)
    for _, start, end in spans:
        covered[start:end] = True
    for match in re.finditer(CANDIDATE_PATTERN, text):
        suppressed = covered[slice(*match.span())].all() or any(
            re.search(pattern, match[0]) for pattern in allow_list
        )
        if not suppressed and looks_random(match[0]) and not _is_mostly_words(match[0]):
            spans.append((ENTROPY_KIND, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def find_secrets(
    docs: DataFrame, *, allow_list: Sequence[str] = ALLOW_LIST, text_col: str = "text"
) -> DataFrame:
    """Add a ``secret_spans`` column by running :func:`secret_spans` on each full text, in one pass with no shuffle.

    Use :func:`~tallyhouse.llm.spans.redact_spans` to redact the findings. Null or empty text has no spans. Each row's
    result depends only on its text, so nulls in other columns and duplicate rows have no effect. An existing
    ``secret_spans`` column is replaced, and empty input produces empty output.
    """
    add_library_to_worker_path(docs.sparkSession)
    prefilter = "|".join(
        f"(?:{regex})"
        for regex in (CANDIDATE_PATTERN, *(regex for regex, _ in RULES.values()))
    )

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        findings = [[]] * len(texts)
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            findings[i] = secret_spans(texts[i].as_py(), allow_list)
        return pa.array(findings, pa.list_(_SPAN_TYPE))

    return with_struct_fields(
        docs, F.struct(scan(clean_text_col(text_col)).alias("secret_spans"))
    )


def _is_mostly_words(candidate: str) -> bool:
    """Return whether a string is mostly pronounceable words, ignoring separators and numeric segments."""
    if len(re.findall("[A-Za-z][0-9]", candidate)) > MAX_NUMBERED_WORDS:
        return False
    word_chars = sum(
        len(word)
        for word in _WORD.findall(candidate)
        if re.search("(?i)[aeiouy]", word)
    )
    return word_chars > MAX_WORD_SHARE * sum(
        len(part) for part in re.split("[/_=-]", candidate) if not part.isdigit()
    )
