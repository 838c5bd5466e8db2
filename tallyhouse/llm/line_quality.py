"""Labels lines as content or boilerplate with a conditional random field, and classifies documents by content share."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import quoted_col, clean_text_col, with_struct_fields
from tallyhouse.llm.crf import ChainCrf
from tallyhouse.llm.line_features import FEATURES, Lines, measure_lines
from tallyhouse.llm.texts import Buffer, sizes_to_bounds, segment_sums
from tallyhouse.llm.workers import add_library_to_worker_path

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
TRAINING_CHAIN_LINES = 16

# Prior weights, used before any training. Positive weights favor the content label.
_PRIOR_WEIGHTS = {
    "constant": 0.0,
    "log_words": 1.0,
    "ends_sentence": 1.0,
    "repeats_a_line": -1.0,
    "symbol_share": -8.0,
    "capital_share": -2.0,
    "digit_share": -1.0,
    "exclamation_share": -6.0,
    "punctuation_share": -2.0,
    "letterless_word_share": -3.0,
    "repeated_word_share": -1.5,
    "stutter_share": -3.0,
}
PRIOR_MODEL = ChainCrf(
    np.array([_PRIOR_WEIGHTS[name] for name in FEATURES]),
    np.array([[0.5, -0.5], [-0.5, 0.5]]),
)

_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, content_share double, boilerplate_lines array<long>"
)


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 4000,
    lines_per_document: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> ChainCrf:
    """Train a line classifier from document-level labels: good (1) or bad (0).

    Training uses a bounded sample: a random span of ``lines_per_document`` lines from each of ``max_documents``
    random labeled documents. Each span inherits its document's label, and spans are concatenated into chains so the
    model sees transitions both within and between labels. Null labels and ids are skipped, and documents with
    conflicting labels count as bad. Returns ``PRIOR_MODEL`` unless the sample contains both labels.
    """
    add_library_to_worker_path(docs.sparkSession)

    @F.arrow_udf("binary")
    def sample_line_span(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        chains = (
            lines.features[start:end]
            for lines in map(measure_lines, Buffer.of(texts).slices())
            for start, end in pairwise(lines.bounds)
        )
        spans = []
        for chain, seed in zip(chains, seeds.to_pylist()):
            start = seed % max(1, len(chain) - lines_per_document + 1)
            spans.append(chain[start : start + lines_per_document].tobytes())
        return pa.array(spans, pa.binary())

    valid_labels = labels.select(
        quoted_col(id_col).alias("id"),
        (quoted_col(label_col).cast("int") > 0).alias("good"),
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("id")
        .agg(F.min("good").alias("good"))
        .orderBy(F.xxhash64("id"))
        .limit(max_documents)
    )
    texts = docs.select(
        quoted_col(id_col).alias("id"), clean_text_col(text_col).alias("text")
    ).join(F.broadcast(sampled_labels), "id")
    spans = texts.select(
        F.xxhash64("id").alias("lot"),
        "good",
        sample_line_span("text", F.hash("id")).alias("run"),
    )
    # Drop empty spans on the driver: Spark would push the filter down and run the UDF on every document.
    sample = [
        row
        for row in spans.orderBy("lot", "run").limit(max_documents).collect()
        if row.run
    ]
    if len({row.good for row in sample}) < 2:
        return PRIOR_MODEL

    features = [np.frombuffer(row.run).reshape(-1, len(FEATURES)) for row in sample]
    line_labels = np.repeat([int(row.good) for row in sample], list(map(len, features)))
    chain_length = min(TRAINING_CHAIN_LINES, len(line_labels))
    chains = np.arange(len(line_labels) // chain_length * chain_length).reshape(
        -1, chain_length
    )
    return PRIOR_MODEL.fitted(np.concatenate(features)[chains], line_labels[chains])


def classify_documents(
    docs: DataFrame,
    model: ChainCrf,
    *,
    min_content_share: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add counts, line labels and a ``kept`` flag to each row, in a single pass over the full texts with no shuffle.

    ``n_words`` counts tokens split on ASCII whitespace, ``word_chars`` their code points and ``n_symbols`` occurrences
    of ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words in 5-grams that repeat within the text. ``base_failed`` is true if there are fewer than 10 words
    or more than 20% are repeated. ``boilerplate_lines`` lists the 0-based numbers of the lines that Viterbi decoding
    labels as boilerplate, and ``content_share`` is the fraction of ``word_chars`` in the remaining lines. ``kept``
    is true if ``content_share`` is at least ``min_content_share`` and ``base_failed`` is false.

    Null or empty texts get zero counts and are not kept. Each row is classified on its text alone, so nulls in other
    columns and duplicate rows do not affect the result. Existing columns with the output names are overwritten.
    """
    add_library_to_worker_path(docs.sparkSession)

    @F.arrow_udf(_VERDICT_SCHEMA)
    def classify_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_verdicts(measure_lines(chunk), model, min_content_share)
                for chunk in Buffer.of(texts).slices()
            ]
        )

    return with_struct_fields(docs, classify_batch(clean_text_col(text_col)))


def _compute_verdicts(
    lines: Lines, model: ChainCrf, min_content_share: float
) -> pa.StructArray:
    is_content = model.viterbi(lines.features, lines.bounds)
    n_words = segment_sums(lines.words, lines.bounds)
    word_chars = segment_sums(lines.word_chars, lines.bounds)
    n_repeat_words = segment_sums(lines.repeated_words, lines.bounds)
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    content_share = segment_sums(
        lines.word_chars * is_content, lines.bounds
    ) / np.maximum(word_chars, 1)
    fields = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": segment_sums(lines.symbols, lines.bounds),
        "n_dup_lines": segment_sums(lines.is_duplicate, lines.bounds),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= min_content_share),
        "content_share": content_share,
        "boilerplate_lines": pa.ListArray.from_arrays(
            sizes_to_bounds(~is_content)[lines.bounds], lines.numbers[~is_content]
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
