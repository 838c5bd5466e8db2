"""Expressions for arrays of spans: structs of ``kind`` and code point offsets ``start`` and ``end`` (exclusive)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.columns import let, running

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a tag such as ``[EMAIL]``. Overlapping spans are merged under the first tag.

    If there are no spans, the text is returned unchanged, even if it is null.
    """

    def build_redacted_text(utf32: Column, ordered: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            tagged = F.concat(
                slice_text(previous_end, span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(span["start"] >= previous_end, tagged)

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(ordered, render_segment), ""), suffix)

    def redact_sorted(utf32: Column, ordered: Column) -> Column:
        return let(
            running(ordered["end"], F.greatest),
            lambda max_ends: build_redacted_text(utf32, ordered, max_ends),
        )

    sorted_spans = F.sort_array(
        F.transform(
            spans, lambda span: F.struct(span["start"], span["end"], span["kind"])
        )
    )
    # UTF-32 is fixed-width, so indexing takes constant time; on a string, every substring would scan from the start.
    redacted = let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(sorted_spans, lambda ordered: redact_sorted(utf32, ordered)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
