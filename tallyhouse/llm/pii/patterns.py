"""Regex patterns for candidate PII spans, and extraction of their matches with offsets and context.

Possessive quantifiers and lookbehind guards let the Java regex engine match in linear time and without recursion.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.columns import running

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban")
CONTEXT_BEFORE, CONTEXT_AFTER = 32, 12


class Pattern(NamedTuple):
    """A regex for one PII kind. Texts are prefiltered on ``hint``, so every match must contain the hint."""

    kind: str
    hint: str
    regex: str


_AT = "@"
_DIGIT = "[0-9]"
_COLON = ":[0-9A-Fa-f:]"
_NAME = r"[\p{L}\p{N}._%+'-]"
_LABEL = r"[\p{L}\p{N}-]{1,63}+"
_OBFUSCATED_TEMPLATE = r"(?: ?[\[(]{0}[\])] ?| {0} )"
_NEXT_LABEL = rf"(?:\.|{_OBFUSCATED_TEMPLATE.format('dot')}){_LABEL}"
_OBFUSCATED_AT = rf"(?i)at[ \])] ?{_LABEL}{_NEXT_LABEL}"
# In "me at sam.jones [at] example.org", "sam.jones" looks like a domain but is the local part of the real address.
_NO_DOMAIN_NEXT = rf"(?!(?:@| ?[\[(]at[\])] ?){_LABEL}{_NEXT_LABEL})"

RULES = (
    Pattern(
        "email",
        _AT,
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Pattern("ip", _DIGIT, r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"),
    Pattern("card", _DIGIT, r"[0-9](?:[ -]?[0-9])++"),
    Pattern("phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]"),
)

CANDIDATE_PATTERNS = (
    Pattern(
        "email",
        _AT,
        rf"(?<!{_NAME}){_NAME}{{1,64}}+ ?@ ?{_LABEL}(?:\.{_LABEL}){{0,8}}+",
    ),
    Pattern(
        "email",
        _OBFUSCATED_AT,
        rf"(?i)(?<!{_NAME}){_NAME}{{1,64}}+{_OBFUSCATED_TEMPLATE.format('at')}{_LABEL}(?:{_NEXT_LABEL}){{1,8}}+{_NO_DOMAIN_NEXT}",
    ),
    Pattern("ip", _DIGIT, r"(?<!\d)\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}(?!\d)"),
    Pattern("ip", _COLON, r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+"),
    Pattern("card", _DIGIT, r"(?<!\d)\d{13,19}(?!\d)"),
    Pattern(
        "card",
        _DIGIT,
        r"(?<!\d)\d{4}([ ._-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!\d)",
    ),
    Pattern(
        "phone",
        _DIGIT,
        r"(?<!\d)(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}(?!\d)",
    ),
    Pattern("phone", _DIGIT, r"(?<!\d)\(?\+?\d(?:[ ./()-]{0,2}\d){6,14}(?!\d)"),
    Pattern("national_id", _DIGIT, r"(?<!\d)\d{3}([ -]?)\d{2}\1\d{4}(?!\d)"),
    Pattern("iban", _DIGIT, r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?"),
)

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
VALID_IPV4 = rf"^{_OCTET}(?:\[?\.\]?{_OCTET}){{3}}$"


def find_matches(text: Column, patterns: Sequence[Pattern]) -> Column:
    """Return the leftmost non-overlapping matches of each pattern. Matches of different patterns may overlap.

    Each match has ``pattern`` (an index into ``patterns``), ``kind``, ``start``, ``end`` and ``value``, plus the
    context ``before`` and ``after`` it, truncated at adjacent matches of the same pattern.
    """

    def split_text(index: int, pattern: Pattern) -> Column:
        values = F.regexp_extract_all(text, F.lit(pattern.regex), 0)
        gaps = F.split(text, pattern.regex)
        fields = {
            "pattern": F.lit(index),
            "kind": F.lit(pattern.kind),
            "values": values,
            "gaps": gaps,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    splits_by_hint = [
        F.when(
            text.rlike(hint),
            F.array(
                *(split_text(i, p) for i, p in enumerate(patterns) if p.hint == hint)
            ),
        )
        for hint in dict.fromkeys(p.hint for p in patterns)
    ]
    return F.flatten(
        F.transform(
            F.flatten(F.array_compact(F.array(*splits_by_hint))), _locate_matches
        )
    )


def passes_rule(match: Column) -> Column:
    """Validate a ``RULES`` match: IP octet range, card digit count and Luhn checksum, or phone digit count."""
    kind, value = match["kind"], match["value"]
    num_digits = F.length(extract_digits(value))
    return (
        F.when(kind == "ip", value.rlike(VALID_IPV4))
        .when(kind == "card", num_digits.between(13, 19) & passes_luhn(value))
        .when(kind == "phone", num_digits.between(9, 15))
        .otherwise(True)
    )


def extract_digits(value: Column) -> Column:
    """Return only the ASCII digits of a string."""
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Check whether the digits of a string have a valid Luhn checksum."""
    digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    terms = F.transform(
        digits,
        lambda d, i: F.when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _locate_matches(split_result: Column) -> Column:
    """Build one pattern's match structs, deriving offsets from the cumulative sum of gap and match lengths."""
    values = split_result["values"]
    gaps = split_result["gaps"]

    def build_match(end: Column, i: Column) -> Column:
        return F.struct(
            split_result["pattern"],
            split_result["kind"],
            (end - F.length(values[i])).alias("start"),
            end.alias("end"),
            values[i].alias("value"),
            F.substring(gaps[i], -CONTEXT_BEFORE, CONTEXT_BEFORE).alias("before"),
            F.substring(gaps[i + 1], 1, CONTEXT_AFTER).alias("after"),
        )

    segment_lengths = F.transform(
        values, lambda value, i: F.length(gaps[i]) + F.length(value)
    )
    return F.transform(running(segment_lengths, lambda acc, x: acc + x), build_match)
