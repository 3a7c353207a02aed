"""Column expressions for pattern-based PII detection and text span replacement.

A span is a struct of ``start``, ``rank``, ``end``, ``kind`` and ``value``. Offsets are zero-based code point
positions with an exclusive end. Spans sort by start, then by the rank of their kind in ``KINDS``.
"""

import operator
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagflow.llm.expressions import let, record, running
from tagflow.llm.vocabulary import TERM_CHARACTERS

FORMAL_KINDS = ("email", "ip", "card", "phone")
KINDS = (*FORMAL_KINDS, "listed", "term")

# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on very long runs of letters or digits.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"

_UTF32_BOM = b"\x00\x00\xfe\xff"


def empty_spans() -> Column:
    return F.array().cast(
        "array<struct<start: int, rank: int, end: int, kind: string, value: string>>"
    )


def find_pii_spans(text: Column, denylist: Sequence[str] = ()) -> Column:
    """Return the sorted spans of email and IP addresses, card and phone numbers, and ``denylist`` phrases.

    Phrases are matched case-insensitively. Each kind is matched independently from left to right, so spans
    of different kinds may overlap. A match that fails validation is dropped without retrying its substrings.
    """
    numeric_spans = F.concat(
        find_pattern_spans(text, _IP_PATTERN, "ip", _has_valid_octets),
        find_pattern_spans(
            text,
            _CARD_PATTERN,
            "card",
            lambda value: let(_strip_separators(value), _is_card_number),
        ),
        find_pattern_spans(
            text,
            _PHONE_PATTERN,
            "phone",
            lambda value: F.length(_strip_separators(value)).between(10, 15),
        ),
    )
    span_arrays = [
        F.when(text.contains("@"), find_pattern_spans(text, _EMAIL_PATTERN, "email")),
        F.when(text.rlike("[0-9]"), numeric_spans),
    ]
    if phrase_pattern := "|".join(
        re.escape(phrase)
        for phrase in sorted(denylist, key=len, reverse=True)
        if phrase
    ):
        span_arrays.append(
            find_pattern_spans(
                text,
                f"(?<![{TERM_CHARACTERS}])(?iu:{phrase_pattern})(?![{TERM_CHARACTERS}])",
                "listed",
            )
        )
    return F.sort_array(
        F.concat(*[F.coalesce(spans, empty_spans()) for spans in span_arrays])
    )


def find_pattern_spans(
    text: Column,
    pattern: str,
    kind: str,
    validator: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the spans of a regex's matches. End offsets are the cumulative lengths of matches and gaps."""

    def build_span(value: Column, end: Column) -> Column:
        rank = F.lit(KINDS.index(kind))
        return record(
            start=end - F.length(value),
            rank=rank,
            end=end,
            kind=F.lit(kind),
            value=value,
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(values, running(lengths, operator.add), build_span)
        valid_spans = (
            spans
            if validator is None
            else F.filter(spans, lambda match: validator(match["value"]))
        )
        return F.when(F.size(values) > 0, valid_spans).otherwise(empty_spans())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def with_text_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``body`` with a function that slices the text by offset without scanning from the start."""

    def apply_body(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            content = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_BOM), content), "UTF-32")

        return body(slice_text)

    return let(F.encode(text, "UTF-32"), apply_body)


def running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return running(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace sorted spans in the text. A span contained in an earlier one gets no separate replacement."""

    def rebuild_text(slice_text: Callable[[Column, Column], Column]) -> Column:
        def build_fragment(span: Column, prev_end: Column) -> Column:
            replaced = F.concat(slice_text(prev_end, span["start"]), replacement(span))
            return F.when(span.isNull(), slice_text(prev_end, F.length(text))).when(
                span["end"] > prev_end, replaced
            )

        return F.array_join(
            F.zip_with(spans, running_max_end(spans), build_fragment), ""
        )

    return with_text_slicer(text, rebuild_text)


def _strip_separators(value: Column) -> Column:
    return F.translate(value, " ().+-", "")


def _has_valid_octets(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(digits: Column) -> Column:
    """Validate the Luhn checksum. Return null unless there are 14 to 19 digits."""

    def luhn_value(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), luhn_value),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(F.length(digits).between(14, 19), checksum % 10 == 0)
