"""Extract definite and candidate PII spans, along with features for classifying the candidates.

All functions build per-row column expressions whose cost is proportional to the text length. The
patterns are possessive and anchored at the start of a run, so very long runs of digits or letters
do not make the regex engine recurse or restart at every character.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import index_range, let

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_HOST_LABEL_PATTERN = "[A-Za-z0-9-]++"

# Matches are treated as PII without a model, provided they pass their check in ``_VALIDATORS``.
CERTAIN_PATTERNS = {
    "email": rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_HOST_LABEL_PATTERN}(?:\.{_HOST_LABEL_PATTERN})++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": "[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

_STREET_SUFFIXES = (
    "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Ct|Way|Place"
)

# High-recall patterns. Their matches can overlap each other and those of ``CERTAIN_PATTERNS``.
CANDIDATE_PATTERNS = {
    "email": (
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}{{1,64}}+ ?[\[(](?:at|AT)[\])] ?{_HOST_LABEL_PATTERN}"
        rf"(?:(?:\.| ?[\[(](?:dot|DOT)[\])] ?){_HOST_LABEL_PATTERN})++"
    ),
    "ip": r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?!\w)",
    "card": r"\d(?<!\d\d)\d{3}(?:(?:[ .-]?\d{4}){3}|[ .-]?\d{6}[ .-]?\d{5})(?!\d)",
    "phone": (
        r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\)|\d{2,5})[ ./-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
    ),
    "ssn": r"\d(?<!\d\d)\d\d[ -]?\d\d[ -]?\d{4}(?!\d)",
    "iban": r"[A-Z](?<!\w\w)[A-Z]\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?(?!\w)",
    "birthdate": r"\d(?<![\d.]\d)(?:\d{3}-\d\d-\d\d|\d?[./]\d\d?[./]\d{4})(?!\d)",
    "address": rf"\d(?<!\d\d)\d{{0,4}} (?:[A-Z][a-z]{{1,20}} ){{1,3}}(?:{_STREET_SUFFIXES})\b",
    "secret": r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{16,}+={0,2}",
}

KINDS = list(CERTAIN_PATTERNS | CANDIDATE_PATTERNS)

_CONTEXT_CHARS = 32
_MAX_FEATURE_COUNT = 255

# Patterns for a span's character count features and binary shape features.
_COUNT_PATTERNS = (
    ".",
    "[0-9]",
    "[A-Z]",
    "[a-z]",
    "[0-9]+",
    " ",
    "-",
    r"\.",
    ":",
    "[/_]",
)
_SHAPE_PATTERNS = (
    r"^[+(]",
    "^0",
    "^[0-9A-Fa-f]+$",
    r"^\d{3}[ .-]\d{3}[ .-]\d{4}$",
    r"^\d{3}-\d\d-\d{4}$",
    "^(AKIA|gh[pousr]_|sk[-_]|xox[abp]-|AIza)",
)

# Keywords and punctuation before and after a span that make it more or less likely to be PII.
_LEFT_CONTEXT_PATTERNS = (
    r"(?i)\b(phone|tel|call|mobile|cell|fax|contact)",
    r"(?i)\b(card|visa|amex|iban|account|pay)",
    r"(?i)\b(ssn|social security|taxpayer)",
    r"(?i)\b(born|birth|dob\b)",
    r"(?i)token|secret|passw|key|bearer",
    r"(?i)\b(order|invoice|isbn|serial|tracking|item|part|build|version|ticket|total|timestamp)",
    r"(?i)\b(commit|sha|md5|checksum|hash|digest|uuid)",
    r"""[=:] ?["']?$""",
    r"([\w$/#]|\d[.,-])$",
)
_RIGHT_CONTEXT_PATTERNS = (
    r"^(\w|[.,-]\d)",
    r"(?i)^ ?(bytes|km|kg|ms|usd|eur|units|views)\b",
)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in log n passes with a doubling stride."""

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            totals,
            lambda total, i: F.when(i < stride, total).otherwise(
                combine(total, F.get(totals, i - stride))
            ),
        )

    def scan(array: Column) -> Column:
        exponents = index_range(F.ceil(F.log2(F.size(array) + 1)).cast("int"))
        return F.aggregate(exponents, array.cast("array<int>"), scan_step)

    return let(values, scan)


def find_certain_spans(text: Column) -> Column:
    """Return spans for the leftmost matches of each of ``CERTAIN_PATTERNS`` that pass validation."""
    return F.concat(
        *(
            F.filter(
                _extract_spans(text, kind, pattern, "@" if kind == "email" else r"\d"),
                _VALIDATORS[kind],
            )
            for kind, pattern in CERTAIN_PATTERNS.items()
        )
    )


def find_candidate_spans(text: Column) -> Column:
    """Return the matches of ``CANDIDATE_PATTERNS`` as an array of (kind, start, end, features)."""
    candidates = F.concat(
        *(
            _extract_spans(
                text, kind, pattern, r"[\[(][aA]" if kind == "email" else r"\d"
            )
            for kind, pattern in CANDIDATE_PATTERNS.items()
        )
    )

    def featurize(span: Column) -> Column:
        features = [
            *(
                F.least(
                    F.regexp_count(span["value"], F.lit(pattern)),
                    F.lit(_MAX_FEATURE_COUNT),
                )
                for pattern in _COUNT_PATTERNS
            ),
            *(span["value"].rlike(shape).cast("int") for shape in _SHAPE_PATTERNS),
            *(span["before"].rlike(cue).cast("int") for cue in _LEFT_CONTEXT_PATTERNS),
            *(span["after"].rlike(cue).cast("int") for cue in _RIGHT_CONTEXT_PATTERNS),
            *((span["kind"] == kind).cast("int") for kind in CANDIDATE_PATTERNS),
            _is_valid_card_number(span).cast("int"),
        ]
        span_fields = (span[name].alias(name) for name in ("kind", "start", "end"))
        return F.struct(*span_fields, F.array(*features).alias("features"))

    return F.transform(candidates, featurize)


def _extract_spans(text: Column, kind: str, pattern: str, prefilter: str) -> Column:
    """Return the matches of ``pattern`` as an array of (kind, start, end, value, before, after).

    Offsets are in code points, end exclusive, and are cumulative sums of match and gap lengths.
    ``prefilter`` is a cheap pattern that every match contains, so most texts skip the full search.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"),
                (end - F.length(F.get(matches, i))).alias("start"),
                end.alias("end"),
                F.get(matches, i).alias("value"),
                F.right(F.get(gaps, i), F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(F.get(gaps, i + 1), F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        lengths = F.transform(
            matches, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
        )
        return F.transform(running(lengths, lambda a, b: a + b), build_span)

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(
        F.when(text.rlike(prefilter), F.regexp_extract_all(text, F.lit(pattern), 0)),
        build_spans_or_empty,
    )


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span["value"], "[^0-9]", "")


def _is_valid_ip_address(span: Column) -> Column:
    octets = F.split(span["value"], r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_valid_card_number(span: Column) -> Column:
    """Return whether a span has 14 to 19 digits that pass the Luhn check."""

    def apply_luhn_weight(digit: Column, i: Column) -> Column:
        product = digit.cast("int") * (i % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    reversed_digits = F.regexp_extract_all(
        F.reverse(_extract_digits(span)), F.lit("."), 0
    )
    checksum = F.aggregate(
        F.transform(reversed_digits, apply_luhn_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_extract_digits(span)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


_VALIDATORS: dict[str, Callable[[Column], Column]] = {
    "email": lambda span: F.lit(True),
    "ip": _is_valid_ip_address,
    "card": _is_valid_card_number,
    "phone": lambda span: F.length(_extract_digits(span)).between(10, 15),
}
