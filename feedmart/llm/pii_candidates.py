"""Generate candidate PII spans from text and extract their numeric features.

Base generators validate their matches with fixed rules. Wide generators favour recall, may overlap
each other and leave classification to a model. Quantifiers are possessive or bounded, so matching
takes linear time and constant stack space on any input.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    isnotnull,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from feedmart.llm.expressions import let, prefix_scan

_CONTEXT_CHARS = 40
_CANDIDATE_FIELDS = (
    "kind: string, start: int, `end`: int, value: string, lead: string, trail: string"
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, digit).otherwise(doubled).cast("int")

    reversed_digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0))
    checksum = aggregate(
        transform(reversed_digits, weight_digit), lit(0), lambda acc, x: acc + x
    )
    return checksum % 10 == 0


def _is_ip(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card(value: Column) -> Column:
    return length(_extract_digits(value)).between(16, 19) & _passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping matches of ``pattern``.

    Every match contains one of the substrings in ``needs``, or a digit if ``needs`` is empty, so a
    prefilter can skip the search for most texts. Base generators define an ``is_valid`` rule. Wide
    generators define ``cues``: context keywords that indicate their kind of PII.
    """

    kind: str
    pattern: str
    needs: tuple[str, ...] = ()
    is_valid: Callable[[Column], Column] | None = None
    cues: str = ""

    def candidates(self, text: Column) -> Column:
        """Return the matches with their offsets, ``value``, and leading and trailing context."""

        def build_candidates(matches: Column, gaps: Column, ends: Column) -> Column:
            def to_candidate(value: Column, index: Column) -> Column:
                return struct(
                    lit(self.kind).alias("kind"),
                    (ends[index] - length(value)).alias("start"),
                    ends[index].alias("end"),
                    value.alias("value"),
                    right(gaps[index], lit(_CONTEXT_CHARS)).alias("lead"),
                    left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("trail"),
                )

            return transform(matches, to_candidate)

        def add_offsets(matches: Column, gaps: Column) -> Column:
            end_deltas = transform(
                matches, lambda value, index: length(gaps[index]) + length(value)
            )
            return let(
                prefix_scan(end_deltas, operator.add),
                lambda ends: build_candidates(matches, gaps, ends),
            )

        def locate_matches(matches: Column) -> Column:
            located = let(
                split(text, self.pattern), lambda gaps: add_offsets(matches, gaps)
            )
            return _candidates_or_empty(size(matches) > 0, located)

        candidates = let(regexp_extract_all(text, lit(self.pattern), 0), locate_matches)
        if self.is_valid is None:
            return candidates
        return F.filter(candidates, lambda candidate: self.is_valid(candidate["value"]))


def _with_word_boundaries(pattern: str) -> str:
    return rf"(?<![0-9A-Za-z])(?:{pattern})(?![0-9A-Za-z])"


# An address starts at the beginning of a run of these characters, or at the end of the previous match.
_LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_OBFUSCATED_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"

BASE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"{_LOCAL_PART}@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        ("@",),
        isnotnull,
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_valid=_is_ip
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", is_valid=_is_card),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", is_valid=_is_phone),
)
WIDE_GENERATORS = (
    CandidateGenerator(
        "spelled_email",
        rf"{_LOCAL_PART}(?: ?[\[(]at[\])] ?{_DOMAIN_LABEL}(?:(?:{_OBFUSCATED_DOT}|\.){_DOMAIN_LABEL})++"
        rf"| at {_DOMAIN_LABEL}(?:{_OBFUSCATED_DOT}{_DOMAIN_LABEL})++)",
        needs=("at]", "at)", "dot]", "dot)", " dot "),
        cues="e-?mail|mail|write to|contact|reach|courriel|correo",
    ),
    CandidateGenerator(
        "ipv6",
        _with_word_boundaries(r"(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}"),
        needs=(":",),
        cues="ip|ipv6|address|host|client|login",
    ),
    CandidateGenerator(
        "other_card",
        _with_word_boundaries(
            r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
        ),
        cues="card|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta",
    ),
    CandidateGenerator(
        "other_phone",
        _with_word_boundaries(
            r"(?:\+[0-9]{1,3}[ .-]?)?(?:(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9]{3,4}[ .-]?"
            r"[0-9]{3,4}|[0-9]{1,2}(?:[ .][0-9]{2}){4})"
        ),
        cues="call|phone|tel|mobile|cell|fax|telefon|téléphone|teléfono",
    ),
    CandidateGenerator(
        "national_id",
        _with_word_boundaries(r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}"),
        cues="ssn|social security|tax id|passport",
    ),
    CandidateGenerator(
        "iban",
        _with_word_boundaries(
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?"
        ),
        cues="iban|account|transfer|konto|compte|cuenta",
    ),
)
BASE_KINDS = tuple(generator.kind for generator in BASE_GENERATORS)
KINDS = BASE_KINDS + tuple(generator.kind for generator in WIDE_GENERATORS)

# Leading keywords and trailing units that mark a number as a non-personal identifier or a quantity.
_NON_PII_CUES = (
    "order|invoice|isbn|issn|ean|sku|serial|tracking|version|build|part|patent|ticket|item|"
    "timestamp|total|population|checksum|pages|ratio"
)
_UNITS = "usd|eur|gbp|dollars|euros|bytes|km|kg|ms|people|units|views"


def find_candidates(text: Column, generators: tuple[CandidateGenerator, ...]) -> Column:
    """Return the candidates from all ``generators`` as one array, which is empty for null text."""
    candidate_arrays = []
    for substrings in dict.fromkeys(generator.needs for generator in generators):
        group = [
            generator.candidates(text)
            for generator in generators
            if generator.needs == substrings
        ]
        prefilters = [text.contains(substring) for substring in substrings] or [
            text.rlike("[0-9]")
        ]
        candidate_arrays.append(
            _candidates_or_empty(reduce(operator.or_, prefilters), concat(*group))
        )
    return concat(*candidate_arrays)


def features(candidate: Column) -> Column:
    """Return an integer array of format and context features for a wide generator's candidate."""
    kind, value, lead, trail = (
        candidate[name] for name in ("kind", "value", "lead", "trail")
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def is_preceded_by(cues: str) -> Column:
        return lead.rlike(rf"(?iU)\b(?:{cues})\b(?:\W+\p{{L}}+){{0,3}}\W*\z")

    format_features = [
        *(kind == generator.kind for generator in WIDE_GENERATORS),
        length(value),
        *map(
            count_matches,
            ["[0-9]", "[0-9]+", "[A-Za-z]", r"[(\[]", "-", r"\.", " ", ":", "::"],
        ),
        value.startswith("+"),
        F.ascii(_extract_digits(value)),
        _passes_luhn(value),
        value.rlike(r"(?:19|20)[0-9]{2}[ ./-]?[01][0-9][ ./-]?[0-3][0-9]\z"),
        value.rlike(r"\b(?:com|org|net|edu|gov|[a-z]{2})\z"),
    ]
    context_features = [
        coalesce(
            *(
                when(kind == generator.kind, is_preceded_by(generator.cues))
                for generator in WIDE_GENERATORS
            )
        ),
        is_preceded_by(_NON_PII_CUES),
        lead.rlike(r"[$€£#/=_]\z") | trail.rlike(rf"(?i)\A ?(?:[%€]|(?:{_UNITS})\b)"),
        lead.rlike(r"[0-9][.,:/-]\z") | trail.rlike(r"\A[.,:/-][0-9]"),
        lead.rlike(r"[0-9] \z") | trail.rlike(r"\A [0-9]"),
    ]
    return array(
        *(feature.cast("int") for feature in format_features + context_features)
    )


def _candidates_or_empty(condition: Column, candidates: Column) -> Column:
    return when(condition, candidates).otherwise(
        array().cast(f"array<struct<{_CANDIDATE_FIELDS}>>")
    )
