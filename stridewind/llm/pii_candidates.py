"""High-recall patterns that generate candidate PII spans, and the features used to classify them.

All logic uses row-level built-in expressions. The patterns are possessive or anchored, so matching is
linear in the text length and a long run of digits cannot overflow the stack.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    contains,
    element_at,
    exists,
    flatten,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from stridewind.llm.spans import let, prefix_scan

CONTEXT_CHARS = 32


def _keep_characters(value: Column, char_class: str) -> Column:
    return regexp_replace(value, f"[^{char_class}]+", "")


def _count(value: Column, char_class: str) -> Column:
    return length(_keep_characters(value, char_class))


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def is_card(value: Column) -> Column:
    """Check whether the value has 14 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(split(reverse(_keep_characters(value, "0-9")), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(_count(value, "0-9").between(14, 19), checksum % 10 == 0).otherwise(
        False
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost, non-overlapping matches of a pattern.

    Every match contains one of the ``triggers``, so texts without any are skipped. A generator with no
    triggers searches every text. ``certain`` checks whether the format alone identifies a match as PII.
    """

    kind: str
    pattern: str
    triggers: tuple[str, ...]
    certain: Callable[[Column], Column] = lambda _: lit(False)


_DIGITS = tuple("0123456789")

GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
        lambda _: lit(True),
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _DIGITS, _is_ipv4_address
    ),
    CandidateGenerator("card", r"[0-9](?:[\x20-]?[0-9])++", _DIGITS, is_card),
    CandidateGenerator(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        ("+",),
        lambda value: _count(value, "0-9").between(10, 15),
    ),
    CandidateGenerator(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+",
        ("[at]", "(at)"),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::{1,2}+[0-9A-Fa-f]{1,4}+){2,7}+(?!\w)",
        (":",),
    ),
    CandidateGenerator("card", r"[0-9](?<!\w.)[0-9]{12,18}+(?!\w)", _DIGITS),
    CandidateGenerator(
        "phone",
        r"[(0-9](?<![\w+].)[0-9]{1,4}+(?:(?:\) ?|[ ./-])[0-9]{2,8}+){1,4}+(?!\w)",
        _DIGITS,
    ),
    CandidateGenerator(
        "national_id", r"[0-9](?<!\w.)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?!\w)", _DIGITS
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?(?!\w)",
        _DIGITS,
    ),
    CandidateGenerator("secret", r"(?<![\w+/-])[\w+/-]{20,}+={0,2}", ()),
)
CERTAIN_KINDS = ("email", "ip", "card", "phone")

# Keywords that precede PII, grouped by kind. The last group indicates a non-PII number or code.
CONTEXT_KEYWORDS = (
    "call|phone|tel|telefon|teléfono|téléphone|mobile|cell|fax|whatsapp",
    "card|visa|mastercard|amex|karte|carte|tarjeta|iban|account|konto",
    "ssn|social security|taxpayer|passport",
    "token|secret|key|password|passwd|bearer|credentials?",
    "order|invoice|isbn|serial|sku|part|ticket|tracking|version|release|commit|sha|md5|checksum|total|pages|id",
)


def _extract_features(
    generator_index: Column, value: Column, before: Column, after: Column
) -> Column:
    """Build a numeric feature vector from the generator index, the value's format and its context."""
    groups = split(value, "[^A-Za-z0-9]+")
    char_classes = (
        "0-9",
        "a-z",
        "A-Z",
        "g-zG-Z",
        r"\x20",
        ".",
        r"\-",
        "/",
        ":",
        r"(\[",
    )
    format_features = [
        is_card(value),
        length(value),
        *(_count(value, char_class) for char_class in char_classes),
        size(groups),
    ]
    format_features += [length(element_at(groups, index)) for index in (1, -1)]
    format_features += [
        value.rlike(pattern)
        for pattern in ("^0", "^[3-6]", r"^(19|20)\d\d\b|\b(19|20)\d\d$")
    ]
    context_features = [
        lower(before).rlike(rf"(?<![a-z])(?:{keywords})(?![a-z])")
        for keywords in CONTEXT_KEYWORDS
    ]
    context_features += [
        before.rlike(r"""[=:]\s*["']?$"""),
        before.rlike(r"[\w+][.,:/()-]?$"),
        after.rlike(r"^[.,:/)-]?\w"),
    ]
    return array(
        *(
            feature.cast("double")
            for feature in [generator_index, *format_features, *context_features]
        )
    )


def _match_candidates(
    generator_index: int, generator: CandidateGenerator, text: Column
) -> Column:
    """Extract one generator's candidates. Gaps and matches alternate, so their cumulative length gives the offsets."""

    def build_candidates(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_candidate(value: Column, index: Column) -> Column:
            before = right(gaps[index], lit(CONTEXT_CHARS))
            after = left(gaps[index + 1], lit(CONTEXT_CHARS))
            return struct(
                (ends[index] - length(value)).alias("start"),
                lit(generator_index).alias("generator"),
                ends[index].alias("end"),
                lit(generator.kind).alias("kind"),
                generator.certain(value).alias("certain"),
                array(value, before, after).alias("setting"),
            )

        return transform(matches, build_candidate)

    def locate_matches(matches: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(
                matches, lambda value, index: length(gaps[index]) + length(value)
            ),
            add,
        )
        return let(ends, lambda bound_ends: build_candidates(matches, gaps, bound_ends))

    def locate_if_matched(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(
                split(text, generator.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        )

    return let(regexp_extract_all(text, lit(generator.pattern), 0), locate_if_matched)


def _match_candidates_if_triggered(triggers: tuple[str, ...], text: Column) -> Column:
    candidate_arrays = (
        _match_candidates(*entry, text)
        for entry in enumerate(GENERATORS)
        if entry[1].triggers == triggers
    )
    has_trigger = exists(lit(list(triggers)), lambda trigger: contains(text, trigger))
    candidates = flatten(array_compact(array(*candidate_arrays)))
    return when(has_trigger, candidates) if triggers else candidates


def find_candidates(text: Column) -> Column:
    """Return the candidate spans from all generators, sorted by ``start`` and then ``generator``.

    Each span also has ``end``, ``kind``, ``features`` and ``certain``. Spans may overlap. Null text has no spans.
    """

    def with_features(span: Column) -> Column:
        features = _extract_features(
            span["generator"], *(span["setting"][index] for index in range(3))
        )
        return span.withField("features", features).dropFields("setting")

    trigger_sets = dict.fromkeys(generator.triggers for generator in GENERATORS)
    candidate_arrays = array(
        *(_match_candidates_if_triggered(triggers, text) for triggers in trigger_sets)
    )
    return transform(
        sort_array(flatten(array_compact(candidate_arrays))), with_features
    )
