"""Test PII detection against reference regexes and held-out examples. All values are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from pyspark.sql.functions import avg, size

from stridewind.llm import queries
from stridewind.llm.pii import MAX_EXAMPLES, calibrate, find_pii, redact_pii
from stridewind.llm.pii_examples import generate_synthetic_examples
from tests.comparing import assert_rows, physical_plan, collect_rows
from tests.llm.corpus import DOCS, Doc, write_corpus


def _digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_card(value: str) -> bool:
    digits = _digits(value)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PII_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", _is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(_digits(value)) <= 15,
    ),
]


def _expected_pii_summary(text: str) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, is_valid) in enumerate(PII_RULES)
        if rule_index or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    counts = (
        sum(span[1] == rule_index for span in spans)
        for rule_index in range(len(PII_RULES))
    )
    return *counts, sha256(",".join(span[2] for span in spans).encode()).hexdigest()


def test_rule_based_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a@b.example",
        "1.2.3.4",
        "0255.00.1.256",
        "4111 1111 1111 1111",
        "+1 (555) 555-0100",
        "+378282246310005",
    ]
    fragments += list("@@..--++  079a_😀é\n(")
    docs = DOCS + [
        Doc(200 + i, "".join(rng.choices(fragments, k=25))) for i in range(300)
    ]
    actual = queries.personal_data(spark, write_corpus(tmp_path, docs))
    assert not re.search("Exchange|Python|Arrow|Pandas", physical_plan(actual))
    rows = collect_rows(actual)
    assert_rows(
        [row[:-1] for row in rows],
        [(doc.doc_id, *_expected_pii_summary(doc.text or "")) for doc in docs],
    )
    assert all(row[-1].count(":") >= 2 * sum(row[1:5]) for row in rows)
    assert {row[0] for row in rows if row[-1] and row[0] < 200} == {107, 111}


def test_redaction_uses_context_and_merges_overlapping_spans(spark, tmp_path):
    hex_string = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    cases = {
        f'set token = "{hex_string}" now': 'set token = "[SECRET]" now',
        "Please call 202-555-0143, or write to jo [at] mail [dot] org.": "Please call [PHONE], or write to [EMAIL].",
        "\ufeff😀 +1 (555) 555-0100\ufeff é 1.2.3.4@b.example": "\ufeff😀 [PHONE]\ufeff é [EMAIL]",
        "a@b.example " * 2_000: "[EMAIL] " * 2_000,
    }
    cases |= {
        text: text
        for text in (
            f"see commit {hex_string}",
            "CC BY-NC 4.0. on 2021-03-14, pages 12-19",
            "",
            None,
        )
    }
    data_dir = write_corpus(tmp_path, [Doc(*case) for case in enumerate(cases)])
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    redacted = redact_pii(docs)
    assert redacted.columns == docs.columns
    assert_rows(
        redacted.select("doc_id", "text", "pii"),
        [(*case, "pii") for case in enumerate(cases.values())],
    )


def test_detects_alphabetic_secret_in_text_without_digits(spark):
    # The secret is synthetic test data.
    text = "password='QwErTzUiOpAsDfGhJkLyXcVb'"
    long_word = "the Donaudampfschifffahrtsgesellschaft"
    cases = {
        text: "password='[SECRET]'",
        f"{text} 7": "password='[SECRET]' 7",
        long_word: long_word,
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    assert_rows(redact_pii(docs), enumerate(cases.values()))


def test_classifier_is_accurate_on_held_out_examples(spark):
    held_out_df = generate_synthetic_examples(spark, 1_000, first=MAX_EXAMPLES)
    is_correct = (size("pii") > 0) == (size("spans") > 0)
    assert find_pii(held_out_df).agg(avg(is_correct.cast("int"))).first()[0] >= 0.96


def test_calibration_weighs_false_negatives_against_false_positives(spark):
    rows = [
        ("phone", 0.9, True),
        ("phone", 0.7, False),
        ("phone", 0.5, True),
        ("phone", 0.25, False),
    ]
    rows += [("ip", 0.8, False)]
    scored_df = spark.createDataFrame(
        rows, "kind string, probability double, label boolean"
    )
    assert calibrate(scored_df, miss_cost=2.0) == {"phone": 0.375, "ip": 1.0}


def test_empty_corpus_returns_no_rows(spark, empty_dir):
    assert queries.personal_data(spark, empty_dir).isEmpty()
