"""Fuzz tests that check thousands of randomly mutated synthetic lines, cells and payloads against reference parsers."""

from __future__ import annotations

import json
import math
import random

import pytest
from pyspark.sql.functions import col

from stridewind import schemas
from stridewind.functions import payloads
from stridewind.plans.ingest import queries, sql
from stridewind.sources.feeds import MOTION_FEED
from tests.awkward_tables import HARD_SPACE, LINE_SEPARATOR, START, write_table
from tests.comparing import assert_matches_sql, assert_rows

NUMBER_PARTS = [*"00119_.,;eE+- \tfx", HARD_SPACE, LINE_SEPARATOR, "9" * 10]
JSON_PARTS = [*"00199.,:eE+- \t\n\"'\\[]{}", "9" * 10, "null", "NaN"]
INTEGER_BITS = {"int": 32, "bigint": 64}


def _generate_mutations(
    seed_inputs: list[str], tokens: list[str], count: int = 6_000
) -> list[str]:
    """Return distinct variants of the seed inputs, each with up to three deletions, substitutions or insertions."""
    rng = random.Random(11)
    mutations = set()
    for _ in range(count):
        text = rng.choice(seed_inputs)
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos] + rng.choice(["", *tokens]) + text[pos + rng.randint(0, 1) :]
            )
        mutations.add(text)
    return sorted(mutations)


@pytest.fixture(scope="module")
def mutated_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("mutated")
    lines = _generate_mutations(
        ["16,A,250,-0.36,8.79,1.05;", "7,,1,1e3,.5,5."], NUMBER_PARTS
    )
    cells = _generate_mutations(
        ["12,5", "-3", "1,5e3", "1_000", "nan", "-", ""], NUMBER_PARTS
    )
    write_table(
        output_dir,
        "motion_log_lines",
        [("raw/phone/gyro/a.txt", *line) for line in enumerate(lines, 1)],
    )
    write_table(
        output_dir,
        "weather_daily_cells",
        [(i, *[cell] * 17) for i, cell in enumerate(cells)],
    )
    return str(output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "motion_jsonl",
        "motion_line_rejects",
        "weather_clean_cells",
        "weather_cell_quality",
    ],
)
def test_mutated_text_parsing_matches_reference_sql(spark, mutated_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, mutated_dir),
        getattr(sql, name.upper()),
        mutated_dir,
    )


def _has_type(value: object, dtype: str) -> bool:
    if value is None or dtype == "string":
        return True
    if dtype == "double":
        return type(value) in (int, float) and math.isfinite(value)
    return type(value) is int and -(2 ** (INTEGER_BITS[dtype] - 1)) <= value < 2 ** (
        INTEGER_BITS[dtype] - 1
    )


def _expected_error(payload: str) -> str | None:
    """Return the reject reason, if any, using Python's JSON parser. NaN is rejected and trailing text is ignored."""
    try:
        record, _ = json.JSONDecoder(parse_constant=int).raw_decode(
            payload.lstrip(" \t\r\n")
        )
    except ValueError:
        return "not_object"
    if not isinstance(record, dict):
        return "not_object"
    matches_schema = all(
        _has_type(record.get(name), dtype)
        for name, dtype in schemas.MOTION_FIELDS.items()
    )
    return None if matches_schema else "bad_field"


def test_mutated_payloads_are_decoded_or_quarantined_with_correct_reason(spark):
    record = dict(
        zip(
            schemas.MOTION_FIELDS,
            ["a", 214748364, None, 922337203685477580, -0.36, 8, 1.05],
        )
    )
    texts = _generate_mutations(
        [json.dumps(record), json.dumps(record, separators=(",", ":"))], JSON_PARTS
    )
    messages_df = spark.createDataFrame(
        [(i, START, text) for i, text in enumerate(texts)], schemas.MESSAGES
    )
    errors = {text: _expected_error(text) for text in texts}
    assert_rows(
        MOTION_FEED.rejects(messages_df).select("payload", "reason"),
        [row for row in errors.items() if row[1]],
    )
    assert_rows(
        MOTION_FEED.decode(messages_df).select("payload"),
        [(text,) for text in texts if not errors[text]],
    )
    assert (
        messages_df.filter(
            payloads.matches_schema_fast(col("payload"), schemas.MOTION_FIELDS)
        ).count()
        > 50
    )
