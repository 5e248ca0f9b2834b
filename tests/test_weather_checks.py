"""Tests for data quality checks on the daily export, using synthetic errors and hand-computed expected results."""

from __future__ import annotations

import unicodedata
from datetime import date, timedelta

from stridewind.plans.weather import quality, temperature
from tests.comparing import assert_rows

NEW_YEAR = date(2024, 1, 1)


def test_reports_each_violated_rule_and_ignores_null_measures(spark):
    measures = [
        "tmed",
        "prec",
        "velmedia",
        "racha",
        "hrmedia",
        "sol",
        *quality.CHECKED_MEASURES,
    ]
    cases = [
        ({}, []),
        ({"tmin": 5, "tmed": 5, "tmax": 5, "prec": 0, "hrmedia": 100, "sol": 24}, []),
        (
            {"tmin": 9, "tmed": 7, "tmax": 5},
            ["minimum_above_maximum", "mean_outside_extremes"],
        ),
        ({"tmed": 7, "tmax": 5}, ["mean_outside_extremes"]),
        (
            {"presmin": 990, "presmax": 980, "velmedia": 4, "racha": 3},
            ["pressure_reversed", "wind_above_gust"],
        ),
        (
            {"prec": -1, "hrmedia": 101, "sol": 25},
            ["negative_rain", "humidity_out_of_range", "sunshine_out_of_range"],
        ),
    ]
    rows = [
        ("a", NEW_YEAR, row_no, *map(values.get, measures))
        for row_no, (values, _) in enumerate(cases)
    ]
    schema = "indicativo string, fecha date, row_no bigint, " + ", ".join(
        f"{name} int" for name in measures
    )
    violations = quality.find_rule_violations(spark.createDataFrame(rows, schema))
    expected = [
        (row_no, rule) for row_no, (_, rules) in enumerate(cases) for rule in rules
    ]
    assert_rows(violations.select("row_no", "rule"), expected)


def test_canonical_spelling_match_ignores_case_and_accents(spark):
    decomposed = unicodedata.normalize("NFD", "LEÓN")
    cells = [
        (name,) for name in ("LEÓN", " LEÓN", "Leon", decomposed, "LUGO", "-", None)
    ]
    spellings = quality.map_canonical_spellings(
        spark.createDataFrame(cells, "provincia string")
    )
    assert_rows(
        spellings,
        [
            ("LEÓN", 2, "LEÓN"),
            ("Leon", 1, "LEÓN"),
            (decomposed, 1, "LEÓN"),
            ("LUGO", 1, "LUGO"),
        ],
    )


def test_hot_spell_requires_consecutive_days_with_plausible_readings(spark):
    tmax_by_day = {
        10: 35.0,
        11: 38.0,
        12: 36.0,
        30: 35.0,
        31: 35.0,
        32: 999.0,
        33: 35.0,
    }
    rows = [
        ("a", NEW_YEAR + timedelta(days=day), tmax_by_day.get(day, 20.0))
        for day in range(100)
    ]
    spells = temperature.hot_spells(
        spark.createDataFrame(rows, "indicativo string, fecha date, tmax double")
    )
    assert_rows(spells, [("a", date(2024, 1, 11), date(2024, 1, 13), 3, 38.0)])
