"""Lenient parsing of weather export cells: an invalid cell becomes null and its row is kept.

A single regex match per cell trims whitespace, detects null markers and extracts the value. That keeps the
generated code for a whole row small enough for the JVM to compile.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, nullif, regexp_extract, replace, when

from stridewind.functions.numbers import DIGITS, EXPONENT
from stridewind.functions.text import PADDING

# Placeholders that exports use for missing values, matched case-insensitively.
NULL_MARKERS = ("null", "none", "nan", "-", "varias")

_CELL_END = rf"(?={PADDING}\z)"
# An exponent is only recognised after a decimal comma or point, so "1e3" falls back to its prefix, 1.
_FULL_NUMBER = f"[-+]?+(?:{DIGITS}(?:[.,](?:{DIGITS})?{EXPONENT}?)?|[.,]{DIGITS}{EXPONENT}?){_CELL_END}"
_NUMERIC_PREFIX = "[-+]?[0-9]*[.,]?[0-9]+"
_ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}" + _CELL_END
_NON_BLANK_TEXT = r"(?s:.*)\P{IsWhite_Space}"


def _build_marker_pattern(markers: Sequence[str]) -> str:
    return f"(?i:{'|'.join(map(re.escape, markers))}){_CELL_END}"


def parse_cell(
    cell: Column | str, data_type: str, null_markers: Sequence[str] = NULL_MARKERS
) -> Column:
    """Parse the trimmed cell as a ``string``, ``date``, ``int`` or ``double``; null if missing or invalid.

    A number may have a decimal comma, and falls back to its numeric prefix (``12,5 mm`` is 12.5).
    Integers are truncated toward zero, and a number that overflows its type is null.
    """
    pattern = {"string": _NON_BLANK_TEXT, "date": _ISO_DATE}.get(
        data_type, f"{_FULL_NUMBER}|{_NUMERIC_PREFIX}"
    )
    text = nullif(
        regexp_extract(
            cell, f"^{PADDING}(?!{_build_marker_pattern(null_markers)})({pattern})", 1
        ),
        lit(""),
    )
    if data_type in ("string", "date"):
        return text.try_cast(data_type)
    number = replace(replace(text, lit(","), lit(".")), lit("_")).try_cast("double")
    # Modulo infinity leaves a finite number unchanged and turns an overflow into NaN.
    return nanvl(number % float("inf"), lit(None)).try_cast(data_type)


def classify_numeric_cell(cell: Column) -> Column:
    """Classify a numeric cell as missing, marked (null marker), whole, salvaged (numeric prefix) or unreadable."""

    def starts_with(pattern: str) -> Column:
        return cell.rlike(f"^{PADDING}{pattern}")

    return (
        when(starts_with(_FULL_NUMBER), "whole")
        .when(cell.isNull() | starts_with(_CELL_END), "missing")
        .when(starts_with(_build_marker_pattern(NULL_MARKERS)), "marked")
        .when(starts_with(_NUMERIC_PREFIX), "salvaged")
        .otherwise("unreadable")
    )
