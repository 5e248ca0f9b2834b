"""Strict number parsing and exact integer arithmetic.

A plain cast is both too permissive for sensor logs (it accepts ``1.5f``, ``0x1p3`` and ``NaN``) and too
strict (it rejects ``1_000``), so every token is matched against a regex before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, lit, regexp_substr, replace

DIGITS = "[0-9]++(?:_[0-9]++)*+"
WITH_DECIMAL_POINT = rf"(?:{DIGITS}\.(?:{DIGITS})?|\.{DIGITS})"
EXPONENT = f"(?:[eE][-+]?{DIGITS})"

_INTEGER = rf"^[-+]?{DIGITS}\z"
_DECIMAL = rf"^[-+]?(?:{WITH_DECIMAL_POINT}|{DIGITS}){EXPONENT}?\z"


def extract_number(token: Column, pattern: str, data_type: str) -> Column:
    """Cast the matching part of the token to ``data_type``; null if nothing matches or the value is out of range.

    A non-match is passed to the cast as null rather than an empty string, because a failing cast is very slow.
    """
    return replace(regexp_substr(token, lit(pattern)), lit("_")).try_cast(data_type)


def parse_strict_integer(token: Column, data_type: str) -> Column:
    """Parse the entire token as an ``int`` or ``bigint``; null if it is invalid or out of range."""
    return extract_number(token, _INTEGER, data_type)


def parse_strict_decimal(token: Column) -> Column:
    """Parse the entire token as a double; null if it is not a decimal number. Overflow gives infinity."""
    return extract_number(token, _DECIMAL, "double")


def any_infinite(*columns: str) -> Column:
    """Return whether any of the named double columns is infinite. Never null."""
    return expr(" OR ".join(f"abs({name}) <=> double('inf')" for name in columns))


def floor_divide(dividend: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Unlike ``floor(a / b)``, this is exact beyond 2**53."""
    dividend = col(dividend) if isinstance(dividend, str) else dividend
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "bigint"
    )
