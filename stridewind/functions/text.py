"""Whitespace trimming and CSV splitting for raw text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, lit, regexp_extract_all, replace

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"

# Matches zero or more Unicode whitespace characters.
PADDING = r"\p{IsWhite_Space}*+"


def strip(text: Column | str) -> Column:
    """Remove Unicode whitespace from both ends; ``trim`` alone would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def split_csv_record(line: Column | str, delimiter: str = ",") -> Column:
    """Split a CSV record on unquoted delimiters, and remove each cell's enclosing quotes.

    Inner quotes stay escaped (doubled), so that :func:`undouble_quotes` runs only on the cells that are used.
    """
    if len(delimiter) != 1 or delimiter == '"':
        raise ValueError(f"not a CSV delimiter: {delimiter!r}")
    # Possessive quantifiers prevent backtracking on long cells.
    quoted = '(?<=")(?:[^"]++|"")*+'
    unquoted = f"[^{re.escape(delimiter)}]*+"
    cell = f'{re.escape(delimiter)}"?+({quoted}|{unquoted}){unquoted}'
    return regexp_extract_all(concat(lit(delimiter), line), lit(cell), 1)


def undouble_quotes(cell: Column) -> Column:
    """Unescape the doubled quotes in a cell returned by :func:`split_csv_record`."""
    return replace(cell, lit('""'), lit('"'))
