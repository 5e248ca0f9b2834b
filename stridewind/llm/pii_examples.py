"""Labelled training sentences for the PII model, for corpora without annotations.

All values are synthetic: random characters in the formats below. Each is embedded in a short sentence, with or
without context keywords. Non-PII numbers and codes with similar formats serve as negative examples.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    map_from_arrays,
    pmod,
    replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stridewind.llm.pii_candidates import is_card
from stridewind.llm.spans import let

# Each placeholder in a template is replaced with one random character. A trailing ? becomes a check digit.
PLACEHOLDERS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "!": "0123456789ABCDEF",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "&": string.ascii_letters,
    "*": string.ascii_letters + string.digits,
}

_PHONES = [
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0# ## ## ## ##",
    "0## #### ####",
    "0###/#######",
]
_HASHES = ["%" * 32, "%" * 40, "%" * 64, "!" * 40, "*" * 24, "*" * 32]
_CARDS = ["4###-####-####-####", "5### #### #### ####", "4############"]
_NO_KEYWORDS = [""]
_PREFIXES = ["", "^~~~ ~~ ", "~~~~~, ~~~ ", "~~~~.\n"]
_SUFFIXES = ["", ".", '" ~~', ", ~~~~", " ~~~ ~~~~~."]

# Each case is (PII kind or None for a negative example, possible leading context, value templates).
CASES = [
    (
        "phone",
        ["call ", "Phone: ", "Tel. ", "mobile number ", "fax ", "Telefon "],
        [*_PHONES, "###-####"],
    ),
    ("phone", _NO_KEYWORDS, _PHONES),
    ("card", ["card ", "Visa: ", "card number ", "tarjeta "], _CARDS),
    ("card", _NO_KEYWORDS, ["#" * 15 + "?", "3" + "#" * 13 + "?"]),
    (
        "national_id",
        ["SSN ", "ssn: ", "social security number ", "passport "],
        ["###-##-####", "#########"],
    ),
    ("national_id", _NO_KEYWORDS, ["###-##-####"]),
    (
        "iban",
        ["IBAN ", "account ", ""],
        ["DE## #### #### #### #### ##", "GB##^^^^##############", "ES" + "#" * 22],
    ),
    (
        "email",
        ["write to ", ""],
        [
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~##(at)~~~~.org",
            "~~~ (at) ~~~~ (dot) de",
        ],
    ),
    (
        "ip",
        ["from ", ""],
        [
            "2001:%%%:%%%%::%%%%",
            "2%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
            "fe80::%%%:%%%%:%%%%",
        ],
    ),
    (
        "secret",
        [
            'token = "',
            'TOKEN = "',
            "api_key: ",
            "password='",
            "Bearer ",
            "the secret is ",
        ],
        _HASHES,
    ),
    (
        "secret",
        ["password=", "password='", "passwd: ", 'token = "'],
        ["&" * 20, "&" * 24, "&" * 32, "~" * 24],
    ),
    ("secret", ["key=", ""], ["~~~_" + "*" * 36, "~~-" + "*" * 40, "^^^^" + "!" * 16]),
    (None, ["commit ", "sha256: ", 'checksum = "', "md5 ", "id=", ""], _HASHES[:4]),
    (
        None,
        ["order ", "Invoice no. ", "serial: ", "tracking ", "part "],
        [*_CARDS, "#########", "###-####", "#" * 12],
    ),
    (None, ["ISBN ", ""], ["978-#-###-#####-#", "978##########", "#-###-#####-#"]),
    (
        None,
        ["version ", "release ", "", ""],
        ["#.#", "##.##", "##.##.##", "#.#.####.###", "##.#.#####.#"],
    ),
    (
        None,
        ["on ", "call on ", ""],
        ["20##-0#-1#", "1#.0#.19##", "0#/2#/20##", "19##-20##", "1#:3#:0#", "20##"],
    ),
    (
        None,
        ["total ", "pages ", "card ", "key ", "", ""],
        ["##", "###", "#####", "###.##", "##-##", "###-###"],
    ),
    (
        None,
        _NO_KEYWORDS,
        [
            "## ###",
            "##.###.###",
            "### ### ###",
            "#" * 7,
            "#" * 9,
            "#" * 13,
            "##.######",
            "## ## ##",
        ],
    ),
    (
        None,
        ["the key to ", "", ""],
        ["~" * 20, "^" + "~" * 24, "^" * 22, "~~~~-~~~~~~-~~~-~~~~~-20##", "-" * 30],
    ),
    (
        None,
        _NO_KEYWORDS,
        [
            "~~~/~~~~~~/20##/~~~~~~_~~~~",
            "~~~^~~~~~^~~~~~^~~~~~#",
            "^^^^_^^^^^^^_^^^^^^^^",
        ],
    ),
    (None, _NO_KEYWORDS, ["~~~~ (at) ~~~", "#" * 16, "#" * 40, "~" * 90]),
    (
        None,
        _NO_KEYWORDS,
        [
            " ".join([cell] * count)
            for cell in ("#", "##", "19##")
            for count in (3, 8, 14, 40)
        ],
    ),
    (None, ["id ", ""], ["%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%", "^^## ^^^^ ^^^^"]),
]


def _seeded_index(size: Column | int, *salt: Column | str) -> Column:
    """Return an index below ``size``, determined only by the row id and the salt."""
    return pmod(xxhash64("id", *map(lit, salt)), lit(size)).cast("int")


def _seeded_choice(options: Column, salt: str) -> Column:
    return options[_seeded_index(F.size(options), salt)]


def _fill_template(template: Column, salt: str) -> Column:
    alphabets = map_from_arrays(
        lit(list(PLACEHOLDERS)), lit(list(PLACEHOLDERS.values()))
    )

    def fill_placeholder(char: Column, index: Column) -> Column:
        return coalesce(
            alphabets[char].substr(
                _seeded_index(length(alphabets[char]), salt, index) + 1, lit(1)
            ),
            char,
        )

    return array_join(transform(split(template, ""), fill_placeholder), "")


def _with_check_digit(value: Column) -> Column:
    candidates = transform(
        lit(list(string.digits)), lambda digit: replace(value, lit("?"), digit)
    )
    return when(value.endswith("?"), F.filter(candidates, is_card)[0]).otherwise(value)


def generate_synthetic_examples(
    spark: SparkSession, count: int, first: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ground-truth ``spans``, seeded only by row id. Ids start at ``first``."""
    cases = (
        struct(
            lit(kind).cast("string").alias("kind"),
            lit(keywords).alias("leads"),
            lit(formats).alias("formats"),
        )
        for kind, keywords, formats in CASES
    )
    sampled_cases = spark.range(first, first + count).withColumn(
        "case", _seeded_choice(array(*cases), "case")
    )
    prefixes = lit(_PREFIXES)
    suffixes = lit(_SUFFIXES)
    parts = sampled_cases.select(
        "case.kind",
        concat(
            _fill_template(_seeded_choice(prefixes, "opening"), "before"),
            _seeded_choice(col("case.leads"), "lead"),
        ).alias("before"),
        let(
            _fill_template(_seeded_choice(col("case.formats"), "format"), "value"),
            _with_check_digit,
        ).alias("value"),
        _fill_template(_seeded_choice(suffixes, "closing"), "after").alias("after"),
    )
    span = struct(
        "kind",
        length("before").alias("start"),
        (length("before") + length("value")).alias("end"),
    )
    spans = F.filter(array(span), lambda annotation: annotation["kind"].isNotNull())
    return parts.select(
        concat("before", "value", "after").alias("text"), spans.alias("spans")
    )
