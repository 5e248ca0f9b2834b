"""A small test corpus with edge cases. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# These names deliberately collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "found",
    "pii",
    "size",
    "kept",
    "use",
    "repeats",
    "unwanted",
    "n_tokens",
    "span",
    "slot",
]
SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sa", "vé", "dor", "pi", "ne"]


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def tokenize(
    text: str | None, lower: bool = False, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(
        pattern, (text or "").encode().lower().decode() if lower else text or ""
    )


def generate_prose(seed: int, num_words: int) -> str:
    """Generate deterministic sentences from stop words and random pseudowords."""
    rng = random.Random(seed)
    words = []
    is_sentence_start = True
    for _ in range(num_words):
        pseudoword = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 5)))
        word = (
            rng.choice(["the", "of", "and", "to", "in", "a"])
            if rng.random() < 0.3
            else pseudoword
        )
        punctuation = rng.choices(["", ",", ".", ".\n"], [85, 6, 6, 3])[0]
        words.append((word.capitalize() if is_sentence_start else word) + punctuation)
        is_sentence_start = punctuation.startswith(".")
    return " ".join(words).replace("\n ", "\n")


BENCHMARK = [
    (1, generate_prose(900, 30)),
    (10, "Quid est VERITAS?"),
    (2, "quid est veritas"),
    (2, "quid est veritas"),
    (None, "nameless item"),
    (3, None),
    (4, " ?! "),
    (5, "ÉCOLE"),
]
EDGE_CASE_DOCS = [
    Doc(100, None),
    Doc(101, ""),
    Doc(102, " \t\n\r\x0b\x0c", source="blank"),
    Doc(103, "Two Words", None, None),
    Doc(104, "two  WORDS"),
    Doc(105, generate_prose(105, 40_000), source="books"),
    Doc(106, "x" * 60_000 + " " + "1 " * 20_000),
    Doc(
        107,
        "\ufeff😀 É\u00a0é \x00 İ ÉCOLE école, quid-est_VERITAS a@b.example 😀\ufeff nameless item",
    ),
    Doc(
        108,
        "same line\nsame line\n\n\n  \n  \nSame line\n"
        + "one two three four five six seven eight # " * 4,
    ),
    Doc(109, generate_prose(109, 80), None, None),
    Doc(110, f"{generate_prose(110, 60)} {BENCHMARK[0][1]} {generate_prose(111, 60)}"),
    Doc(
        111, f"{generate_prose(112, 70)} jo.doe@mail.example {generate_prose(113, 70)}"
    ),
    *[Doc(112, generate_prose(114, 90), source="news")] * 3,
    Doc(113, generate_prose(115, 90)),
    Doc(113, generate_prose(116, 90)),
    Doc(114, generate_prose(0, 150) + " indeed."),
    Doc(-5, generate_prose(1, 150)),
    Doc(None, generate_prose(117, 90)),
    Doc(None, None, None, None),
]
DOCS = [
    Doc(
        doc_id, generate_prose(doc_id, 150), source=["web", "news", "Ωmega"][doc_id % 3]
    )
    for doc_id in range(40)
] + EDGE_CASE_DOCS


def write_corpus(
    folder: Path, docs: list[Doc], benchmark: list[tuple] = BENCHMARK
) -> str:
    """Write the ``documents`` and ``benchmark`` tables as Parquet and return the directory path."""
    doc_types = [
        pa.int64(),
        pa.string(),
        pa.string(),
        pa.string(),
        pa.int64(),
        *[pa.string()] * len(CONFLICTING_COLUMNS),
    ]
    doc_columns = COLUMNS + CONFLICTING_COLUMNS
    doc_rows = [
        (*doc, None if doc.text is None else len(doc.text), *CONFLICTING_COLUMNS)
        for doc in docs
    ]
    tables = {
        "documents": (doc_rows, doc_columns, doc_types),
        "benchmark": (benchmark, ["item_id", "text"], doc_types[:2]),
    }
    for name, (rows, columns, types) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(zip(columns, types))
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
