"""Test line deduplication against a sequential set-based reference, and removal of duplicate passages within lines."""

from __future__ import annotations

import re

from pyspark.sql.functions import col

from stridewind.llm import queries
from stridewind.llm.repeated_passages import (
    PARAGRAPHS,
    SegmentationConfig,
    remove_repeated_passages,
)
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import DOCS, Doc, generate_prose, tokenize, write_corpus


def test_keeps_first_occurrence_of_each_line_and_reports_original_offsets(docs):
    seen, expected_texts = set(), {}
    for doc in sorted(set(DOCS), key=lambda doc: (doc.doc_id is None, doc.doc_id or 0)):
        marked_lines = []
        for line in re.findall(r"[^\n]*\n?", doc.text or ""):
            normalized = tuple(tokenize(line.lower()))
            marked_lines.append("\b" if normalized and normalized in seen else line)
            seen.add(normalized)
        expected_texts[doc] = doc.text and re.sub(
            "\b(\\s*\b)*", "", "".join(marked_lines)
        )
    actual = remove_repeated_passages(
        docs.withColumn("original", col("text")),
        SegmentationConfig(wrap_words=0, min_words=1),
    )
    rows = collect_rows(
        actual.select("doc_id", "text", "repeats", "original", "removed")
    )
    assert_rows(
        [row[:3] for row in rows],
        [(doc.doc_id, expected_texts[doc], "repeats") for doc in DOCS],
    )
    for _, text, _, original, removed_spans in rows:
        for span in reversed(removed_spans):
            original = original[: span["start"]] + original[span["end"] :]
        assert original == text


def test_removes_inline_duplicate_passages_and_keeps_shared_heading(spark, tmp_path):
    def make_line(seed: int, size: int) -> str:
        return generate_prose(seed, size).replace("\n", " ")

    lines = (
        f"{make_line(n, 30 + n)} {make_line(1000 + n // 2, 51)} {make_line(500 + n, 30)}"
        for n in range(60)
    )
    docs = [Doc(i, f"A heading for all\n{line}") for i, line in enumerate(lines)]
    actual = {
        row.doc_id: row
        for row in queries.line_deduplication(
            spark, write_corpus(tmp_path, docs)
        ).collect()
    }
    for first, second in zip(docs[::2], docs[1::2]):
        assert (actual[first.doc_id].text, actual[first.doc_id].removed_spans) == (
            first.text,
            "",
        )
        start, end = map(int, actual[second.doc_id].removed_spans.split(":"))
        assert (
            second.text[start:end].strip() in first.text
            and len(tokenize(second.text[start:end])) >= 20
        )
        assert actual[second.doc_id][1:3] == (
            second.text[:start] + second.text[end:],
            end - start,
        )


def test_rank_determines_which_duplicate_paragraph_is_kept(spark):
    rows = [(1, "É a\nb\n\nown\nb", 2), (2, "é  A b", 1), (3, "é a b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank int")
    actual = remove_repeated_passages(
        docs, SegmentationConfig(PARAGRAPHS, wrap_words=0, min_words=1), col("rank")
    )
    assert_rows(
        actual.select("doc_id", "text"), [(1, "own\nb"), (2, "é  A b"), (3, "")]
    )


def test_empty_corpus_returns_no_rows(spark, empty_dir):
    assert queries.line_deduplication(spark, empty_dir).collect() == []
