"""Queries that run the corpus operators with production settings on full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from stridewind.llm.decontamination import find_contamination
from stridewind.llm.mixing import MixConfig, plan_mix
from stridewind.llm.near_duplicates import near_duplicate_groups
from stridewind.llm.pii import find_pii
from stridewind.llm.pii_candidates import CERTAIN_KINDS
from stridewind.llm.quality import evaluate_quality
from stridewind.llm.repeated_passages import remove_repeated_passages
from stridewind.llm.suffix_tree import fit_suffix_tree, score_texts
from stridewind.llm.token_counts import count_tokens
from stridewind.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, is_likely_spam
from stridewind.storage import escape_glob

SOURCE_RECIPE = MixConfig(weights=(5, 2, 1), volume=1.0, max_epochs=3)
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table_name}.parquet"))


def _format_spans(spans: Column | str, *label_fields: str) -> Column:
    """Format spans as a string such as ``3:8,12:20``, prefixing each with its ``label_fields`` if given."""
    formatted = transform(
        spans,
        lambda span: concat_ws(
            ":", *(span[field] for field in (*label_fields, "start", "end"))
        ),
    )
    return array_join(formatted, ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the format-validated ones."""
    docs_with_pii = find_pii(read_corpus_table(spark, data_dir, "documents"))
    validated_spans = F.filter("pii", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(validated_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(_format_spans(validated_spans, "kind"), 256).alias("base_sha256")
    return docs_with_pii.select(
        "doc_id",
        *map(count_spans, CERTAIN_KINDS),
        digest,
        _format_spans("pii", "kind").alias("spans"),
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree fitted on six sevenths of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scores = score_texts(docs, fit_suffix_tree(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    return count_tokens(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count, spans and matched items."""
    contamination = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _format_spans("passages").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with sources weighted 5, 2 and 1 in turn."""
    return plan_mix(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_RECIPE
    ).usage()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and perplexity, and whether it passes the quality filter."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, by rule or by the content of pages sharing its path template."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        is_likely_spam(col("html")),
        URL_RULES,
    )


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus from each document, and report the removed spans."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_chars = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return cleaned.select(
        "doc_id",
        "text",
        removed_chars.alias("removed_chars"),
        _format_spans("removed").alias("removed_spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, and whether it is kept as the representative."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
