"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``benchmark`` tables. All stages but the last preserve their input columns. Each stage's output is written to
shared storage, so losing an executor recomputes at most one stage.

``python corpus_pipeline.py TABLES WORK`` writes the stage outputs to ``WORK``. Rerunning with the same directory
resumes after the last completed stage.

Every stage handles nulls in any column, texts of any length, duplicate rows, extra columns and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stridewind.llm.decontamination import drop_contaminated
from stridewind.llm.mixing import mix_documents
from stridewind.llm.near_duplicates import drop_near_duplicates
from stridewind.llm.pii import redact_pii
from stridewind.llm.quality import drop_low_quality
from stridewind.llm.queries import SOURCE_RECIPE, read_corpus_table
from stridewind.llm.stages import run_stages
from stridewind.session import build_session
from stridewind.storage import new_run_path, escape_glob


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and implausible texts. Duplicate rows are kept or dropped together."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Rows with no id or no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that contain a benchmark passage.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return _with_char_count(redact_pii(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the training mix.

    Texts with no words are dropped, and duplicate rows count once.
    """
    return _with_char_count(mix_documents(docs, SOURCE_RECIPE))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("source_mix", mix),
]


def run_pipeline(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, skipping stages whose output is already in ``work_dir``."""
    return run_stages(
        read_corpus_table(spark, sf_dir, "documents"), sf_dir, STAGES, work_dir
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    return run_pipeline(spark, sf_dir, new_run_path(spark, "corpus"))


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("work", help="the folder that gets one table for each stage")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    run_pipeline(spark, args.tables, args.work)
    for name, _ in STAGES:
        print(name, spark.read.parquet(escape_glob(f"{args.work}/{name}")).count())


if __name__ == "__main__":
    main()
