"""Tests for resuming a staged pipeline after a failure and detecting changed input."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from stridewind.llm.queries import read_corpus_table
from stridewind.llm.stages import run_stages
from stridewind.storage import exists, materialize_step
from tests.comparing import assert_rows


def test_failed_run_resumes_after_completed_stages_and_cleans_up_temp_files(
    spark, docs, corpus_dir, tmp_path
):
    temp_files_per_call = []

    def first_stage(spark, df, data_dir):
        materialized_df = materialize_step(
            df.filter("doc_id IN (1, 2)").select("doc_id")
        )
        temp_files_per_call.append(materialized_df.inputFiles())
        return materialized_df

    def build_stages(divisor: int):
        return [
            ("first", first_stage),
            (
                "second",
                lambda spark, df, data_dir: df.selectExpr(f"doc_id / {divisor} AS x"),
            ),
        ]

    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        run_stages(docs, corpus_dir, build_stages(0), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["first"]
    assert_rows(
        run_stages(docs, corpus_dir, build_stages(2), str(tmp_path)), [(0.5,), (1.0,)]
    )
    (files,) = temp_files_per_call
    assert files and not any(exists(spark, path) for path in files)


def test_resuming_with_different_input_raises(
    spark, docs, corpus_dir, empty_dir, tmp_path
):
    stages = [("ids", lambda spark, df, data_dir: df.select("doc_id"))]
    assert run_stages(
        read_corpus_table(spark, empty_dir, "documents"),
        empty_dir,
        stages,
        str(tmp_path),
    ).isEmpty()
    with pytest.raises(ValueError, match="other input"):
        run_stages(docs, corpus_dir, stages, str(tmp_path))
