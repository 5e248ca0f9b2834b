"""Run a checkpointed pipeline, so that an interrupted run resumes after its last completed stage."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from stridewind import storage

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_LINEAGE_MARKER = "_origin"


def _origin(docs: DataFrame) -> str:
    return sha256("\n".join(sorted(docs.inputFiles())).encode()).hexdigest()


def _write_stage(
    docs: DataFrame, data_dir: str, stage: Stage, work_dir: str, name: str
) -> None:
    """Write a stage's output atomically. Its intermediate tables are cleaned up on success or failure."""
    spark = docs.sparkSession
    staged_output = storage.StagedFolder(spark, work_dir)
    try:
        with storage.scratch_space(spark):
            stage(spark, docs, data_dir).write.parquet(staged_output.path)
        staged_output.add_note(_LINEAGE_MARKER, _origin(docs))
        staged_output.commit(name)
    except BaseException:
        staged_output.remove()
        raise


def run_stages(
    docs: DataFrame, data_dir: str, stages: Sequence[tuple[str, Stage]], work_dir: str
) -> DataFrame:
    """Write each stage's output to ``work_dir/<name>``, pass it to the next stage, and return the final output.

    Existing output is reused, but raises ``ValueError`` if it was built from different input files. Only file
    names are compared, so use a new ``work_dir`` after overwriting an input file or changing a stage.
    """
    spark = docs.sparkSession
    for name, stage in stages:
        path = f"{work_dir}/{name}"
        if not storage.exists(spark, path):
            _write_stage(docs, data_dir, stage, work_dir, name)
        elif storage.read_text_file(spark, f"{path}/{_LINEAGE_MARKER}") != _origin(
            docs
        ):
            raise ValueError(f"{path} was made from other input; use a new folder")
        docs = spark.read.parquet(storage.escape_glob(path))
    return docs
