"""Utilities for the cluster's shared file system and for materializing DataFrames to truncate lineage.

All operations use the Hadoop FileSystem API, so paths may use any scheme that Spark supports.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_path: ContextVar[str | None] = ContextVar("scratch_path", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of a path, matching how Spark reports file paths."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        _resolve_hadoop_path(spark, file_system.makeQualified(hadoop_path).toString())[
            1
        ]
        .toUri()
        .toString()
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents, unless they exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding those that Spark treats as hidden."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_hidden_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the hidden files and folders that Spark's readers skip, excluding empty files."""
    file_system = _resolve_hadoop_path(spark, path)[0]
    hidden_paths = []
    parent_glob = escape_glob(path)
    while len(
        file_system.globStatus(_resolve_hadoop_path(spark, parent_glob)[1]) or ()
    ):
        statuses = (
            file_system.globStatus(
                _resolve_hadoop_path(spark, f"{parent_glob}/[_.]*")[1]
            )
            or ()
        )
        hidden_paths += [
            status.getPath().toString()
            for status in statuses
            if status.isDirectory() or status.getLen()
        ]
        parent_glob += "/*"
    return hidden_paths


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


class StagedFolder:
    """A folder that is written under a hidden staging name and committed atomically by renaming it.

    All deletes in the library go through this class, so a process can only delete data that it created.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._parent = parent
        self.path = f"{parent}/_incoming-{uuid.uuid4().hex}"

    def add_note(self, name: str, text: str) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(
            self._spark, f"{self.path}/{name}"
        )
        with closing(file_system.create(hadoop_path, False)) as stream:
            stream.write(text.encode())

    def commit(self, name: str) -> None:
        target = f"{self._parent}/{name}"
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, target)
        if file_system.exists(hadoop_path):
            raise FileExistsError(f"{target} was committed by another writer")
        if not file_system.rename(
            _resolve_hadoop_path(self._spark, self.path)[1], hadoop_path
        ):
            raise OSError(f"could not commit {target}")
        self.path = target

    def remove(self) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``, which may be left unset only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not folder and not context.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="stridewind-"))
    return (folder or context.getCheckpointDir()).rstrip("/")


def _get_scratch_folder(spark: SparkSession) -> str:
    return _scratch_path.get() or f"{shared_folder(spark)}/stridewind"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Write this thread's intermediate tables to a temporary folder that is deleted on exit.

    Any result that depends on those tables must be written elsewhere before the block ends.
    """
    folder = StagedFolder(spark, _get_scratch_folder(spark))
    make_folder(spark, folder.path)
    folder.commit(f"scratch-{uuid.uuid4().hex}")
    token = _scratch_path.set(folder.path)
    try:
        yield
    finally:
        _scratch_path.reset(token)
        folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action finishes, instead of waiting for garbage collection.

    An explicit session setting for shuffle cleanup is left unchanged.
    """
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP)


def new_run_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for the output of one run."""
    return f"{_get_scratch_folder(spark)}/{label}-{uuid.uuid4().hex}"


def save(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back. Fails instead of overwriting if the path exists."""
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and checkpoint them to the shared folder, so that they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_step(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write a Parquet table, which is compressed and supports column pruning.

    This also resets the size statistics to the actual size. A checkpoint keeps the optimizer's estimate, which
    an iterative self-join squares on every iteration until query planning stalls.
    """
    return save(rows, new_run_path(rows.sparkSession, "step"))


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects ``count`` and the given aggregates during the next action on ``rows``."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return (
        rows.observe(observation, count("*").alias("count"), *metric_cols),
        observation,
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return ``count`` and the given aggregates, computed in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get


def materialize_step_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize_with_metrics`, but write a Parquet table using :func:`materialize_step`."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize_step(rows), observation.get


class LoopState:
    """Persists the state of an iterative computation as a table, keeping only the latest iteration."""

    def __init__(self) -> None:
        self._latest: StagedFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write the next state and read it back. The previous state is deleted and can no longer be read."""
        spark = rows.sparkSession
        folder = StagedFolder(spark, _get_scratch_folder(spark))
        rows.write.parquet(folder.path)
        folder.commit(f"step-{uuid.uuid4().hex}")
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return spark.read.schema(rows.schema).parquet(folder.path)
