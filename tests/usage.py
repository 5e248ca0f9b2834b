"""Test helpers for measuring resource usage: Spark stage metrics, peak memory and shuffle files."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of the stages that ran inside the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []

    def iter_stages_newest_first() -> Iterator:
        jvm_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_iter = (
            jvm_context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while stage_iter.hasNext():
            yield stage_iter.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    yield stages
    for stage in iter_stages_newest_first():
        if stage.stageId() <= last_stage_id:
            break
        stages.append(stage)


def measure_peak_bytes(action: Callable[[], object]) -> int:
    """Run the action and return the peak bytes allocated by Python and NumPy in this process."""
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """Return the paths of a local session's shuffle data files."""
    local_dirs = (
        spark.sparkContext._jsc.env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }
