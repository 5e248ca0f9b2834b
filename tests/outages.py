"""Approximate executor loss in a single process by unregistering shuffle output so Spark must recompute it."""

from __future__ import annotations

import random
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_MAX_SHUFFLE_LOSSES = 150
_MAX_RUNS = 5


def _count_failed_tasks(spark: SparkSession, job_group: str) -> int:
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return sum(stage.numFailedTasks + stage.currentAttemptId for stage in stages)


def run_with_shuffle_loss[Result](
    spark: SparkSession, action: Callable[[], Result]
) -> Result:
    """Run ``action`` while dropping shuffle output and return the result of the first run with fetch failures."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()

    def drop_shuffle_output(finished: threading.Event) -> None:
        for _ in range(_MAX_SHUFFLE_LOSSES):
            if finished.wait(random.expovariate(8)):
                return
            map_output_tracker.removeOutputsOnExecutor(sc._jsc.env().executorId())

    for _ in range(_MAX_RUNS):
        finished = threading.Event()
        fault_injector = threading.Thread(target=drop_shuffle_output, args=[finished])
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        fault_injector.start()
        try:
            result = action()
        finally:
            finished.set()
            fault_injector.join()
            sc.setLocalProperty("spark.jobGroup.id", None)
        if _count_failed_tasks(spark, job_group):
            return result
    raise AssertionError("no task noticed a loss")
