"""Helpers for inspecting Spark query plans and task metrics."""

import io
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout

from pyspark.sql import DataFrame, SparkSession


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the query plan as text. After an action, this includes the final adaptive plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def peak_task_memory(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the highest peak execution memory of any task, in bytes."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    peak_bytes = []
    for job_id in tracker.getJobIdsForGroup(job_group):
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            tasks = jvm_sc.statusStore().taskList(stage_id, 0, 10_000).iterator()
            while tasks.hasNext():
                peak_bytes.append(
                    tasks.next().taskMetrics().get().peakExecutionMemory()
                )
    return max(peak_bytes)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
