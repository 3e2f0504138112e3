"""Progress marks for resumable multi-day jobs.

Each finished unit (a day) creates one empty marker file
``<path>/<job>/<day>.done`` once its data is committed.  Markers are never
rewritten, so a job stopped at any point knows exactly which days were fully
written, and a restart resumes with the first unfinished one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

SUFFIX = ".done"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def finished_days(spark: SparkSession, path: str, job: str) -> set[date]:
    """Days already marked finished for ``job``."""
    fs, jvm = _fs(spark, path)
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{job}/*{SUFFIX}")) or []
    return {date.fromisoformat(s.getPath().getName()[: -len(SUFFIX)]) for s in statuses}


def open_run(spark: SparkSession, path: str, job: str, days: list[date]) -> str:
    """The job's run to go on with: its newest one, or a new one if that has finished all ``days``."""
    number = 1
    while set(days) <= finished_days(spark, path, f"{job}/run-{number}"):
        number += 1
    return f"{job}/run-{number}"


def mark_finished(spark: SparkSession, path: str, job: str, day: date) -> None:
    fs, jvm = _fs(spark, path)
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{job}/{day.isoformat()}{SUFFIX}")
    fs.create(marker, True).close()
