"""Intermediate tables that several later steps read.

They are written once, as Parquet below the shared checkpoint folder, so that
a lost executor costs a re-read and not a recomputation, and so that joins see
their true size.  Every call makes a folder of its own; the folders made by
this process are removed when it ends.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from vendra.session import work_path

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_made: list[tuple[SparkSession, str]] = []


def staging_path(spark: SparkSession) -> str:
    """A new folder below the shared checkpoint folder, removed at exit."""
    path = work_path(spark, "llm", uuid.uuid4().hex)
    if not _made:
        atexit.register(_remove_all)
    _made.append((spark, path))
    return path


def staged(df: DataFrame) -> DataFrame:
    """``df`` written to a folder of its own and read back.

    What was shuffled for it is deleted once it is written, so that a job of many
    steps needs the disk of one."""
    spark = df.sparkSession
    path, before = staging_path(spark), spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def _remove_all() -> None:
    for spark, path in _made:
        context = spark.sparkContext
        if context._jsc is None or context._jsc.sc().isStopped():
            continue
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)
