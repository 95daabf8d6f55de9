"""Steps of a long job, each written to the shared folder before the next one starts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.session import new_output_folder

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_made: dict[int, tuple[DataFrame, str]] = {}


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table of the shared folder and read it from there.

    A lost executor then costs its own tasks only, and the shuffle files of the step are
    removed at once instead of adding up over the job.
    """
    spark = df.sparkSession
    folder, before = new_output_folder(spark, name), spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.set(CLEANUP, before)
    stored = spark.read.schema(df.schema).parquet(folder)
    _made[id(stored)] = stored, folder
    return stored


def discard(*stored: DataFrame) -> None:
    """Delete tables that ``store`` wrote in this run and that no later step reads."""
    for df in stored:
        _, folder = _made.pop(id(df))
        context = df.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
