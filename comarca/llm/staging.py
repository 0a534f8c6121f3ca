"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from comarca.session import job_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Staging:
    """One run's folder of intermediate tables.

    A table written here and read back has a short plan, survives lost
    executors, and is computed once however often it is used. What its making
    shuffled is removed as soon as it is written, and ``drop`` removes tables
    that no later step reads.
    """

    def __init__(self, spark, job: str):
        self.folder = job_folder(spark, job)
        self._count = 0
        self._paths: dict[int, str] = {}

    def save(self, df: DataFrame, name: str = "table", compression: str | None = None) -> DataFrame:
        self._count += 1
        path = f"{self.folder}/{self._count:03d}-{name}"
        spark = df.sparkSession
        before = spark.conf.get(SHUFFLE_CLEANUP, "false")
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path, compression=compression)
        finally:
            spark.conf.set(SHUFFLE_CLEANUP, before)
        saved = spark.read.schema(df.schema).parquet(path)
        self._paths[id(saved)] = path
        return saved

    def drop(self, *saved: DataFrame) -> None:
        """Delete tables that this object wrote; nothing may read them any more."""
        for df in saved:
            path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(df)))
            path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
