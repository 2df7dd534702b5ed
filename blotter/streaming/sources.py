"""Streaming readers of delivered tables and a helper to run a stream to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from blotter.schemas import RAW_TABLES
from blotter.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the delivered files of one lake table, under its fixed schema.

    A table stored as a folder is watched for new files; a table stored as a
    single file is watched by name inside the lake folder.
    """
    reader = spark.readStream.schema(RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/"))


def run_available(writer: DataStreamWriter, checkpoint: str, spark: SparkSession | None = None,
                  state_partitions: int | None = None) -> None:
    """Process everything delivered so far, then stop; re-raise a failure.

    ``state_partitions`` sets the partition count of the query's stateful steps. It
    only takes effect when the checkpoint is new (a stream keeps the count of its
    first run) and applies to this query alone: the session setting is restored
    once the run ends.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key) if state_partitions and spark is not None else None
    if previous is not None:
        spark.conf.set(key, str(state_partitions))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        if previous is not None:
            spark.conf.set(key, previous)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
