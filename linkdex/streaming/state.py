"""Shared plumbing: stream sources, batch-folder sinks and reading the stored state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_source(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 1000) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``path`` (a folder or a glob), many files at a time."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def table_glob(data_dir: str, name: str) -> str:
    """Glob matching one table file, so the file source can watch it like a landing folder."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def run_available(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Store one micro-batch's rows; a replay of the same batch id replaces them."""
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id:010d}")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All stored batch rows (optionally only batches before ``before``), with ``batch``."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType(), True)])
    if not exists(spark, folder):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(folder)
    if before is not None:
        df = df.where(df["batch"] < before)
    return df
