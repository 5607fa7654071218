"""Shared helpers for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_stream(spark: SparkSession, folder: str, name: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table from ``folder`` (``<name>.parquet`` or
    ``<name>/*.parquet``), with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("pathGlobFilter", "*.parquet").parquet(f"{folder.rstrip('/')}/{name}*")


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this batch's partition of a Parquet table (idempotent on replay)."""
    from pyspark.sql import functions as F

    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def run_available(query_builder, checkpoint: str) -> None:
    """Start a stream that processes everything available now, then stops."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_partitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table written by :func:`write_batch_partition`; empty when nothing was written."""
    from pyspark.sql import functions as F

    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    try:
        return spark.read.parquet(path).select(*[F.col(c) for c in columns])
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
