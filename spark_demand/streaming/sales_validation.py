"""Streaming validation of raw sales lines: typed base-unit lines out, rejects quarantined.

Only row-level rules apply in a stream (parsing, completeness, numeric quantity and pack
conversion); the outlier fences and the support filter need the whole export and stay in the
batch cleaning job.  Each micro-batch writes its accepted lines and its rejects into its own
``batch_id`` partition, so a batch replayed after a failure overwrites its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.operators import cleaning as C
from spark_demand.sources.tables import RAW_SALES_SCHEMA
from spark_demand.streaming.common import read_partitioned, run_available, table_stream, write_batch_partition

ACCEPTED_COLUMNS = ["line_id", "producto", "cantidad", "valor_unitario", "fecha", "dia_semana", "estacion", "cantidad_log"]


def validate_lines(raw: DataFrame) -> DataFrame:
    """Tag each raw line with its first failed row-level rule and convert packs."""
    return C.convert_packs(C.tag_row_stages(C.type_raw_sales(raw)))


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("stage").isNull()).select(*ACCEPTED_COLUMNS)


def quarantined(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("stage").isNotNull()).select("line_id", F.col("stage").alias("reason"))


def run_sales_validation(spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Process every raw-sales file available in ``source_dir``; resumable from ``checkpoint``."""
    out = output_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        validated = validate_lines(batch).persist()
        try:
            write_batch_partition(accepted(validated), f"{out}/accepted", batch_id)
            write_batch_partition(quarantined(validated), f"{out}/quarantine", batch_id)
        finally:
            validated.unpersist()

    stream = table_stream(spark, source_dir, "ventas_raw", RAW_SALES_SCHEMA, files_per_batch)
    run_available(stream.writeStream.foreachBatch(write), checkpoint)


ACCEPTED_SCHEMA = (
    "line_id string, producto string, cantidad double, valor_unitario double, fecha date, "
    "dia_semana string, estacion string, cantidad_log double"
)


def read_accepted(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_partitioned(spark, f"{output_dir.rstrip('/')}/accepted", ACCEPTED_SCHEMA)


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_partitioned(spark, f"{output_dir.rstrip('/')}/quarantine", "line_id string, reason string")
