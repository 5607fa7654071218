"""Streaming intake of the forecast request log, exactly once per request id.

Duplicates may arrive in any later batch, so the stream deduplicates on ``request_id`` with
Spark's state store (kept in the checkpoint; on large logs configure the RocksDB state store
provider).  No watermark is used: a late copy is still recognised.  Parsed items and rejects
of each micro-batch go to that batch's partition, replaced on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_demand.operators import requests as R
from spark_demand.sources.tables import REQUESTS_SCHEMA
from spark_demand.streaming.common import read_partitioned, run_available, table_stream, write_batch_partition

ITEM_COLUMNS = ["request_id", "position", "start_date", "days", "season", "product_name", "price"]


def run_request_intake(spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    out = output_dir.rstrip("/")
    stream = table_stream(spark, source_dir, "forecast_requests", REQUESTS_SCHEMA, files_per_batch)
    first_seen = stream.dropDuplicates(["request_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = R.parse_requests(batch).persist()
        try:
            write_batch_partition(R.request_items(parsed).select(*ITEM_COLUMNS), f"{out}/items", batch_id)
            write_batch_partition(R.request_rejects(parsed), f"{out}/rejects", batch_id)
        finally:
            parsed.unpersist()

    run_available(first_seen.writeStream.foreachBatch(write), checkpoint)


ITEM_SCHEMA = (
    "request_id bigint, position int, start_date date, days int, season string, product_name string, price double"
)


def read_items(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_partitioned(spark, f"{output_dir.rstrip('/')}/items", ITEM_SCHEMA)


def read_rejects(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_partitioned(spark, f"{output_dir.rstrip('/')}/rejects", "request_id bigint, reason string")
