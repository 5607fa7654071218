"""Daily ordered quantity per product name, maintained from the order-line stream.

Order lines are joined to the (static) order headers and catalogue as in the order history.
The aggregation state lives in Spark's checkpointed state store, so a restart resumes without
double counting, and lines added late to old orders simply update old days: nothing is dropped
for lateness.  Each trigger rewrites the daily table (one row per product and day, bounded by
the catalogue and the calendar).

:func:`merge_batch` is the batch alternative: each batch of lines keeps its own small table of totals,
which are added up on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.operators.orders import order_history
from spark_demand.sources.tables import ORDER_DETAILS_SCHEMA, read_table
from spark_demand.streaming.common import run_available, table_stream

DAILY_COLUMNS = ["product_name", "fecha", "cantidad", "lineas"]
DAILY_SCHEMA = "product_name string, fecha date, cantidad double, lineas bigint"


def daily_totals(history: DataFrame) -> DataFrame:
    """Per (product name, calendar day): summed non-null quantity (null if none) and lines."""
    return (
        history.where(F.col("product_name").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("product_name", F.to_date("order_date").alias("fecha"))
        .agg(F.sum("quantity").alias("cantidad"), F.count(F.lit(1)).alias("lineas"))
    )


def run_order_demand(spark: SparkSession, lines_dir: str, tables_dir: str, output: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Update the daily table at ``output`` from the order lines available in ``lines_dir``."""
    orders = read_table(spark, tables_dir, "customer_orders")
    products = read_table(spark, tables_dir, "products")
    lines = table_stream(spark, lines_dir, "order_details", ORDER_DETAILS_SCHEMA, files_per_batch)
    totals = daily_totals(order_history(lines, orders, products))

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.select(*DAILY_COLUMNS).write.mode("overwrite").parquet(output)

    run_available(totals.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAILY_SCHEMA).parquet(path)


def merge_batch(table: str, batch: str, lines: DataFrame, orders: DataFrame, products: DataFrame) -> None:
    """Store the daily totals of one batch of order lines as a partition of ``table``.

    A batch of the same name is replaced, so a replay adds nothing and a corrected batch takes effect.
    """
    totals = daily_totals(order_history(lines, orders, products)).withColumn("batch", F.lit(batch))
    totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table)


def merged_table(spark: SparkSession, table: str) -> DataFrame:
    """The daily table: totals of all batches added up; a day without any quantity keeps its null."""
    batches = spark.read.schema(f"{DAILY_SCHEMA}, batch string").parquet(table)
    return batches.groupBy("product_name", "fecha").agg(F.sum("cantidad").alias("cantidad"), F.sum("lineas").alias("lineas"))
