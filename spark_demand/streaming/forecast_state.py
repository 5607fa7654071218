"""The forecast state of every product, kept current from the order-line stream.

Each batch of lines stores the last three lines of its products as a partition of the state table, and
a replay replaces that partition.  The state is the last three lines over all partitions.  A line that
arrives late for an old order therefore counts exactly if it ranks among the last three by date, however the
stream was cut into batches.  Forecasts read a few lines per product and batch, not the order history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_demand.operators.orders import HISTORY_COLUMNS, last_lines, last_quantities, order_history
from spark_demand.sources.tables import ORDER_DETAILS_SCHEMA, read_table
from spark_demand.streaming.common import read_partitioned, run_available, table_stream, write_batch_partition

STATE = "order_detail_id bigint, order_date timestamp_ntz, product_name string, quantity double"


def run_forecast_state(spark: SparkSession, lines_dir: str, tables_dir: str, output: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Add the order lines available in ``lines_dir`` to the state table at ``output``."""
    orders, products = read_table(spark, tables_dir, "customer_orders"), read_table(spark, tables_dir, "products")

    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch puts no more than three lines per product into the table, taken before any shuffle.
        write_batch_partition(last_lines(order_history(batch, orders, products)).select(*HISTORY_COLUMNS), output, batch_id)

    lines = table_stream(spark, lines_dir, "order_details", ORDER_DETAILS_SCHEMA, files_per_batch)
    run_available(lines.writeStream.foreachBatch(write), checkpoint)


def current_state(spark: SparkSession, table: str) -> DataFrame:
    """``product_name`` and ``ultimos``: its last three quantities by date, oldest first."""
    return last_quantities(read_partitioned(spark, table, STATE))
