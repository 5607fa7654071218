"""Order tables from the shop database through Spark's JDBC source.

Connection settings come from the caller (URL, user, password, driver); nothing is built in.
Large tables are read in parallel slices of their numeric id column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.sources.tables import ORDER_DETAILS_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA

# Database table names of the order history: order lines, order headers, catalogue.
ORDER_TABLES = {"order_details": "order_details", "customer_orders": "orders", "products": "products"}


def _bounds(spark: SparkSession, url: str, table: str, properties: dict) -> tuple[int, int] | None:
    query = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict, partitions: int = 1) -> DataFrame:
    """Read one table; with ``partitions > 1`` the id range is split into parallel reads."""
    if partitions > 1:
        bounds = _bounds(spark, url, table, properties)
        if bounds is not None:
            lo, hi = bounds
            return spark.read.jdbc(url, table, column="id", lowerBound=lo, upperBound=hi + 1,
                                   numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_order_tables_jdbc(
    spark: SparkSession, url: str, properties: dict, partitions: int = 8, tables: dict | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(order_details, customer_orders, products)`` with the declared schemas.

    A failing connection raises Spark's own error; there is no silent empty fallback.
    """
    names = {**ORDER_TABLES, **(tables or {})}
    details = _typed(read_jdbc_table(spark, url, names["order_details"], properties, partitions), ORDER_DETAILS_SCHEMA)
    orders = _typed(read_jdbc_table(spark, url, names["customer_orders"], properties, partitions), ORDERS_SCHEMA)
    products = _typed(read_jdbc_table(spark, url, names["products"], properties, 1), PRODUCTS_SCHEMA)
    return details, orders, products
