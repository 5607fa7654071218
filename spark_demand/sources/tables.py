"""Declared schemas and readers for the five raw inputs.

Every reader takes the folder (or path) from the caller and applies a declared schema, so a
changed or unreadable source fails with Spark's own error instead of a silently inferred type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The sales-line export, every column kept as text.
RAW_SALES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.StringType()),
        T.StructField("producto", T.StringType()),
        T.StructField("cant", T.StringType()),
        T.StructField("unidad", T.StringType()),
        T.StructField("valor_unitario", T.StringType()),
        T.StructField("entrega_emision_gre", T.StringType()),
        T.StructField("serie_gre", T.StringType()),
        T.StructField("observacion", T.StringType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("product_name", T.StringType())]
)

ORDERS_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("order_date", T.TimestampNTZType())]
)

ORDER_DETAILS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.DoubleType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

CLEAN_SALES_SCHEMA = T.StructType(
    [
        T.StructField("producto", T.StringType()),
        T.StructField("cantidad", T.DoubleType()),
        T.StructField("valor_unitario", T.DoubleType()),
        T.StructField("fecha", T.DateType()),
        T.StructField("dia_semana", T.StringType()),
        T.StructField("estacion", T.StringType()),
        T.StructField("cantidad_log", T.DoubleType()),
    ]
)

SCHEMAS = {
    "ventas_raw": RAW_SALES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "customer_orders": ORDERS_SCHEMA,
    "order_details": ORDER_DETAILS_SCHEMA,
    "forecast_requests": REQUESTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ventas_raw")


def read_order_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(order_details, customer_orders, products)`` from Parquet files."""
    return (
        read_table(spark, data_dir, "order_details"),
        read_table(spark, data_dir, "customer_orders"),
        read_table(spark, data_dir, "products"),
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")
