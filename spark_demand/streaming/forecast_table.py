"""The forecast table: recursive forecasts keyed by (request_id, position, step).

Rows are bucketed by request id.  An upsert rewrites only the buckets its rows touch: the
old rows of those buckets minus the incoming keys, plus the incoming rows.  Replacing by key
is idempotent, so replaying a batch or rerunning a job leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.operators.forecast import FORECAST_COLUMNS
from spark_demand.session import materialize

KEY = ["request_id", "position", "step"]
FORECAST_SCHEMA = "request_id bigint, position int, product_name string, step int, fecha date, predicted_quantity double"


def read_forecasts(spark: SparkSession, table: str) -> DataFrame:
    try:
        return spark.read.parquet(table).select(*FORECAST_COLUMNS)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], FORECAST_SCHEMA)
        raise


def upsert_forecasts(rows: DataFrame, table: str, buckets: int = 64) -> None:
    spark = rows.sparkSession
    incoming = rows.select(*FORECAST_COLUMNS).withColumn("bucket", F.pmod(F.xxhash64("request_id"), F.lit(buckets)))
    touched = incoming.select("bucket").distinct()
    existing = read_forecasts(spark, table).withColumn("bucket", F.pmod(F.xxhash64("request_id"), F.lit(buckets)))
    kept = existing.join(touched, "bucket", "left_semi").join(incoming.select(*KEY), KEY, "left_anti")
    merged = materialize(kept.unionByName(incoming), "forecast-upsert")
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(table)
    )
