"""Quantity fences of a growing export, from one stored quantile sketch per month and batch.

A batch of new lines adds its own partition of sketches, and a replay replaces it.  Sketches of any months
and batches merge, so the fences up to each month follow without reading earlier lines again.  The rank of
a returned quartile is off by at most 1 % of the lines; at this sketch size it is usually below 0.2 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SIZE = 2000
SKETCHES = "mes date, n bigint, sketch binary"


def monthly_sketches(lines: DataFrame, quantity: str = "cantidad_pack", date: str = "fecha") -> DataFrame:
    """Number of quantities and their sketch for every month of ``lines``."""
    known = lines.where(F.col(quantity).isNotNull() & F.col(date).isNotNull())
    return known.groupBy(F.trunc(date, "month").alias("mes")).agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(F.col(quantity).cast("double"), SIZE).alias("sketch"))


def add_batch(lines: DataFrame, table: str, batch: str) -> None:
    """Store the sketches of one batch of lines; a batch of the same name is replaced."""
    rows = monthly_sketches(lines).withColumn("batch", F.lit(batch))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table)


def fences_by_month(sketches: DataFrame, k: float = 1.5) -> DataFrame:
    """Quartiles and outlier fences of all quantities up to the end of each month."""
    months = sketches.groupBy("mes").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SIZE).alias("sketch"))
    # One row per month, so a single window over all of them stays small.
    so_far = Window.partitionBy(F.lit(0)).orderBy("mes").rowsBetween(Window.unboundedPreceding, 0)
    merged = months.select("mes", F.sum("n").over(so_far).alias("n"), F.kll_merge_agg_double("sketch", SIZE).over(so_far).alias("whole"))
    quartile = lambda p: F.kll_sketch_get_quantile_double("whole", F.lit(p))
    quartiles = merged.select("mes", "n", quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select("mes", "n", "q1", "q3", iqr.alias("iqr"), (F.col("q1") - k * iqr).alias("lower"), (F.col("q3") + k * iqr).alias("upper"))


def read_sketches(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(f"{SKETCHES}, batch string").parquet(table)
