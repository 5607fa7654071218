"""Product summary, daily demand and the gap-free daily panel the model trains on.

Scale notes: every aggregate here combines map-side first, so a product holding a large share
of the lines never funnels its raw lines into one task.  The panel itself has one row per
frequent product and calendar day; it grows with the catalogue and the calendar, not with
the number of sales lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_demand.functions.calendar import season_name, weekday_name
from spark_demand.functions.numeric import log_quantity

PANEL_COLUMNS = ["producto", "cantidad", "valor_unitario", "fecha", "dia_semana", "estacion", "cantidad_log"]


def product_summary(clean: DataFrame) -> DataFrame:
    """Per product: the most frequent non-null price (ties to the smallest) and its line count.

    Two partial aggregations replace a ``mode`` buffer: lines per (product, price), then the
    price with the highest count per product.
    """
    by_price = (
        clean.where(F.col("producto").isNotNull())
        .groupBy("producto", "valor_unitario")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    rank = F.when(
        F.col("valor_unitario").isNotNull(), F.struct(F.col("_lines"), (-F.col("valor_unitario")).alias("_neg"))
    )
    return by_price.groupBy("producto").agg(
        F.max_by("valor_unitario", rank).alias("valor_unitario_mas_frec"),
        F.sum("_lines").cast("long").alias("apariciones"),
    )


def daily_demand(clean: DataFrame) -> DataFrame:
    """Per product and day with sales: summed quantity, unweighted mean price, log of the sum."""
    daily = (
        clean.where(F.col("producto").isNotNull())
        .groupBy("producto", "fecha")
        .agg(F.sum("cantidad").alias("cantidad"), F.avg("valor_unitario").alias("valor_unitario"))
    )
    return daily.withColumn("cantidad_log", log_quantity(F.col("cantidad")))


def frequent_products(summary: DataFrame, more_than: int = 275) -> DataFrame:
    """Products with strictly more than ``more_than`` sales lines (lines, not days)."""
    return summary.where(F.col("apariciones") > more_than).select("producto", "apariciones")


def date_bounds(clean: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and last sales date over all products (two scalars reach the driver)."""
    row = clean.agg(F.min("fecha").alias("lo"), F.max("fecha").alias("hi")).first()
    return row["lo"], row["hi"]


def daily_panel(
    daily: DataFrame,
    summary: DataFrame,
    start: dt.date | None,
    end: dt.date | None,
    more_than: int = 275,
    partitions: int | None = None,
) -> DataFrame:
    """Every frequent product on every day from ``start`` to ``end``, gaps filled.

    Days without sales get quantity 0, log 0 and the product's most frequent price; a day
    whose mean price is null also falls back to that price.  The calendar comes from
    ``explode(sequence(...))`` per product, spread over ``partitions`` tasks first so one
    task never generates the whole grid.
    """
    spark = daily.sparkSession
    products = summary.where(F.col("apariciones") > more_than).select("producto", "valor_unitario_mas_frec")
    if start is None or end is None:
        return spark.createDataFrame([], "producto string, cantidad double, valor_unitario double, fecha date, "
                                     "dia_semana string, estacion string, cantidad_log double")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    grid = products.repartition(n, "producto").select(
        "producto",
        "valor_unitario_mas_frec",
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("fecha"),
    )
    return fill_days(grid, daily)


def fill_days(grid: DataFrame, daily: DataFrame) -> DataFrame:
    """Panel rows of the products and days in ``grid``, which also has each product's most frequent price."""
    sales = daily.select(
        "producto", "fecha", F.col("cantidad").alias("_q"), F.col("valor_unitario").alias("_p"),
        F.col("cantidad_log").alias("_l"),
    )
    panel = grid.join(sales, ["producto", "fecha"], "left")
    return panel.select(
        "producto",
        F.coalesce(F.col("_q"), F.lit(0.0)).alias("cantidad"),
        F.coalesce(F.col("_p"), F.col("valor_unitario_mas_frec")).alias("valor_unitario"),
        "fecha",
        weekday_name(F.col("fecha")).alias("dia_semana"),
        season_name(F.col("fecha")).alias("estacion"),
        F.coalesce(F.col("_l"), F.lit(0.0)).alias("cantidad_log"),
    )


def busy_panel(
    daily: DataFrame, summary: DataFrame, start: dt.date | None, end: dt.date | None, whole_from: dt.date | None, more_than: int = 275, window: int = 3
) -> DataFrame:
    """The rows of :func:`daily_panel` on days with a sale and the ``window`` days after it, and all from ``whole_from`` on.

    Features over up to ``window`` earlier rows come out as in the whole panel: the rows left out have quantity 0,
    and so do the ones kept before each gap.  For that, the first ``window`` days are kept too.  The table grows with the
    sales, not with products x days.
    """
    if start is None or end is None:
        return daily_panel(daily, summary, start, end, more_than)
    products = summary.where(F.col("apariciones") > more_than).select("producto", "valor_unitario_mas_frec")
    days = lambda first, last: F.explode(F.sequence(first, F.least(last, F.lit(end)), F.expr("INTERVAL 1 DAY"))).alias("fecha")
    sold = daily.where(F.col("fecha").between(F.lit(start), F.lit(end))).select("producto", days(F.col("fecha"), F.date_add("fecha", window)))
    edges = [products.select("producto", days(F.lit(start), F.lit(start + dt.timedelta(days=window - 1))))]
    if whole_from <= end:
        edges.append(products.select("producto", days(F.lit(max(start, whole_from)), F.lit(end))))
    for edge in edges:
        sold = sold.unionByName(edge)
    return fill_days(sold.distinct().join(products, "producto"), daily)


def quiet_days(busy: DataFrame, summary: DataFrame, start: dt.date | None, end: dt.date | None, more_than: int = 275) -> DataFrame:
    """How many days (``dias``) from ``start`` to ``end`` are not in ``busy``, per product, weekday and season."""
    spark, n = busy.sparkSession, (end - start).days + 1 if start and end else 0
    day = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    calendar = spark.range(max(n, 0)).groupBy(weekday_name(day).alias("dia_semana"), season_name(day).alias("estacion")).agg(F.count(F.lit(1)).alias("_all"))
    known = busy.where(F.col("fecha") <= F.lit(end).cast("date")).groupBy("producto", "dia_semana", "estacion").agg(F.count(F.lit(1)).alias("_busy"))
    products = summary.where(F.col("apariciones") > more_than).select("producto", F.col("valor_unitario_mas_frec").alias("valor_unitario"))
    counted = products.crossJoin(calendar).join(known, ["producto", "dia_semana", "estacion"], "left")
    return counted.withColumn("dias", F.col("_all") - F.coalesce("_busy", F.lit(0))).where("dias > 0").drop("_all", "_busy")


def holdout_cutoff(end: dt.date | None, days: int = 30) -> dt.date | None:
    return None if end is None else end - dt.timedelta(days=days)


def holdout_split(panel: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """Tag rows ``train`` up to and including ``cutoff`` and ``validation`` after it."""
    split = F.when(F.col("fecha") <= F.lit(cutoff), F.lit("train")).otherwise(F.lit("validation"))
    return panel.withColumn("split", split)
