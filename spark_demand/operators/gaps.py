"""The daily panel stored sparsely: runs of days without sales instead of one row for each such day.

Most products sell on few days, so the runs take far less room than the panel.  They also show supply gaps.
:func:`panel_from_runs` gives the dense panel back when it is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_demand.functions.calendar import season_name, weekday_name
from spark_demand.operators.panel import PANEL_COLUMNS

RUNS = "producto string, desde date, hasta date, dias int"


def days_without_sales(daily: DataFrame, products: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Longest runs of days from ``start`` to ``end`` on which a product of ``products`` has no row in ``daily``.

    Each run lies between two neighbouring days with sales; the days before ``start`` and after ``end`` close
    the first and the last one.  A product holds one row per day with sales, never its sales lines.
    """
    if start is None or end is None:
        return daily.sparkSession.createDataFrame([], RUNS)
    known = products.select("producto")
    edges = known.select("producto", F.explode(F.array(F.lit(start - dt.timedelta(days=1)), F.lit(end + dt.timedelta(days=1)))).alias("fecha"))
    sold = daily.where(F.col("fecha").between(F.lit(start), F.lit(end))).join(known, "producto", "left_semi").select("producto", "fecha")
    later = F.lead("fecha").over(Window.partitionBy("producto").orderBy("fecha"))
    between = sold.unionByName(edges).withColumn("later", later).withColumn("dias", F.datediff("later", "fecha") - 1)
    return between.where("dias > 0").select("producto", F.date_add("fecha", 1).alias("desde"), F.date_sub("later", 1).alias("hasta"), "dias")


def panel_from_runs(runs: DataFrame, daily: DataFrame, summary: DataFrame, products: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """The dense daily panel: days with sales as they are, and one row for every day of the runs.

    Days of the runs have no demand; they and days without a mean price take the product's most frequent price.
    """
    quiet = runs.select("producto", F.explode(F.sequence("desde", "hasta")).alias("fecha"), F.lit(0.0).alias("cantidad"), F.lit(None).cast("double").alias("valor_unitario"), F.lit(0.0).alias("cantidad_log"))
    sold = daily.where(F.col("fecha").between(F.lit(start), F.lit(end))).join(products.select("producto"), "producto", "left_semi")
    days = sold.select(*quiet.columns).unionByName(quiet).join(summary.select("producto", "valor_unitario_mas_frec"), "producto")
    filled = {
        "cantidad": F.coalesce("cantidad", F.lit(0.0)),
        "cantidad_log": F.coalesce("cantidad_log", F.lit(0.0)),
        "valor_unitario": F.coalesce("valor_unitario", "valor_unitario_mas_frec"),
        "dia_semana": weekday_name(F.col("fecha")),
        "estacion": season_name(F.col("fecha")),
    }
    return days.withColumns(filled).select(*PANEL_COLUMNS)
