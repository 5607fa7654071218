"""Lag and three-day rolling features over the daily panel.

Windows are partitioned by product (and split); the panel has one row per product and day,
so each window partition is bounded by the calendar length whatever the sales volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_demand.functions.calendar import season_name, weekday_name

# The seven numeric model features, in model order.
NUMERIC_FEATURES = [
    "valor_unitario",
    "cantidad_lag_1",
    "cantidad_rolling_mean_3",
    "cantidad_rolling_std_3",
    "cantidad_log_lag_1",
    "cantidad_log_rolling_mean_3",
    "cantidad_log_rolling_std_3",
]
CATEGORICAL_FEATURES = ["producto", "dia_semana", "estacion"]
FEATURE_SOURCES = ["cantidad", "cantidad_log"]


def add_lag_rolling(
    df: DataFrame,
    keys: list[str],
    order: str = "fecha",
    cols: list[str] = FEATURE_SOURCES,
    window: int = 3,
    include_current: bool = True,
) -> DataFrame:
    """Add ``<col>_lag_1``, ``<col>_rolling_mean_3`` and ``<col>_rolling_std_3``.

    The rolling frame holds ``window`` rows: the current row and the ones before it, or with
    ``include_current=False`` only the rows before it, so a row's own value never enters its
    features.  Statistics stay null until the frame is full; the deviation is the sample one.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    frame = w.rowsBetween(-(window - 1), 0) if include_current else w.rowsBetween(-window, -1)
    new = {}
    for c in cols:
        full = F.count(c).over(frame) == window
        new[f"{c}_lag_1"] = F.lag(c, 1).over(w)
        new[f"{c}_rolling_mean_{window}"] = F.when(full, F.avg(c).over(frame))
        new[f"{c}_rolling_std_{window}"] = F.when(full, F.stddev_samp(c).over(frame))
    ordered = {}
    for c in cols:
        for suffix in ("lag_1", f"rolling_mean_{window}", f"rolling_std_{window}"):
            ordered[f"{c}_{suffix}"] = new[f"{c}_{suffix}"]
    return df.withColumns(ordered)


def training_features(split_panel: DataFrame, include_current: bool = True, before_split: bool = False) -> DataFrame:
    """Features per product within each split (or over the whole panel), warm-up rows dropped.

    ``before_split=True`` computes the windows over each product's whole panel, so every
    validation day keeps a row; otherwise each split starts its own warm-up.
    """
    return panel_features(split_panel, include_current, before_split).dropna()


def panel_features(split_panel: DataFrame, include_current: bool = True, before_split: bool = False) -> DataFrame:
    """The columns of :func:`training_features` for all rows, those of the warm-up included."""
    keys = ["producto"] if before_split else ["producto", "split"]
    with_features = add_lag_rolling(split_panel, keys, include_current=include_current)
    columns = [
        "producto", "cantidad", "valor_unitario", "fecha", "dia_semana", "estacion", "cantidad_log",
        *NUMERIC_FEATURES[1:], "split",
    ]
    return with_features.select(*columns)


def panel_serving_features(panel: DataFrame, summary: DataFrame, end: dt.date | None, window: int = 3) -> DataFrame:
    """Training-style features for the first day after the panel ends, one row per product.

    Lag is the last day's quantity; mean and sample deviation cover the last ``window`` days;
    log features are statistics of ``cantidad_log``; the price is the most frequent one.
    """
    if end is None:
        return panel.sparkSession.createDataFrame([], _SERVING_SCHEMA)
    first_day = end - dt.timedelta(days=window - 1)
    tail = panel.where(F.col("fecha") >= F.lit(first_day))
    stats = tail.groupBy("producto").agg(
        F.max_by("cantidad", "fecha").alias("cantidad_lag_1"),
        F.avg("cantidad").alias("cantidad_rolling_mean_3"),
        F.stddev_samp("cantidad").alias("cantidad_rolling_std_3"),
        F.max_by("cantidad_log", "fecha").alias("cantidad_log_lag_1"),
        F.avg("cantidad_log").alias("cantidad_log_rolling_mean_3"),
        F.stddev_samp("cantidad_log").alias("cantidad_log_rolling_std_3"),
    )
    next_day = F.lit(end + dt.timedelta(days=1))
    prices = summary.select("producto", F.col("valor_unitario_mas_frec").alias("valor_unitario"))
    return stats.join(prices, "producto", "left").select(
        "producto",
        next_day.alias("fecha"),
        "valor_unitario",
        *NUMERIC_FEATURES[1:],
        weekday_name(next_day).alias("dia_semana"),
        season_name(next_day).alias("estacion"),
    )


_SERVING_SCHEMA = (
    "producto string, fecha date, valor_unitario double, cantidad_lag_1 double, cantidad_rolling_mean_3 double, "
    "cantidad_rolling_std_3 double, cantidad_log_lag_1 double, cantidad_log_rolling_mean_3 double, "
    "cantidad_log_rolling_std_3 double, dia_semana string, estacion string"
)
