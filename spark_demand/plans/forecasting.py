"""Forecasting results over the order tables and the request log.

These are the data behind the forecasting service's two routes: the recursive multi-day
forecast for the products of a request, and one next-value prediction per product from its
latest order lines.  The ``*_baseline`` results use the moving-average scorer so the rules
around the model (state, rounding, totals, responses) can be checked exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.operators import forecast as FC
from spark_demand.operators import orders as O
from spark_demand.operators import requests as R
from spark_demand.session import materialize
from spark_demand.sources.tables import read_order_tables, read_requests


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    details, orders, products = read_order_tables(spark, data_dir)
    return O.order_history(details, orders, products)


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines joined to their order date and product name."""
    return history(spark, data_dir)


def order_history_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines without a matching order or product, with the reason."""
    return O.order_history_rejects(*read_order_tables(spark, data_dir))


def history_line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag and rolling features over each product's order lines."""
    return O.history_line_features(history(spark, data_dir))


def history_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 order-history lines by order date."""
    return O.history_preview(history(spark, data_dir))


def forecast_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's last three order quantities, oldest first."""
    return O.last_quantities(O.recent_history(*read_order_tables(spark, data_dir)))


def latest_forecast_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-value prediction per product: the mean over its last three lines, 2 decimals."""
    features = O.last_line_features(forecast_state(spark, data_dir))
    preds = FC.latest_predictions(features, FC.moving_average_scorer)
    return preds.orderBy("product_name")


def latest_response_json_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-row route's single JSON response with baseline predictions."""
    return FC.latest_response_json(latest_forecast_baseline(spark, data_dir))


def parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.parse_requests(read_requests(spark, data_dir))


def forecast_request_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per requested product of every accepted request."""
    return R.request_items(parsed_requests(spark, data_dir))


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests the service cannot answer, with the reason."""
    return R.request_rejects(parsed_requests(spark, data_dir))


def matched_items(spark: SparkSession, data_dir: str) -> DataFrame:
    items = R.request_items(parsed_requests(spark, data_dir))
    return R.match_requests(items, history(spark, data_dir))


def matched_request_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested products with order history, and their number of history lines."""
    return matched_items(spark, data_dir).select("request_id", "position", "product_name", "lines")


def seeded_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched items with their product's last three quantities as initial state."""
    return matched_items(spark, data_dir).join(forecast_state(spark, data_dir), "product_name").withColumn("state", F.col("ultimos"))


def tail_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-step serving features of every matched item."""
    seeded = FC.with_tail_features(seeded_items(spark, data_dir))
    return seeded.select(
        "request_id", "position", "product_name",
        "cantidad_lag_1", "cantidad_rolling_mean_3", "cantidad_rolling_std_3",
        "cantidad_log_lag_1", "cantidad_log_rolling_mean_3", "cantidad_log_rolling_std_3",
    )


def baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    items = seeded_items(spark, data_dir).select(
        "request_id", "position", "product_name", "start_date", "days", "price", "state"
    )
    return materialize(FC.recursive_forecast(items, FC.moving_average_scorer), "forecasts")


def recursive_forecast_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily baseline forecasts for every matched item, fed back step by step."""
    return FC.forecast_rows(baseline_forecasts(spark, data_dir))


def horizon_totals_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total baseline forecast over each item's horizon."""
    return FC.horizon_totals(baseline_forecasts(spark, data_dir))


def forecast_response_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested JSON response per accepted request, with baseline forecasts."""
    accepted = R.accepted_requests(parsed_requests(spark, data_dir))
    return FC.response_json(accepted, baseline_forecasts(spark, data_dir))


def as_of_items(items: DataFrame, hist: DataFrame, through: dt.date | None = None) -> DataFrame:
    """Items seeded with the last three quantities dated on or before their start date."""
    by_day = O.last_quantities_by_day(hist, through=through)
    end = by_day.agg(F.max("fecha").alias("end")).first()["end"]
    if end is None:
        return items.withColumn("state", F.lit(None).cast("array<double>")).where(F.lit(False))
    lookup = items.withColumn("fecha", F.least(F.col("start_date"), F.lit(end)))
    return lookup.join(by_day, ["product_name", "fecha"]).withColumn("state", F.col("ultimos")).drop("fecha")


def as_of_recursive_forecast_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline forecasts whose state only uses history known on each start date."""
    hist = history(spark, data_dir)
    items = R.match_requests(R.request_items(parsed_requests(spark, data_dir)), hist)
    seeded = as_of_items(items, hist).select(
        "request_id", "position", "product_name", "start_date", "days", "price", "state"
    )
    return FC.forecast_rows(materialize(FC.recursive_forecast(seeded, FC.moving_average_scorer), "forecasts"))
