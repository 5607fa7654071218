"""Incremental results: streaming intake, the daily demand table and the forecast table.

Each function runs its job into a fresh folder under the checkpoint root, then runs it a
second time against the same checkpoint or ledger (as after a stop) and returns the final
table, which must not change on the rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.operators import cleaning as C
from spark_demand.operators import forecast as FC
from spark_demand.operators import sketches
from spark_demand.plans.forecasting import seeded_items
from spark_demand.session import materialize, scratch_path, spread_small_input
from spark_demand.sources.tables import read_order_tables, read_raw_sales, read_requests
from spark_demand.streaming import forecast_state, forecast_table, order_demand, request_intake, sales_validation


def raw_sales_stream_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted raw sales lines from the validating stream (rejects go to quarantine)."""
    out = scratch_path(spark, "sales-stream")
    for _ in range(2):
        sales_validation.run_sales_validation(spark, data_dir, out, f"{out}/_checkpoint")
    return sales_validation.read_accepted(spark, out)


def order_demand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ordered quantity per product name maintained by the order-line stream."""
    out = scratch_path(spark, "order-demand")
    for _ in range(2):
        order_demand.run_order_demand(spark, data_dir, data_dir, f"{out}/daily", f"{out}/_checkpoint")
    return order_demand.read_daily(spark, f"{out}/daily")


def id_batches(df: DataFrame, col: str, batches: int) -> list[tuple[int | None, int | None]]:
    """Contiguous ``[lo, hi)`` id ranges of roughly equal size (approximate quantiles)."""
    probs = [i / batches for i in range(1, batches)]
    cuts = df.agg(F.percentile_approx(col, probs, 10000).alias("c")).first()["c"] or []
    bounds = [None, *sorted(set(cuts)), None]
    return list(zip(bounds[:-1], bounds[1:]))


def _in_range(col: str, lo, hi):
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= lo)
    if hi is not None:
        cond = cond & (F.col(col) < hi)
    return cond


def order_daily_demand_merge(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Daily demand table built by merging batches of ascending order-line ids, one batch
    replayed to show it adds nothing."""
    details, orders, products = read_order_tables(spark, data_dir)
    table = scratch_path(spark, "daily-merge")
    ranges = id_batches(details, "id", batches)
    for i, (lo, hi) in enumerate(ranges):
        order_demand.merge_batch(table, f"ids-{i}", details.where(_in_range("id", lo, hi)), orders, products)
    lo, hi = ranges[0]
    order_demand.merge_batch(table, "ids-0", details.where(_in_range("id", lo, hi)), orders, products)
    return order_demand.merged_table(spark, table)


def forecast_state_stream(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Each product's last three quantities, kept by a stream that gets the order lines in several parts."""
    out = scratch_path(spark, "state-stream")
    lines = spread_small_input(read_order_tables(spark, data_dir)[0])
    for part in range(batches):
        arrived = lines.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == part)
        arrived.write.mode("append").parquet(f"{out}/lines/order_details.parquet")
        forecast_state.run_forecast_state(spark, f"{out}/lines", data_dir, f"{out}/state", f"{out}/_checkpoint")
    return forecast_state.current_state(spark, f"{out}/state")


def quantity_fences_by_month(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Outlier fences as the export grows, from sketches that batches of lines add to a table."""
    tagged = C.tag_row_stages(C.type_raw_sales(spread_small_input(read_raw_sales(spark, data_dir))))
    lines = materialize(tagged.where(F.col("stage").isNull()).select("line_id", "fecha", "cantidad_pack"), "complete-lines")
    table = scratch_path(spark, "quantity-sketches")
    for part in [*range(batches), 0]:
        sketches.add_batch(lines.where(F.pmod(F.xxhash64("line_id"), F.lit(batches)) == part), table, f"part-{part}")
    return sketches.fences_by_month(sketches.read_sketches(spark, table))


def request_stream_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed request items from the deduplicating request stream."""
    out = scratch_path(spark, "request-intake")
    for _ in range(2):
        request_intake.run_request_intake(spark, data_dir, out, f"{out}/_checkpoint")
    return request_intake.read_items(spark, out)


def forecast_upsert(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Forecast table after upserting baseline forecasts batch by batch, plus a replay."""
    table = scratch_path(spark, "forecast-table")
    requests = read_requests(spark, data_dir)
    ranges = id_batches(requests, "request_id", batches)
    items = seeded_items(spark, data_dir).select(
        "request_id", "position", "product_name", "start_date", "days", "price", "state"
    )
    forecasts = FC.forecast_rows(materialize(FC.recursive_forecast(items, FC.moving_average_scorer), "forecasts"))
    for lo, hi in [*ranges, ranges[0]]:
        forecast_table.upsert_forecasts(forecasts.where(_in_range("request_id", lo, hi)), table)
    return forecast_table.read_forecasts(spark, table)
