"""Order history of the shop database and the per-product state the forecasts start from.

Line order within a product is ``order_date`` ascending with null dates last, ties broken by
the line id, so lags and tails are deterministic even for lines of the same order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_demand.functions.numeric import log_quantity
from spark_demand.operators.sequence import previous_values

HISTORY_COLUMNS = ["order_detail_id", "order_date", "product_name", "quantity"]
UNDATED_CHUNK = dt.date(9999, 12, 31)


def order_history(details: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join of order lines to their order and product; ids are unique in both."""
    lines = details.select(
        F.col("id").alias("order_detail_id"), F.col("order_id"), F.col("product_id"), F.col("quantity")
    )
    heads = orders.select(F.col("id").alias("order_id"), "order_date")
    names = products.select(F.col("id").alias("product_id"), "product_name")
    return lines.join(heads, "order_id").join(names, "product_id").select(*HISTORY_COLUMNS)


def order_history_rejects(details: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines the history join drops, with the reason (no order, no product or both)."""
    heads = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_has_order"))
    names = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_has_product"))
    flagged = details.join(heads, "order_id", "left").join(names, "product_id", "left")
    no_order = F.col("_has_order").isNull()
    no_product = F.col("_has_product").isNull()
    reason = (
        F.when(no_order & no_product, F.lit("no_order_no_product"))
        .when(no_order, F.lit("no_order"))
        .when(no_product, F.lit("no_product"))
    )
    return flagged.where(no_order | no_product).select("id", "order_id", "product_id", "quantity", reason.alias("reason"))


def _line_order(desc: bool = False) -> list[Column]:
    if desc:
        return [F.col("order_date").desc_nulls_first(), F.col("order_detail_id").desc()]
    return [F.col("order_date").asc_nulls_last(), F.col("order_detail_id").asc()]


def named_history(history: DataFrame) -> DataFrame:
    return history.where(F.col("product_name").isNotNull())


def _window_stats(frame: Column) -> tuple[Column, Column]:
    """Mean and sample deviation of the non-null values in an array of ``{v}`` structs."""
    values = F.filter(F.transform(frame, lambda s: s["v"]), lambda v: v.isNotNull())
    size = F.size(values)
    mean = F.when(size > 0, F.aggregate(values, F.lit(0.0), lambda a, v: a + v) / size)
    squares = F.aggregate(values, F.lit(0.0), lambda a, v: a + (v - mean) * (v - mean))
    std = F.when(size >= 2, F.sqrt(squares / (size - 1))).otherwise(F.lit(0.0))
    return mean, std


def _with_logs(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "cantidad_log_lag_1": log_quantity(F.coalesce(F.col("cantidad_lag_1"), F.lit(0.0))),
            "cantidad_log_rolling_mean_3": log_quantity(F.col("cantidad_rolling_mean_3")),
            "cantidad_log_rolling_std_3": log_quantity(F.col("cantidad_rolling_std_3")),
        }
    )


def history_line_features(history: DataFrame) -> DataFrame:
    """Serving-style features per order line: lag, and mean and sample deviation over the
    current and two previous lines (partial windows count; a single value has deviation 0).

    Logs are ``ln(1 + statistic)``; a missing lag counts as 0 for its log.  The previous
    lines are found per (product, day) chunk, so a hot product is spread over many tasks.
    """
    lines = named_history(history)
    # Lines without a date sort last, so they form the last chunk of their product.
    chunk = F.coalesce(F.to_date("order_date"), F.lit(UNDATED_CHUNK))
    prev = previous_values(lines, "product_name", chunk, _line_order(), "quantity", n=2)
    frame = F.filter(F.array("_prev_2", "_prev_1", F.struct(F.col("quantity").alias("v"))), lambda s: s.isNotNull())
    mean, std = _window_stats(frame)
    lag = F.col("_prev_1")["v"]
    return _with_logs(
        prev.select(
            *HISTORY_COLUMNS,
            lag.alias("cantidad_lag_1"),
            mean.alias("cantidad_rolling_mean_3"),
            std.alias("cantidad_rolling_std_3"),
        )
    )


def last_line_features(state: DataFrame) -> DataFrame:
    """The line features of each product's last line, from its last three quantities.

    Equal to the last row of :func:`history_line_features` for that product.
    """
    frame = F.transform("ultimos", lambda q: F.struct(q.alias("v")))
    mean, std = _window_stats(frame)
    lag = F.try_element_at(F.col("ultimos"), F.lit(-2))
    return _with_logs(
        state.select(
            "product_name",
            lag.alias("cantidad_lag_1"),
            mean.alias("cantidad_rolling_mean_3"),
            std.alias("cantidad_rolling_std_3"),
        )
    )


def history_preview(history: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` lines by order date (null dates last, ties by id), numbered from 1."""
    first = history.orderBy(*_line_order()).limit(n)
    rank = F.row_number().over(Window.orderBy(*_line_order())).cast("int")
    return first.select(rank.alias("rank"), *HISTORY_COLUMNS)


def last_lines(history: DataFrame, n: int = 3) -> DataFrame:
    """The last ``n`` lines of every product with a name."""
    w = Window.partitionBy("product_name").orderBy(*_line_order(desc=True))
    return named_history(history).withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def recent_history(details: DataFrame, orders: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The lines of :func:`order_history` that are among the last ``n`` of their product id.

    They hold the last ``n`` lines of every name.  Names are long and join only these few lines, so tasks sort numbers only.
    """
    heads = orders.select(F.col("id").alias("order_id"), "order_date")
    lines = details.where(F.col("product_id").isNotNull()).withColumnRenamed("id", "order_detail_id").join(heads, "order_id")
    w = Window.partitionBy("product_id").orderBy(*_line_order(desc=True))
    last = lines.select("order_detail_id", "order_date", "product_id", "quantity").withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    return last.join(products.select(F.col("id").alias("product_id"), "product_name"), "product_id").select(*HISTORY_COLUMNS)


def last_quantities(history: DataFrame, n: int = 3) -> DataFrame:
    """Per product, the quantities of its last ``n`` lines, oldest first, nulls kept.

    ``row_number() <= n`` over a descending window is planned as a group limit that is also
    applied before the shuffle, so each task forwards at most ``n`` lines per product.
    """
    w = Window.partitionBy("product_name").orderBy(*_line_order(desc=True))
    top = last_lines(history, n).withColumn("_r", F.row_number().over(w))
    grouped = top.groupBy("product_name").agg(
        F.sort_array(F.collect_list(F.struct(F.col("_r"), F.col("quantity"))), asc=False).alias("_s")
    )
    return grouped.select("product_name", F.transform("_s", lambda s: s["quantity"]).alias("ultimos"))


def last_quantities_by_day(history: DataFrame, n: int = 3, through: dt.date | None = None) -> DataFrame:
    """Per product and calendar day, the last ``n`` quantities of lines dated on or before it.

    One row per product and day from its first dated line through ``through`` (default: the
    last dated line overall), gaps carried forward, so a request can look its start date up
    with an equi-join instead of pairing it with every earlier line.  Lines without a date
    are left out.  The table grows with products x days, not with the number of lines.
    """
    dated = named_history(history).where(F.col("order_date").isNotNull()).withColumn("_day", F.to_date("order_date"))
    w = Window.partitionBy("product_name", "_day").orderBy(*_line_order(desc=True))
    tails = (
        dated.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= n)
        .groupBy("product_name", "_day")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("_r"), F.col("quantity"))), asc=False).alias("_s"))
        .select("product_name", "_day", F.transform("_s", lambda s: s["quantity"]).alias("_tail"))
    )
    over_days = Window.partitionBy("product_name").orderBy("_day")
    parts = [F.coalesce(F.lag("_tail", k).over(over_days), F.array().cast("array<double>")) for k in range(n - 1, 0, -1)]
    joined = F.concat(*parts, F.col("_tail"))
    through_day = tails.select(
        "product_name", F.col("_day").alias("fecha"),
        F.slice(joined, F.greatest(F.size(joined) - n + 1, F.lit(1)), n).alias("ultimos"),
    )
    if through is None:
        through = tails.agg(F.max("_day").alias("end")).first()["end"]
    if through is None:
        return through_day
    spans = through_day.groupBy("product_name").agg(F.min("fecha").alias("_first"))
    dense = spans.where(F.col("_first") <= F.lit(through)).select(
        "product_name", F.explode(F.sequence("_first", F.lit(through), F.expr("INTERVAL 1 DAY"))).alias("fecha")
    )
    filled = dense.join(through_day, ["product_name", "fecha"], "left")
    ffill = Window.partitionBy("product_name").orderBy("fecha").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("product_name", "fecha", F.last("ultimos", ignorenulls=True).over(ffill).alias("ultimos"))
