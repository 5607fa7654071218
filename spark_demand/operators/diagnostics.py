"""Diagnostics of demand data and models: how products sell, how two samples differ, what a model relies on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_demand.session import materialize

#: Limits between regular and irregular demand: mean days between sales, and squared variation of quantities.
LONGEST_INTERVAL, MOST_VARIATION = 1.32, 0.49


def demand_patterns(daily: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """How often and how evenly each product sells between two days, with the pattern this makes.

    Only days with a positive quantity count; a product without one has no row.
    """
    days = (end - start).days + 1 if start and end else 0
    sold = daily.where(F.col("fecha").between(F.lit(start).cast("date"), F.lit(end).cast("date")) & (F.col("cantidad") > 0))
    stats = sold.groupBy("producto").agg(
        F.count(F.lit(1)).alias("dias_venta"), F.avg("cantidad").alias("_mean"), F.stddev_pop("cantidad").alias("_deviation")
    )
    often, evenly = F.col("intervalo") < LONGEST_INTERVAL, F.col("cv2") < MOST_VARIATION
    pattern = F.when(often & evenly, "suave").when(evenly, "intermitente").when(often, "errática").otherwise("grumosa")
    measured = stats.withColumns({"intervalo": F.lit(float(days)) / F.col("dias_venta"), "cv2": F.pow(F.col("_deviation") / F.col("_mean"), F.lit(2.0))})
    return measured.select("producto", "dias_venta", "intervalo", "cv2", pattern.alias("patron"))


def compare_distributions(left: DataFrame, right: DataFrame, variables: list[str]) -> DataFrame:
    """Size and mean of both samples per variable, and the largest gap between their cumulative shares.

    Values are compared at 6 decimals; nulls are left out.  Equal values are counted before anything is sorted, and
    running totals are taken within value ranges, to which the totals of the ranges below are added.  So no task
    sorts a whole variable.
    """

    def counted(df: DataFrame, in_left: int) -> DataFrame:
        value = F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.round(F.col(v).cast("double"), 6).alias("value")) for v in variables]))
        rows = df.select(value.alias("_v")).select("_v.*").where(F.col("value").isNotNull())
        return rows.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n")).select("variable", "value", (F.col("n") * in_left).alias("a"), (F.col("n") * (1 - in_left)).alias("b"))

    counts = counted(left, 1).unionByName(counted(right, 0)).groupBy("variable", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    ranged = materialize(counts.repartitionByRange("variable", "value").withColumn("part", F.spark_partition_id()), "value-counts")
    earlier = Window.partitionBy("variable").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("variable", "part").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    below = parts.select("variable", "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_below") for c in "ab"])
    totals = ranged.groupBy("variable").agg(
        F.sum("a").alias("a_n"), F.sum("b").alias("b_n"), *[(F.sum(F.col("value") * F.col(c)) / F.nullif(F.sum(c), F.lit(0))).alias(f"{c}_mean") for c in "ab"]
    )
    so_far = Window.partitionBy("variable", "part").orderBy("value")
    running = ranged.select("variable", "part", *[F.sum(c).over(so_far).alias(c) for c in "ab"]).join(below, ["variable", "part"]).join(totals, "variable")
    a, b = ((F.col(c) + F.col(f"{c}_below")) / F.nullif(F.col(f"{c}_n"), F.lit(0)) for c in "ab")
    distance = running.groupBy("variable").agg(F.max(F.abs(a - b)).alias("distance"))
    names = left.sparkSession.createDataFrame([(v,) for v in variables], "variable string")
    return names.join(totals, "variable", "left").join(distance, "variable", "left").select(
        "variable", *[F.coalesce(f"{c}_n", F.lit(0)).cast("long").alias(f"{c}_n") for c in "ab"], "a_mean", "b_mean", "distance"
    )


def _numbered(rows: DataFrame, keys: list[str], seed: int) -> DataFrame:
    """Number the rows of every ``variable`` from 0, in an order drawn by ``seed``.

    Rows are numbered within shares of the hash range, so that no task sorts all of them.
    """
    drawn = rows.withColumn("_drawn", F.xxhash64(F.lit(seed), "variable", *keys)).withColumn("_share", F.shiftrightunsigned("_drawn", 52))
    earlier = Window.partitionBy("variable").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    shares = drawn.groupBy("variable", "_share").agg(F.count(F.lit(1)).alias("_n"))
    before = shares.select("variable", "_share", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("variable", "_share").orderBy("_drawn", *keys))
    return drawn.withColumn("_place", place).join(before, ["variable", "_share"]).withColumn("number", F.col("_before") + F.col("_place") - 1).drop("_drawn", "_share", "_place", "_before")


def shuffle_inputs(rows: DataFrame, variables: list[str], keys: list[str], seed: int = 42) -> DataFrame:
    """All rows once per ``variable``, whose values are dealt out anew among them; other columns stay in place.

    ``keys`` tell rows apart.  The same rows and seed give the same deal.
    """
    repeated = rows.withColumn("variable", F.explode(F.array(*map(F.lit, variables))))
    donors = _numbered(repeated, keys, seed + 1).select("variable", "number", F.struct(*variables).alias("_donor"))
    paired = _numbered(repeated, keys, seed).join(donors, ["variable", "number"])
    return paired.withColumns({v: F.when(F.col("variable") == v, F.col(f"_donor.{v}")).otherwise(F.col(v)) for v in variables}).drop("_donor", "number")
