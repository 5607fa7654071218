"""Holdout evaluation: rounded predictions, errors, error classes and accuracy metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_demand.functions.numeric import clamp_at_zero, round_half_even
from spark_demand.operators.quantiles import approx_quantiles, exact_quantiles

# Error classes, checked in this order (the first rule that holds wins).
WITHIN_ONE_UNIT = "Dentro del margen de ±1 unidad"
EXTREME_ERROR = "Outlier por cantidad extrema"
HIGH_RELATIVE_ERROR = "Mala predicción (Error Relativo Alto)"
ACCEPTABLE = "Predicción aceptable"

SCORED_COLUMNS = [
    "producto", "fecha", "cantidad", "prediccion_redondeada", "prediccion", "error_abs", "error_rel", "clasificacion_error",
]


def add_predictions(df: DataFrame, score: Column) -> DataFrame:
    """``prediccion`` = score clamped at 0; ``prediccion_redondeada`` = it rounded half to even."""
    return df.withColumn("prediccion", clamp_at_zero(score)).withColumn(
        "prediccion_redondeada", round_half_even(F.col("prediccion"))
    )


def add_errors(df: DataFrame) -> DataFrame:
    """Absolute error of the rounded prediction and the error relative to ``cantidad + 1e-5``."""
    error_abs = F.abs(F.col("cantidad") - F.col("prediccion_redondeada"))
    return df.withColumn("error_abs", error_abs).withColumn(
        "error_rel", F.try_divide(F.col("error_abs"), F.col("cantidad") + F.lit(1e-5))
    )


def error_threshold(scored: DataFrame, p: float = 0.95) -> float | None:
    """Linearly interpolated ``p``-quantile of ``error_abs`` over all rows."""
    return exact_quantiles(scored, "error_abs", [p])[1][0]


def classify_errors(scored: DataFrame, threshold: float | None, relative: float = 0.5) -> DataFrame:
    label = (
        F.when(F.col("error_abs") <= 1, F.lit(WITHIN_ONE_UNIT))
        .when(F.col("error_abs") > F.lit(threshold), F.lit(EXTREME_ERROR))
        .when(F.col("error_rel") > relative, F.lit(HIGH_RELATIVE_ERROR))
        .otherwise(F.lit(ACCEPTABLE))
    )
    return scored.withColumn("clasificacion_error", label)


def score_holdout(validation: DataFrame, score: Column, p: float = 0.95) -> DataFrame:
    """Predictions, errors and error classes for validation rows given a score column."""
    scored = add_errors(add_predictions(validation, score)).select(
        "producto", "fecha", "cantidad", "prediccion_redondeada", "prediccion", "error_abs", "error_rel"
    )
    return classify_errors(scored, error_threshold(scored, p)).select(*SCORED_COLUMNS)


def metrics(scored: DataFrame, label: str = "cantidad", pred: str = "prediccion_redondeada", by: list[str] | None = None) -> DataFrame:
    """R², MAE and SMAPE (0-200) of rounded predictions, in one aggregation; one row per group with ``by``.

    When every label is equal, R² is 1 for a perfect prediction and 0 otherwise.
    """
    y, r = F.col(label), F.col(pred)
    agg = scored.groupBy(*(by or [])).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((y - r) * (y - r)).alias("ss_res"),
        F.var_pop(y).alias("var_y"),
        F.avg(F.abs(y - r)).alias("mae"),
        F.avg(F.lit(2.0) * F.abs(r - y) / (F.abs(y) + F.abs(r) + F.lit(1e-8))).alias("smape_frac"),
    )
    ss_tot = F.col("var_y") * F.col("n")
    r2 = (
        F.when(F.col("n") == 0, F.lit(None).cast("double"))
        .when(ss_tot == 0, F.when(F.col("ss_res") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("ss_res") / ss_tot)
    )
    return agg.select(
        *(by or []),
        F.col("n").cast("long").alias("n"),
        r2.alias("r2"),
        F.col("mae"),
        (F.lit(100.0) * F.col("smape_frac")).alias("smape"),
    )


def actual_vs_predicted(scored: DataFrame) -> DataFrame:
    """The per-product actual and predicted daily series behind the accuracy chart."""
    return scored.select(
        "fecha", "producto", "cantidad", F.col("prediccion_redondeada").alias("predicho")
    ).orderBy("producto", "fecha")


def approx_error_percentile(scored: DataFrame, p: float = 0.95, relative_error: float = 0.001) -> DataFrame:
    """``p``-quantile of ``error_abs`` within ``relative_error * n`` ranks (an input value)."""
    return scored.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        approx_quantiles(F.col("error_abs"), [p], relative_error)[0].alias("p95"),
    )
