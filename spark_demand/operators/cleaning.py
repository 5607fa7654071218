"""Cleaning of the raw sales-line export into typed, outlier-filtered lines in base units.

The stages run in a fixed order, and the order is part of the result:

1. ``read``                 -- type price and date (failures become null);
2. ``incomplete``           -- drop lines missing product, quantity, unit, price or date;
3. ``quantity_not_numeric`` -- drop lines whose quantity is not a decimal number;
4. ``outlier``              -- keep quantities inside Tukey fences computed over all lines that
   reached this stage (quantities still in packs);
5. pack conversion          -- quantity x pack factor, price / factor, base product name;
6. ``low_support``          -- keep products with at least ``min_rows`` converted lines.

Instead of filtering stage by stage, :func:`stage_sales` tags every raw line with the first
stage that drops it.  The clean table, the quarantine of dropped lines and the funnel report
are all projections of that one tagged table, so they agree by construction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_demand.functions.calendar import parse_sale_date, season_name, weekday_name
from spark_demand.functions.numeric import log_quantity
from spark_demand.functions.packs import base_product_name, pack_factor, pack_units
from spark_demand.functions.text import is_missing_text, parse_decimal, parse_decimal_comma
from spark_demand.operators.quantiles import approx_quantiles, exact_quantiles, iqr_fences

STAGES = ["read", "incomplete", "quantity_not_numeric", "outlier", "low_support"]
CLEAN_COLUMNS = ["producto", "cantidad", "valor_unitario", "fecha", "dia_semana", "estacion", "cantidad_log"]
REQUIRED_COLUMNS = ["producto", "cantidad", "unidad", "valor_unitario", "fecha"]


@dataclass(frozen=True)
class Fences:
    n: int
    q1: float | None
    q3: float | None
    iqr: float | None
    lower: float | None
    upper: float | None


def type_raw_sales(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed price and date; line id, product, quantity, unit and columns to ``keep`` stay as they are."""
    return raw.select(
        "line_id",
        "producto",
        "cant",
        "unidad",
        parse_decimal_comma(F.col("valor_unitario")).alias("valor_unitario"),
        parse_sale_date(F.col("entrega_emision_gre")).alias("fecha"),
        *(keep or []),
    )


def incomplete_condition(typed: DataFrame) -> Column:
    return (
        is_missing_text(F.col("producto"))
        | is_missing_text(F.col("cant"))
        | is_missing_text(F.col("unidad"))
        | F.col("valor_unitario").isNull()
        | F.col("fecha").isNull()
    )


def null_profile(typed: DataFrame) -> DataFrame:
    """Missing values per required column, after price and date parsing.

    Text fields are missing when null or empty; price and date when their parse is null.
    """
    counts = typed.agg(
        F.count_if(is_missing_text(F.col("producto"))).alias("producto"),
        F.count_if(is_missing_text(F.col("cant"))).alias("cantidad"),
        F.count_if(is_missing_text(F.col("unidad"))).alias("unidad"),
        F.count_if(F.col("valor_unitario").isNull()).alias("valor_unitario"),
        F.count_if(F.col("fecha").isNull()).alias("fecha"),
    )
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column"), F.col(c).alias("missing"))
                    for i, c in enumerate(REQUIRED_COLUMNS)
                ]
            )
        ).alias("r")
    )
    return stacked.select(
        F.col("r.position").cast("int").alias("position"),
        F.col("r.column").alias("column"),
        F.col("r.missing").cast("long").alias("missing"),
    )


def tag_row_stages(typed: DataFrame, strict_packs: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Add the parsed quantity, the row-level drop stage (2 or 3) and the pack conversion."""
    quantity = parse_decimal(F.col("cant"))
    row_stage = F.when(incomplete_condition(typed), F.lit("incomplete")).when(
        quantity.isNull(), F.lit("quantity_not_numeric")
    )
    factor = pack_factor(F.col("producto"), strict_packs)
    base = base_product_name(F.col("producto"), strict_packs)
    return typed.select(
        "line_id",
        F.col("producto").alias("producto_original"),
        "cant",
        "unidad",
        F.col("valor_unitario").alias("precio_pack"),
        "fecha",
        quantity.alias("cantidad_pack"),
        row_stage.alias("stage"),
        factor.alias("factor"),
        pack_units(F.col("producto"), strict_packs).alias("units"),
        F.when(base != F.lit(""), base).alias("base_name"),
        *(keep or []),
    )


def quantity_fences(tagged: DataFrame, k: float = 1.5) -> Fences:
    """Exact quartiles and fences of pack quantities over lines that pass stages 2 and 3."""
    reaching = tagged.where(F.col("stage").isNull()).select("cantidad_pack")
    n, (q1, q3) = exact_quantiles(reaching, "cantidad_pack", [0.25, 0.75])
    iqr, lower, upper = iqr_fences(q1, q3, k)
    return Fences(n, q1, q3, iqr, lower, upper)


def approx_quantity_fences(tagged: DataFrame, k: float = 1.5, relative_error: float = 0.001) -> DataFrame:
    """Quartiles within ``relative_error * n`` ranks, for exports too large for exact ranks."""
    reaching = tagged.where(F.col("stage").isNull())
    q = reaching.agg(
        F.count(F.lit(1)).alias("n"),
        approx_quantiles(F.col("cantidad_pack"), [0.25, 0.75], relative_error).alias("q"),
    )
    q1, q3 = F.col("q")[0], F.col("q")[1]
    iqr = q3 - q1
    return q.select(
        F.col("n").cast("long").alias("n"),
        q1.alias("q1"),
        q3.alias("q3"),
        iqr.alias("iqr"),
        (q1 - F.lit(k) * iqr).alias("lower"),
        (q3 + F.lit(k) * iqr).alias("upper"),
    )


def fences_frame(spark, fences: Fences) -> DataFrame:
    schema = "n bigint, q1 double, q3 double, iqr double, lower double, upper double"
    return spark.createDataFrame([(fences.n, fences.q1, fences.q3, fences.iqr, fences.lower, fences.upper)], schema)


def convert_packs(tagged: DataFrame) -> DataFrame:
    """Base-unit quantity and price, cleaned name and calendar labels (stage 5)."""
    cantidad = F.col("cantidad_pack") * F.col("factor")
    return tagged.withColumns(
        {
            "producto": F.col("base_name"),
            "cantidad": cantidad,
            "valor_unitario": F.try_divide(F.col("precio_pack"), F.when(F.col("factor") != 0, F.col("factor"))),
            "dia_semana": weekday_name(F.col("fecha")),
            "estacion": season_name(F.col("fecha")),
            "cantidad_log": log_quantity(cantidad),
        }
    )


def outlier_stage(tagged: DataFrame, fences: Fences) -> DataFrame:
    """Tag lines outside ``[lower, upper]`` (ends included) as outliers."""
    if fences.lower is None:
        return tagged
    inside = F.col("cantidad_pack").between(F.lit(fences.lower), F.lit(fences.upper))
    return tagged.withColumn("stage", F.coalesce(F.col("stage"), F.when(~inside, F.lit("outlier"))))


def product_support(converted: DataFrame) -> DataFrame:
    """Converted lines per non-null cleaned name among lines that passed stages 2-4."""
    return (
        converted.where(F.col("stage").isNull() & F.col("producto").isNotNull())
        .groupBy("producto")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def support_stage(converted: DataFrame, min_rows: int = 15) -> DataFrame:
    """Tag lines of products with fewer than ``min_rows`` lines, or without a name."""
    support = product_support(converted).where(F.col("lines") >= min_rows).select(
        "producto", F.lit(True).alias("_supported")
    )
    joined = converted.join(support, "producto", "left")
    low = F.col("_supported").isNull()
    return joined.withColumn("stage", F.coalesce(F.col("stage"), F.when(low, F.lit("low_support")))).drop("_supported")


def clean_lines(staged: DataFrame) -> DataFrame:
    """The clean sales table: kept lines with the seven output columns in order."""
    return staged.where(F.col("stage").isNull()).select(*CLEAN_COLUMNS)


def rejected_lines(staged: DataFrame) -> DataFrame:
    """Every dropped raw line with the first stage that dropped it."""
    return staged.where(F.col("stage").isNotNull()).select(
        "line_id", F.col("producto_original").alias("producto"), "stage"
    )


def funnel(spark, staged: DataFrame, fences: Fences) -> DataFrame:
    """Rows read, removed and remaining per stage, with the fences on the outlier row."""
    counts = {r["stage"]: r["n"] for r in staged.groupBy("stage").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    rows, remaining = [], total
    for step, stage in enumerate(STAGES, start=1):
        removed = 0 if stage == "read" else counts.get(stage, 0)
        remaining -= removed
        lower = fences.lower if stage == "outlier" else None
        upper = fences.upper if stage == "outlier" else None
        rows.append((step, stage, removed, remaining, lower, upper))
    schema = "step int, stage string, removed bigint, remaining bigint, lower double, upper double"
    return spark.createDataFrame(rows, schema)


def dataset_summary(clean: DataFrame) -> DataFrame:
    """Row count, column count and exact number of distinct non-null products."""
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(clean.columns)).cast("int").alias("columns"),
        F.count_distinct("producto").alias("products"),
    ).select(F.col("rows").cast("long"), "columns", F.col("products").cast("long"))


def approx_dataset_summary(clean: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct products."""
    return clean.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.approx_count_distinct("producto", rsd).cast("long").alias("products"),
    )


