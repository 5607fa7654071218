"""Cleaning job: raw sales-line export -> clean sales table, quarantine and reports.

Run it as ``python -m spark_demand.plans.cleaning INPUT OUTPUT`` where INPUT is the raw
export (Parquet, or CSV with ``--csv``) and OUTPUT a folder that receives ``clean_sales``,
``clean_sales_rejects``, ``raw_null_profile`` and ``cleaning_funnel``.  Every table is written
in overwrite mode, so a rerun after a stop replaces the output and never appends.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.functions.packs import base_product_name, pack_factor, pack_units
from spark_demand.operators import cleaning as C
from spark_demand.session import build_session, materialize, spread_small_input
from spark_demand.sources.csv import read_raw_sales_csv, write_csv
from spark_demand.sources.tables import RAW_SALES_SCHEMA, read_raw_sales


@dataclass
class StagedSales:
    staged: DataFrame
    fences: C.Fences


def stage_sales(raw: DataFrame, min_rows: int = 15, k: float = 1.5, strict_packs: bool = False) -> StagedSales:
    """Tag every raw line with the stage that drops it (null when kept).

    The row-level work (parsing, pack regexes) is written once; the fences, the support
    counts and every output then read that copy.
    """
    tagged = materialize(C.tag_row_stages(C.type_raw_sales(spread_small_input(raw)), strict_packs), "sales-tagged")
    fences = C.quantity_fences(tagged, k)
    converted = C.convert_packs(C.outlier_stage(tagged, fences))
    return StagedSales(C.support_stage(converted, min_rows), fences)


def run_cleaning_job(spark: SparkSession, input_path: str, output_dir: str, csv_input: bool = False, min_rows: int = 15) -> dict:
    """Write the clean sales table and its quarantine and reports; returns the funnel counts."""
    raw = read_raw_sales_csv(spark, input_path) if csv_input else spark.read.schema(RAW_SALES_SCHEMA).parquet(input_path)
    out = output_dir.rstrip("/")
    C.null_profile(C.type_raw_sales(raw)).write.mode("overwrite").parquet(f"{out}/raw_null_profile")
    staged = stage_sales(raw, min_rows=min_rows)
    write_csv(C.clean_lines(staged.staged), f"{out}/clean_sales")
    C.rejected_lines(staged.staged).write.mode("overwrite").parquet(f"{out}/clean_sales_rejects")
    funnel = C.funnel(spark, staged.staged, staged.fences)
    funnel.write.mode("overwrite").parquet(f"{out}/cleaning_funnel")
    return {r["stage"]: (r["removed"], r["remaining"]) for r in funnel.collect()}


# Named results over the raw export in ``data_dir``.


def raw_sales_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line with price and date parsed; parse failures are null."""
    return C.type_raw_sales(read_raw_sales(spark, data_dir))


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per required column before quantities are checked."""
    return C.null_profile(C.type_raw_sales(read_raw_sales(spark, data_dir)))


def quantity_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and Tukey fences of pack quantities (stage 4 input)."""
    tagged = C.tag_row_stages(C.type_raw_sales(read_raw_sales(spark, data_dir)))
    return C.fences_frame(spark, C.quantity_fences(tagged))


def approx_quantity_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and fences within a rank error of 0.1% of n."""
    tagged = C.tag_row_stages(C.type_raw_sales(read_raw_sales(spark, data_dir)))
    return C.approx_quantity_fences(tagged)


def _pack_table(spark: SparkSession, data_dir: str, strict: bool) -> DataFrame:
    names = read_raw_sales(spark, data_dir).select("producto").where(F.col("producto").isNotNull()).distinct()
    name = F.col("producto")
    return names.select(
        "producto",
        pack_factor(name, strict).alias("factor"),
        pack_units(name, strict).alias("units"),
        base_product_name(name, strict).alias("base_name"),
    )


def pack_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack factor, units and base name of every distinct raw product name."""
    return _pack_table(spark, data_dir, strict=False)


def pack_parse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`pack_parse`, with word boundaries around the pack and the final X."""
    return _pack_table(spark, data_dir, strict=True)


def _converted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_sales(spark, data_dir)
    tagged = materialize(C.tag_row_stages(C.type_raw_sales(spread_small_input(raw))), "sales-tagged")
    return C.convert_packs(C.outlier_stage(tagged, C.quantity_fences(tagged)))


def pack_normalized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines kept by the outlier stage, converted to base units under cleaned names."""
    return _converted_lines(spark, data_dir).where(F.col("stage").isNull()).select(
        "producto_original", "factor", "units", "producto", "cantidad", "valor_unitario",
        "fecha", "dia_semana", "estacion", "cantidad_log",
    )


def min_support_products(spark: SparkSession, data_dir: str, min_rows: int = 15) -> DataFrame:
    """Cleaned products with at least ``min_rows`` converted lines."""
    return C.product_support(_converted_lines(spark, data_dir)).where(F.col("lines") >= min_rows)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean sales table."""
    return C.clean_lines(stage_sales(read_raw_sales(spark, data_dir)).staged)


def clean_sales_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dropped raw line with the stage that dropped it."""
    return C.rejected_lines(stage_sales(read_raw_sales(spark, data_dir)).staged)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed and remaining per cleaning stage, with the outlier fences."""
    staged = stage_sales(read_raw_sales(spark, data_dir))
    return C.funnel(spark, staged.staged, staged.fences)


def clean_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and distinct products of the clean sales table."""
    return C.dataset_summary(clean_sales(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and an estimated distinct-product count of the clean sales table."""
    return C.approx_dataset_summary(clean_sales(spark, data_dir))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--csv", action="store_true", help="the input is the CSV export")
    parser.add_argument("--min-rows", type=int, default=15)
    args = parser.parse_args(argv)
    spark = build_session()
    for stage, (removed, remaining) in run_cleaning_job(spark, args.input, args.output, args.csv, args.min_rows).items():
        print(f"{stage}: removed {removed}, remaining {remaining}")


if __name__ == "__main__":
    main()
