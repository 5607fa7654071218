"""CSV export readers and writers (UTF-8, header row, quoted fields)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.sources.tables import CLEAN_SALES_SCHEMA

# Header names of the raw sales export and the columns they become.
RAW_HEADER_NAMES = {
    "Producto": "producto",
    "Cant": "cantidad",
    "Unidad": "unidad",
    "Valor Unitario": "valor_unitario",
    "Entrega Emision GRE": "fecha",
}


def read_raw_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw export as all-string columns.

    The first column is the export's index and becomes ``line_id``; the five named headers
    become the raw-table columns; other columns are ignored.
    """
    df = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    first = df.columns[0]
    renames = {"cantidad": "cant", "fecha": "entrega_emision_gre"}
    cols = [F.col(f"`{first}`").cast("string").alias("line_id")]
    for header, name in RAW_HEADER_NAMES.items():
        target = renames.get(name, name)
        cols.append((F.col(f"`{header}`") if header in df.columns else F.lit(None)).cast("string").alias(target))
    cols += [F.lit(None).cast("string").alias("serie_gre"), F.lit(None).cast("string").alias("observacion")]
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write with a header and no index, replacing any previous output."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').option("encoding", "UTF-8").csv(path)


def read_clean_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean sales CSV with its declared schema, failing on an unreadable value."""
    return (
        spark.read.schema(CLEAN_SALES_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


