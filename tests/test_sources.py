import datetime as dt

import pytest
from pyspark.sql import functions as F

from spark_demand.sources.csv import read_clean_sales, read_raw_sales_csv, write_csv
from spark_demand.sources.tables import CLEAN_SALES_SCHEMA


def test_raw_csv_export_reads_as_strings(spark, tmp_path):
    path = tmp_path / "export.csv"
    # A made-up export in the original header layout, with an index column and an extra column.
    path.write_text(
        ',Producto,Cant,Unidad,Valor Unitario,Entrega Emision GRE,Otra\n'
        '0,"ARROZ X 5 KG",2,KG,"12,5","""3/4/2024""",x\n'
        '1,AVENA,,UND,3.0,2024-03-05,y\n',
        encoding="utf-8",
    )
    df = read_raw_sales_csv(spark, str(path))
    rows = df.orderBy("line_id").collect()
    assert df.columns[:6] == ["line_id", "producto", "cant", "unidad", "valor_unitario", "entrega_emision_gre"]
    assert all(f.dataType.typeName() == "string" for f in df.schema.fields)
    assert (rows[0]["line_id"], rows[0]["producto"], rows[0]["valor_unitario"], rows[0]["entrega_emision_gre"]) == (
        "0", "ARROZ X 5 KG", "12,5", '"3/4/2024"'
    )
    assert rows[1]["cant"] is None


def test_clean_csv_round_trip_and_failfast(spark, tmp_path):
    rows = [("AZÚCAR \"RUBIA\", 1", 2.5, 1.25, dt.date(2024, 2, 29), "Jueves", "verano", 1.252762968495368)]
    df = spark.createDataFrame(rows, CLEAN_SALES_SCHEMA)
    out = str(tmp_path / "clean")
    write_csv(df, out)
    write_csv(df, out)
    back = read_clean_sales(spark, out)
    assert back.collect() == df.collect()
    bad = tmp_path / "bad.csv"
    bad.write_text("producto,cantidad,valor_unitario,fecha,dia_semana,estacion,cantidad_log\nA,1,1,2024-13-45,Lunes,verano,0.1\n")
    with pytest.raises(Exception):
        read_clean_sales(spark, str(bad)).collect()


def test_order_tables_fail_with_source_error(spark, tmp_path):
    from spark_demand.sources.tables import read_order_tables

    with pytest.raises(Exception) as err:
        read_order_tables(spark, str(tmp_path / "missing"))[0].count()
    assert "PATH_NOT_FOUND" in str(err.value) or "does not exist" in str(err.value)


def test_typed_parquet_schema_is_declared(spark, small_dir):
    from spark_demand.sources.tables import read_table

    df = read_table(spark, small_dir, "customer_orders")
    assert dict(df.dtypes) == {"id": "bigint", "order_date": "timestamp_ntz"}
    assert df.where(F.col("id").isNull()).count() == 0
