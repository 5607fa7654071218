import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from spark_demand.streaming import forecast_state, order_demand, request_intake, sales_validation

RAW_COLUMNS = ["line_id", "producto", "cant", "unidad", "valor_unitario", "entrega_emision_gre", "serie_gre", "observacion"]


def _write(path, columns, rows, types=None):
    arrays = {c: [r[i] for r in rows] for i, c in enumerate(columns)}
    table = pa.table({c: pa.array(v, type=(types or {}).get(c, pa.string())) for c, v in arrays.items()})
    pq.write_table(table, path)


def test_sales_stream_resumes_without_loss_or_duplicates(spark, tmp_path):
    src, out = tmp_path / "src", tmp_path / "out"
    src.mkdir()
    # Made-up raw sales lines, including a repeated line and rejects.
    first = [
        ("1", "ARROZ X 5 KG", "2", "KG", "20", "1/2/2024", None, None),
        ("1", "ARROZ X 5 KG", "2", "KG", "20", "1/2/2024", None, None),
        ("2", None, "2", "KG", "20", "1/2/2024", None, None),
        ("3", "AVENA", "dos", "KG", "3", "1/2/2024", None, None),
    ]
    second = [("4", "X 5 KG", "1", "KG", "5", "2024-01-03", None, None), ("5", "SAL", "1,5", "KG", "1", "1/3/2024", None, None)]
    _write(str(src / "ventas_raw_1.parquet"), RAW_COLUMNS, first)
    checkpoint = str(tmp_path / "cp")
    sales_validation.run_sales_validation(spark, str(src), str(out), checkpoint)
    _write(str(src / "ventas_raw_2.parquet"), RAW_COLUMNS, second)
    sales_validation.run_sales_validation(spark, str(src), str(out), checkpoint)
    sales_validation.run_sales_validation(spark, str(src), str(out), checkpoint)
    accepted = sales_validation.read_accepted(spark, str(out)).collect()
    rejects = {r["line_id"]: r["reason"] for r in sales_validation.read_quarantine(spark, str(out)).collect()}
    assert sorted((r["line_id"], r["producto"], r["cantidad"]) for r in accepted) == [("1", "ARROZ", 10.0), ("1", "ARROZ", 10.0), ("4", None, 5.0)]
    assert rejects == {"2": "incomplete", "3": "quantity_not_numeric", "5": "quantity_not_numeric"}


def test_order_demand_stream_updates_old_days(spark, tmp_path):
    lines, tables = tmp_path / "lines", tmp_path / "tables"
    lines.mkdir()
    tables.mkdir()
    day = dt.datetime(2024, 1, 1, 9)
    _write(str(tables / "customer_orders.parquet"), ["id", "order_date"], [(1, day), (2, day + dt.timedelta(days=1))],
           {"id": pa.int64(), "order_date": pa.timestamp("us")})
    _write(str(tables / "products.parquet"), ["id", "product_name"], [(10, "A"), (11, None)], {"id": pa.int64()})
    types = {"id": pa.int64(), "order_id": pa.int64(), "product_id": pa.int64(), "quantity": pa.float64()}
    cols = ["id", "order_id", "product_id", "quantity"]
    _write(str(lines / "order_details_1.parquet"), cols, [(1, 1, 10, 2.0), (2, 2, 10, None), (3, 2, 11, 1.0)], types)
    out, cp = str(tmp_path / "daily"), str(tmp_path / "cp")
    order_demand.run_order_demand(spark, str(lines), str(tables), out, cp)
    # A line added late to the first order, with a high id.
    _write(str(lines / "order_details_2.parquet"), cols, [(900, 1, 10, 3.0), (901, 9, 10, 1.0)], types)
    order_demand.run_order_demand(spark, str(lines), str(tables), out, cp)
    order_demand.run_order_demand(spark, str(lines), str(tables), out, cp)
    got = {(r["product_name"], r["fecha"]): (r["cantidad"], r["lineas"]) for r in order_demand.read_daily(spark, out).collect()}
    assert got == {("A", dt.date(2024, 1, 1)): (5.0, 2), ("A", dt.date(2024, 1, 2)): (None, 1)}


def test_merge_replay_adds_nothing(spark, tmp_path):
    day = dt.datetime(2024, 1, 1, 9)
    orders = spark.createDataFrame([(1, day), (2, day + dt.timedelta(days=1))], "id bigint, order_date timestamp_ntz")
    products = spark.createDataFrame([(10, "A")], "id bigint, product_name string")
    lines = spark.createDataFrame([(i, 1, 10, 1.0) for i in range(1, 7)] + [(7, 2, 10, None)], "id bigint, order_id bigint, product_id bigint, quantity double")
    table = str(tmp_path / "merge")
    for batch, part in (("b1", "id <= 3"), ("b2", "id > 3"), ("b1", "id <= 3")):
        order_demand.merge_batch(table, batch, lines.where(part), orders, products)
    rows = lambda: {(r["fecha"].day, r["cantidad"], r["lineas"]) for r in order_demand.merged_table(spark, table).collect()}
    assert rows() == {(1, 6.0, 6), (2, None, 1)}
    # A corrected batch takes the place of the first one.
    order_demand.merge_batch(table, "b1", lines.where("id <= 2"), orders, products)
    assert rows() == {(1, 5.0, 5), (2, None, 1)}


def test_forecast_state_follows_late_lines(spark, tmp_path):
    lines, tables, state, cp = (str(tmp_path / n) for n in ("lines", "tables", "state", "cp"))
    may = lambda d: dt.datetime(2024, 5, d, 9)
    orders = spark.createDataFrame([(1, may(1)), (2, may(2)), (3, may(3)), (4, may(4)), (5, None)], "id bigint, order_date timestamp_ntz")
    orders.write.parquet(f"{tables}/customer_orders.parquet")
    spark.createDataFrame([(10, "A"), (11, None), (12, "B")], "id bigint, product_name string").write.parquet(f"{tables}/products.parquet")

    def arrive(rows):
        schema = "id bigint, order_id bigint, product_id bigint, quantity double"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{lines}/order_details.parquet")
        forecast_state.run_forecast_state(spark, lines, tables, state, cp)
        return {r["product_name"]: r["ultimos"] for r in forecast_state.current_state(spark, state).collect()}

    assert arrive([(1, 1, 10, 2.0), (2, 3, 10, 6.0), (3, 4, 10, 0.0), (4, 1, 11, 9.0)]) == {"A": [2.0, 6.0, 0.0]}
    assert arrive([(5, 2, 10, 4.0), (6, 1, 12, None)]) == {"A": [4.0, 6.0, 0.0], "B": [None]}
    assert arrive([(7, 1, 10, 7.0), (8, 5, 12, 1.0)]) == {"A": [4.0, 6.0, 0.0], "B": [None, 1.0]}
    # Stopped and started again without new lines.
    forecast_state.run_forecast_state(spark, lines, tables, state, cp)
    assert forecast_state.current_state(spark, state).where("product_name = 'A'").first()["ultimos"] == [4.0, 6.0, 0.0]


def test_request_intake_processes_each_id_once(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    cols = ["request_id", "received_at", "body"]
    types = {"request_id": pa.int64(), "received_at": pa.timestamp("us")}
    t = dt.datetime(2025, 1, 2)
    # Made-up request bodies; request 1 arrives twice, the second time in a later file.
    body = '{"days": 2, "date": "2025-01-02", "products": [{"productName": "A", "price": 1.5}]}'
    _write(str(src / "forecast_requests_1.parquet"), cols, [(1, t, body), (2, t, None)], types)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    request_intake.run_request_intake(spark, str(src), out, cp)
    _write(str(src / "forecast_requests_2.parquet"), cols, [(1, t, body), (3, t, body)], types)
    request_intake.run_request_intake(spark, str(src), out, cp)
    items = sorted((r["request_id"], r["position"]) for r in request_intake.read_items(spark, out).collect())
    rejects = {r["request_id"]: r["reason"] for r in request_intake.read_rejects(spark, out).collect()}
    assert items == [(1, 0), (3, 0)]
    assert rejects == {2: "no_body"}
