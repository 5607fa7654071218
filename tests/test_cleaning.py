import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spark_demand.operators import cleaning as C
from spark_demand.operators.quantiles import exact_quantiles
from spark_demand.plans.cleaning import stage_sales
from spark_demand.sources.tables import RAW_SALES_SCHEMA


def _raw(spark, rows):
    # Made-up sales lines for the test: (line_id, producto, cant, unidad, valor_unitario, fecha).
    full = [(*r, None, None) for r in rows]
    return spark.createDataFrame(full, RAW_SALES_SCHEMA)


def test_fence_examples(spark):
    for values, lower, upper in [([1, 2, 3, 10], -2.75, 9.25), ([1, 2, 3, 4, 7], -1.0, 7.0)]:
        rows = [(str(i), "ARROZ", str(v), "KG", "1", "1/1/2024") for i, v in enumerate(values)]
        fences = C.quantity_fences(C.tag_row_stages(C.type_raw_sales(_raw(spark, rows))))
        assert (fences.lower, fences.upper) == (lower, upper)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60), st.sampled_from([0.05, 0.25, 0.5, 0.75, 0.95]))
def test_exact_quantiles_match_numpy(spark, values, p):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    n, (q,) = exact_quantiles(df, "x", [p], buckets=4)
    assert n == len(values)
    assert abs(q - float(np.quantile(np.array(values, dtype=float), p))) < 1e-9


def test_stages_on_made_up_lines(spark):
    rows = [
        ("1", "ARROZ X 5 KG", "2", "KG", "20", "1/2/2024"),
        ("2", None, "2", "KG", "20", "1/2/2024"),
        ("3", "ARROZ X 5 KG", "", "KG", "20", "1/2/2024"),
        ("4", "ARROZ X 5 KG", "dos", "KG", "20", "1/2/2024"),
        ("5", "ARROZ X 5 KG", "1,5", "KG", "20", "1/2/2024"),
        ("6", "ARROZ X 5 KG", "2", "KG", "S/ 3", "1/2/2024"),
        ("7", "ARROZ X 5 KG", "2", "KG", "20", "2/30/2024"),
        ("8", "X 5 KG", "2", "KG", "20", "1/2/2024"),
    ]
    staged = stage_sales(_raw(spark, rows), min_rows=1).staged
    got = {r["line_id"]: r["stage"] for r in staged.select("line_id", "stage").collect()}
    assert got == {
        "1": None, "2": "incomplete", "3": "incomplete", "4": "quantity_not_numeric", "5": "quantity_not_numeric",
        "6": "incomplete", "7": "incomplete", "8": "low_support",
    }
    kept = C.clean_lines(staged).first()
    assert (kept["producto"], kept["cantidad"], kept["valor_unitario"]) == ("ARROZ", 10.0, 4.0)


def test_support_bound_is_inclusive(spark):
    rows = [(f"a{i}", "AVENA", "1", "KG", "2", "1/1/2024") for i in range(15)]
    rows += [(f"b{i}", "TRIGO", "1", "KG", "2", "1/1/2024") for i in range(14)]
    clean = C.clean_lines(stage_sales(_raw(spark, rows)).staged)
    assert {r["producto"] for r in clean.select("producto").distinct().collect()} == {"AVENA"}


def test_funnel_laws_on_odd_data(spark, data_root):
    from spark_demand.sources.tables import read_raw_sales

    raw = read_raw_sales(spark, f"{data_root}/odd")
    staged = stage_sales(raw)
    funnel = {r["stage"]: r for r in C.funnel(spark, staged.staged, staged.fences).collect()}
    assert funnel["read"]["remaining"] == raw.count()
    previous = funnel["read"]["remaining"]
    for stage in C.STAGES[1:]:
        assert funnel[stage]["remaining"] == previous - funnel[stage]["removed"]
        previous = funnel[stage]["remaining"]
    clean = C.clean_lines(staged.staged).count()
    rejects = C.rejected_lines(staged.staged)
    assert previous == clean
    assert clean + rejects.count() == raw.count()
    per_stage = {r["stage"]: r["count"] for r in rejects.groupBy("stage").count().collect()}
    for stage in C.STAGES[1:]:
        assert per_stage.get(stage, 0) == funnel[stage]["removed"]


def test_pack_conversion_preserves_value(spark, data_root):
    from spark_demand.plans.cleaning import pack_normalized_lines

    lines = pack_normalized_lines(spark, f"{data_root}/sf0.001").where(F.col("factor") != 0)
    raw_value = F.col("cantidad") / F.col("factor") * (F.col("valor_unitario") * F.col("factor"))
    bad = lines.where(F.abs(F.col("cantidad") * F.col("valor_unitario") - raw_value) > 1e-6 * F.abs(raw_value) + 1e-9)
    assert bad.count() == 0


def test_approximate_results_within_stated_error(spark, data_root):
    from spark_demand.plans import cleaning

    folder = f"{data_root}/odd"
    exact = cleaning.quantity_fences(spark, folder).first()
    approx = cleaning.approx_quantity_fences(spark, folder).first()
    assert approx["n"] == exact["n"]
    raw = cleaning.C.tag_row_stages(cleaning.C.type_raw_sales(cleaning.read_raw_sales(spark, folder)))
    values = sorted(r[0] for r in raw.where("stage is null").select("cantidad_pack").collect())
    n = len(values)
    for q, p in ((approx["q1"], 0.25), (approx["q3"], 0.75)):
        ranks = [i for i, v in enumerate(values) if v == q]
        assert ranks and min(abs(r - p * (n - 1)) for r in ranks) <= 0.01 * n
    assert approx["iqr"] == approx["q3"] - approx["q1"]
    summary = cleaning.clean_dataset_summary(spark, folder).first()
    estimate = cleaning.approx_distinct_products(spark, folder).first()
    assert estimate["rows"] == summary["rows"]
    assert abs(estimate["products"] - summary["products"]) <= 0.15 * summary["products"]


def test_results_ignore_input_order_and_partitioning(spark, data_root):
    from spark_demand.operators import panel as P
    from spark_demand.sources.tables import read_raw_sales

    raw = read_raw_sales(spark, f"{data_root}/sf0.001")
    shuffled = raw.orderBy(F.xxhash64("line_id", "producto", "cant", "entrega_emision_gre")).repartition(5)

    def rows(df):
        rounded = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]
        return sorted(rounded, key=repr)

    def clean_and_daily(df):
        clean = C.clean_lines(stage_sales(df).staged)
        return rows(clean), rows(P.daily_demand(clean))

    assert clean_and_daily(raw) == clean_and_daily(shuffled)
