import datetime as dt

import pytest
from pyspark.sql import functions as F

from spark_demand.operators import features as FE
from spark_demand.operators import panel as P
from spark_demand.plans.panel import build_panel
from spark_demand.sources.tables import CLEAN_SALES_SCHEMA

D0 = dt.date(2024, 1, 1)


def _clean(spark, rows):
    # Made-up clean sales lines: (producto, cantidad, valor_unitario, fecha).
    full = [(p, q, v, d, None, None, None) for p, q, v, d in rows]
    return spark.createDataFrame(full, CLEAN_SALES_SCHEMA)


def test_modal_price_ties_to_smallest(spark):
    clean = _clean(spark, [("A", 1.0, v, D0) for v in [1.0, 1.0, 3.0, 3.0, 2.0]] + [("B", 1.0, None, D0)])
    got = {r["producto"]: (r["valor_unitario_mas_frec"], r["apariciones"]) for r in P.product_summary(clean).collect()}
    assert got == {"A": (1.0, 5), "B": (None, 1)}


def test_daily_demand_unweighted_mean(spark):
    clean = _clean(spark, [("A", 1.0, 10.0, D0), ("A", 9.0, 20.0, D0)])
    row = P.daily_demand(clean).first()
    assert (row["cantidad"], row["valor_unitario"]) == (10.0, 15.0)


def test_frequent_products_strict_bound(spark):
    rows = [("A", 1.0, 1.0, D0)] * 276 + [("B", 1.0, 1.0, D0)] * 275
    summary = P.product_summary(_clean(spark, rows))
    assert [r["producto"] for r in P.frequent_products(summary).collect()] == ["A"]


def test_panel_fills_gaps_over_all_products_dates(spark):
    rows = [("A", 1.0, 5.0, D0), ("A", 3.0, 7.0, D0 + dt.timedelta(days=2)), ("B", 1.0, 1.0, D0 + dt.timedelta(days=4))]
    data = build_panel(_clean(spark, rows), more_than=1)
    panel = {r["fecha"]: r for r in data.panel.collect()}
    assert len(panel) == 5
    for offset in (1, 3, 4):
        r = panel[D0 + dt.timedelta(days=offset)]
        assert (r["producto"], r["cantidad"], r["cantidad_log"], r["valor_unitario"]) == ("A", 0.0, 0.0, 5.0)


def _series(spark, quantities, start=D0):
    rows = [("A", float(q), 1.0, start + dt.timedelta(days=i)) for i, q in enumerate(quantities)]
    return build_panel(_clean(spark, rows), more_than=0)


def test_split_and_warmup_40_days(spark):
    data = _series(spark, [1] * 40)
    split = data.split_panel()
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 10, "validation": 30}
    feats = FE.training_features(split)
    counts = {r["split"]: r["count"] for r in feats.groupBy("split").count().collect()}
    assert counts == {"train": 8, "validation": 28}
    before = FE.training_features(split, before_split=True)
    counts = {r["split"]: r["count"] for r in before.groupBy("split").count().collect()}
    assert counts == {"train": 8, "validation": 30}


def test_feature_values(spark):
    data = _series(spark, [2, 4, 6, 0])
    panel = data.panel.withColumn("split", F.lit("train"))
    rows = {r["fecha"]: r for r in FE.add_lag_rolling(panel, ["producto", "split"]).collect()}
    second, fourth = rows[D0 + dt.timedelta(days=1)], rows[D0 + dt.timedelta(days=3)]
    assert second["cantidad_lag_1"] == 2 and second["cantidad_rolling_mean_3"] is None
    assert fourth["cantidad_lag_1"] == 6
    assert abs(fourth["cantidad_rolling_mean_3"] - 3.333333) < 1e-6
    assert abs(fourth["cantidad_rolling_std_3"] - 3.055050) < 1e-6
    assert abs(fourth["cantidad_log_rolling_mean_3"] - 1.185116) < 1e-6
    leak_free = {r["fecha"]: r for r in FE.add_lag_rolling(panel, ["producto", "split"], include_current=False).collect()}
    fourth = leak_free[D0 + dt.timedelta(days=3)]
    assert (fourth["cantidad_lag_1"], fourth["cantidad_rolling_mean_3"], fourth["cantidad_rolling_std_3"]) == (6.0, 4.0, 2.0)


def test_leak_free_features_ignore_own_label(spark):
    base = _series(spark, [3, 1, 4, 1, 5, 9, 2, 6]).panel.withColumn("split", F.lit("train"))
    changed = base.withColumn("cantidad", F.when(F.col("fecha") == D0 + dt.timedelta(days=5), 100.0).otherwise(F.col("cantidad")))
    cols = ["cantidad_rolling_mean_3", "cantidad_rolling_std_3", "cantidad_lag_1"]
    a = FE.add_lag_rolling(base, ["producto", "split"], include_current=False).where(F.col("fecha") == D0 + dt.timedelta(days=5)).select(*cols).first()
    b = FE.add_lag_rolling(changed, ["producto", "split"], include_current=False).where(F.col("fecha") == D0 + dt.timedelta(days=5)).select(*cols).first()
    assert a == b


def test_panel_rows_equal_products_times_days(spark, data_root):
    from spark_demand.plans.panel import panel_data

    data = panel_data(spark, f"{data_root}/sf0.001", more_than=15)
    products = P.frequent_products(data.summary, 15).count()
    days = (data.end - data.start).days + 1
    assert data.panel.count() == products * days
