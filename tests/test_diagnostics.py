"""Demand patterns, lines exported twice, distances between samples, and reliance of a model on its inputs."""

import datetime as dt
import random

import pytest

from spark_demand.operators import diagnostics as D
from spark_demand.plans import diagnostics
from spark_demand.plans import training as T
from spark_demand.sources.tables import RAW_SALES_SCHEMA

FIRST = dt.date(2024, 1, 1)


def day(n):
    return FIRST + dt.timedelta(days=n)


def test_patterns_by_interval_and_variation(spark):
    sales = {"a": {0: 2.0, 4: 4.0, 9: 6.0}, "b": {i: 5.0 for i in range(10)}, "c": {3: 1.0, 8: 50.0, 9: 1.0}, "d": {i: 1.0 + 99 * (i == 5) for i in range(9)}}
    rows = [(p, day(i), q) for p, days in sales.items() for i, q in days.items()]
    rows += [("a", day(50), 1000.0), ("a", day(2), 0.0), ("a", day(3), -4.0), ("a", day(5), None), ("e", day(40), 1.0)]
    daily = spark.createDataFrame(rows, "producto string, fecha date, cantidad double")
    found = {r.producto: r for r in D.demand_patterns(daily, FIRST, day(9)).collect()}
    assert {p: r.patron for p, r in found.items()} == {"a": "intermitente", "b": "suave", "c": "grumosa", "d": "errática"}
    assert (found["a"].dias_venta, round(found["a"].intervalo, 6), round(found["a"].cv2, 6)) == (3, 3.333333, 0.166667)
    assert D.demand_patterns(daily, None, None).count() == 0


def test_lines_exported_twice(spark):
    line = lambda i, name, n, note=None: (str(i), name, str(n), "KG", "12,5", "3/4/2024", None, note)
    rows = [line(1, "ARROZ X 5 KG", 3)] * 3 + [line(2, "ARROZ", 2), line(2, "ARROZ", 2, "other note"), line(3, "RARE", 2), line(3, "RARE", 2)]
    rows += [line(4, "ARROZ", "many")] * 2 + [line(10 + i, "SAL", 1 + i % 4) for i in range(15)] + [line(50 + i, "ARROZ", 2) for i in range(11)]
    products, listed = diagnostics.review_double_exports(spark.createDataFrame(rows, RAW_SALES_SCHEMA))
    assert {tuple(r) for r in products.collect()} == {("ARROZ", 16, 45.0 + 2 * 13), ("SAL", 15, 36.0)}
    assert {(r.line_id, r.producto, r.cantidad, r.copias, r.stage) for r in listed.collect()} == {
        ("1", "ARROZ", 15.0, 2, None), ("3", "RARE", 2.0, 1, "low_support"), ("4", "ARROZ", None, 1, "quantity_not_numeric"),
    }


def test_distance_equals_brute_force(spark):
    rng = random.Random(4)
    left, right = ([(rng.choice([None, rng.gauss(m, 1), float(rng.randrange(3))]), None) for _ in range(700)] for m in (0, 0.4))
    schema = "v double, w double"
    found = {r.variable: r for r in D.compare_distributions(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ["v", "w"]).collect()}
    a, b = ([round(v, 6) for v, _ in side if v is not None] for side in (left, right))
    expected = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in a + b)
    assert (found["v"].a_n, found["v"].b_n) == (len(a), len(b)) and found["v"].distance == pytest.approx(expected)
    assert found["v"].a_mean == pytest.approx(sum(a) / len(a)) and tuple(found["w"])[1:] == (0, 0, None, None, None)


def test_each_input_keeps_its_values_when_shuffled(spark):
    rows = [(f"p{i % 7}", day(i // 7), float(i), i % 3) for i in range(400)]
    df = spark.createDataFrame(rows, "producto string, fecha date, x double, y int").repartition(5)
    deal = lambda: D.shuffle_inputs(df, ["x", "producto"], ["producto", "fecha"], 3).collect()
    found = deal()
    by_x, by_name = ([r for r in found if r.variable == v] for v in ("x", "producto"))
    assert sorted(found) == sorted(deal()) and len(by_x) == len(by_name) == 400
    assert sorted(r.x for r in by_x) == [r[2] for r in rows] and {(r.producto, r.fecha, r.y) for r in by_x} == {(p, d, y) for p, d, _, y in rows}
    assert sum(r.x == rows[i][2] for i, r in enumerate(sorted(by_x, key=lambda r: (r.fecha, r.producto)))) < 20
    assert sorted(r.producto for r in by_name) == sorted(r[0] for r in rows) and {(r.x, r.y) for r in by_name} == {(x, y) for *_, x, y in rows}
