import datetime as dt

from pyspark.sql import functions as F

from spark_demand.operators import evaluation as E


def test_labels_and_metrics_example(spark):
    rows = [("A", dt.date(2024, 1, d), y, s) for d, (y, s) in enumerate([(0.0, -0.4), (10.0, 8.5), (4.0, 7.5), (20.0, 30.2)], start=1)]
    df = spark.createDataFrame(rows, "producto string, fecha date, cantidad double, score double")
    scored = E.add_errors(E.add_predictions(df, F.col("score")))
    assert abs(E.error_threshold(scored) - 9.1) < 1e-9
    labelled = {r["fecha"].day: r for r in E.score_holdout(df, F.col("score")).collect()}
    assert [labelled[d]["prediccion_redondeada"] for d in range(1, 5)] == [0.0, 8.0, 8.0, 30.0]
    assert [labelled[d]["clasificacion_error"] for d in range(1, 5)] == [
        E.WITHIN_ONE_UNIT, E.ACCEPTABLE, E.HIGH_RELATIVE_ERROR, E.EXTREME_ERROR
    ]
    m = E.metrics(E.score_holdout(df, F.col("score"))).first()
    assert m["n"] == 4 and abs(m["mae"] - 4) < 1e-12
    assert abs(m["r2"] - 0.471366) < 1e-6 and abs(m["smape"] - 32.222222) < 1e-6


def test_constant_label_r2(spark):
    df = spark.createDataFrame([(3.0, 3.0), (3.0, 3.0)], "cantidad double, prediccion_redondeada double")
    assert E.metrics(df).first()["r2"] == 1.0
    df = spark.createDataFrame([(3.0, 3.0), (3.0, 4.0)], "cantidad double, prediccion_redondeada double")
    assert E.metrics(df).first()["r2"] == 0.0


def test_approx_percentile_within_rank_error(spark):
    values = [float(v % 97) for v in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "error_abs double")
    row = E.approx_error_percentile(df).first()
    ordered = sorted(values)
    exact_rank = 0.95 * (len(values) - 1)
    ranks = [i for i, v in enumerate(ordered) if v == row["p95"]]
    assert row["n"] == 5000
    assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * len(values)
