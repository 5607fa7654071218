import datetime as dt
import random

from pyspark.sql import functions as F

from spark_demand.operators import orders as O

HISTORY_SCHEMA = "order_detail_id bigint, order_date timestamp_ntz, product_name string, quantity double"
T0 = dt.datetime(2024, 1, 1, 8, 0)


def _history(spark, rows):
    # Made-up order-history lines: (id, order_date, product_name, quantity).
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def test_line_features_example(spark):
    rows = [(i + 1, T0 + dt.timedelta(days=i), "A", q) for i, q in enumerate([2.0, 4.0, 6.0, 0.0])]
    got = {r["order_detail_id"]: r for r in O.history_line_features(_history(spark, rows)).collect()}
    first, last = got[1], got[4]
    assert first["cantidad_lag_1"] is None and first["cantidad_rolling_mean_3"] == 2.0
    assert first["cantidad_rolling_std_3"] == 0.0 and first["cantidad_log_lag_1"] == 0.0
    assert abs(first["cantidad_log_rolling_mean_3"] - 1.098612) < 1e-6
    assert last["cantidad_lag_1"] == 6.0
    assert abs(last["cantidad_rolling_mean_3"] - 3.333333) < 1e-6
    assert abs(last["cantidad_rolling_std_3"] - 3.055050) < 1e-6
    assert abs(last["cantidad_log_rolling_mean_3"] - 1.466337) < 1e-6


def test_forecast_state_example(spark):
    rows = [(i + 1, T0 + dt.timedelta(days=i), "A", q) for i, q in enumerate([2.0, 4.0, 6.0, 0.0])]
    rows += [(10, T0, "B", 5.0), (11, None, "C", None), (12, T0, None, 1.0)]
    got = {r["product_name"]: r["ultimos"] for r in O.last_quantities(_history(spark, rows)).collect()}
    assert got == {"A": [4.0, 6.0, 0.0], "B": [5.0], "C": [None]}


def _brute_force(rows):
    """Previous-two quantities per line by sorting in Python."""
    by_product = {}
    for r in rows:
        if r[2] is not None:
            by_product.setdefault(r[2], []).append(r)
    out = {}
    for lines in by_product.values():
        lines.sort(key=lambda r: (r[1] is None, r[1] or dt.datetime.min, r[0]))
        for i, r in enumerate(lines):
            out[r[0]] = (lines[i - 1][3] if i >= 1 else "none", lines[i - 2][3] if i >= 2 else "none")
    return out


def test_chunked_lags_match_sorting(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        # Many lines on few days, some without a date, one hot product.
        day = None if rng.random() < 0.05 else T0 + dt.timedelta(days=rng.randint(0, 9), hours=rng.choice([0, 1]))
        product = "HOT" if rng.random() < 0.5 else rng.choice(["A", "B", None])
        quantity = None if rng.random() < 0.1 else float(rng.randint(0, 9))
        rows.append((i, day, product, quantity))
    from spark_demand.operators.sequence import previous_values

    df = _history(spark, rows).where(F.col("product_name").isNotNull())
    prev = previous_values(
        df, "product_name", F.coalesce(F.to_date("order_date"), F.lit(O.UNDATED_CHUNK)),
        [F.col("order_date").asc_nulls_last(), F.col("order_detail_id")], "quantity", n=2,
    )
    got = {}
    for r in prev.collect():
        p1 = "none" if r["_prev_1"] is None else r["_prev_1"]["v"]
        p2 = "none" if r["_prev_2"] is None else r["_prev_2"]["v"]
        got[r["order_detail_id"]] = (p1, p2)
    assert got == _brute_force(rows)


def test_state_by_day_uses_only_earlier_lines(spark):
    rows = [
        (1, T0, "A", 1.0), (2, T0, "A", 2.0), (3, T0 + dt.timedelta(days=2), "A", 3.0),
        (4, T0 + dt.timedelta(days=5), "A", 4.0), (5, None, "A", 9.0),
    ]
    by_day = {r["fecha"]: r["ultimos"] for r in O.last_quantities_by_day(_history(spark, rows)).collect()}
    d0 = T0.date()
    assert by_day[d0] == [1.0, 2.0]
    assert by_day[d0 + dt.timedelta(days=1)] == [1.0, 2.0]
    assert by_day[d0 + dt.timedelta(days=4)] == [1.0, 2.0, 3.0]
    assert by_day[d0 + dt.timedelta(days=5)] == [2.0, 3.0, 4.0]


def test_rejects_and_history_cover_every_line(spark, small_dir):
    from spark_demand.sources.tables import read_order_tables

    details, orders, products = read_order_tables(spark, small_dir)
    history = O.order_history(details, orders, products)
    rejects = O.order_history_rejects(details, orders, products)
    assert history.count() + rejects.count() == details.count()
    assert history.select("order_detail_id").union(rejects.select("id")).distinct().count() == details.count()


def test_recent_lines_give_the_state_of_the_whole_history(spark):
    """Names with several ids, ids registered twice, and missing dates, ids and orders."""
    rng = random.Random(3)
    orders = [(i, None if i % 9 == 0 else T0 + dt.timedelta(days=rng.randrange(8))) for i in range(40)]
    lines = [(i, rng.randrange(44), rng.choice([None, *range(7)]), rng.choice([None, 1.0, 2.5, 4.0])) for i in range(300)]
    products = [(0, "A"), (1, "A"), (2, "B"), (3, "C"), (3, "C"), (4, None), (None, "D")]
    tables = [
        spark.createDataFrame(lines, "id bigint, order_id bigint, product_id bigint, quantity double"),
        spark.createDataFrame(orders, "id bigint, order_date timestamp_ntz"),
        spark.createDataFrame(products, "id bigint, product_name string"),
    ]
    recent = O.recent_history(*tables)
    assert recent.count() == 3 * 4 + 2 * 3
    state = lambda history: sorted(O.last_quantities(history).collect())
    assert state(recent) == state(O.order_history(*tables)) and len(state(recent)) == 3
