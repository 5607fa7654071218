import datetime as dt
import random

from pyspark.sql import functions as F

from spark_demand.operators import gaps, panel, sketches
from tests.compare import rows_of

D0 = dt.date(2024, 1, 1)


def test_runs_rebuild_the_dense_panel(spark):
    rng = random.Random(2)
    sold = [("A", D0 + dt.timedelta(days=d), 1.0, 2.0) for d in (1, 4)] + [("B", D0 + dt.timedelta(days=d), 3.0, None) for d in range(6)]
    sold += [("C", D0 + dt.timedelta(days=rng.randrange(6)), -1.0, 5.0) for _ in range(3)]
    clean = spark.createDataFrame(sold, "producto string, fecha date, cantidad double, valor_unitario double")
    daily, summary, end = panel.daily_demand(clean), panel.product_summary(clean), D0 + dt.timedelta(days=5)
    products = panel.frequent_products(summary, 1)
    runs = gaps.days_without_sales(daily, products, D0, end)
    day = lambda d: dt.date(2024, 1, d)
    assert [tuple(r)[1:] for r in runs.where("producto = 'A'").orderBy("desde").collect()] == [(day(1), day(1), 1), (day(3), day(4), 2), (day(6), day(6), 1)]
    assert runs.where("producto = 'B'").count() == 0
    dense = panel.daily_panel(daily, summary, D0, end, 1)
    again = gaps.panel_from_runs(runs, daily, summary, products, D0, end)
    table = lambda df: rows_of([r.asDict() for r in df.collect()], panel.PANEL_COLUMNS, 9)
    assert table(again) == table(dense) and len(table(dense)) == 18


def test_fences_keep_their_rank_error(spark, tmp_path):
    rng = random.Random(3)
    lines = [(str(i), D0 + dt.timedelta(days=rng.randrange(90)), float(int(rng.expovariate(0.01)))) for i in range(30_000)]
    df, table = spark.createDataFrame(lines, "line_id string, fecha date, cantidad_pack double"), str(tmp_path / "sketches")
    for part in (0, 1, 0):
        sketches.add_batch(df.where(F.col("line_id").cast("long") % 2 == part), table, str(part))
    found = sketches.fences_by_month(sketches.read_sketches(spark, table)).orderBy("mes").collect()
    for r in found:
        values = sorted(q for _, date, q in lines if date.replace(day=1) <= r["mes"])
        assert r["n"] == len(values)
        for p, q in ((0.25, r["q1"]), (0.75, r["q3"])):
            rank, off = p * (len(values) - 1), 1 + 0.01 * len(values)
            assert values[max(0, int(rank - off))] <= q <= values[min(len(values) - 1, int(rank + off))]
    assert [r["mes"].month for r in found] == [1, 2, 3]
