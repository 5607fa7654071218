import datetime as dt
import random
import uuid

from spark_demand.operators import features as FE
from spark_demand.plans import training

WEEKDAYS = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]
SEASONS = ["verano", "otoño", "invierno", "primavera"]


def _rows(spark, n=400, seed=3):
    """A made-up series with a planted weekday effect: Fridays sell 20 more."""
    rng = random.Random(seed)
    start = dt.date(2023, 1, 2)
    rows = []
    for i in range(n):
        d = start + dt.timedelta(days=i)
        day = WEEKDAYS[d.weekday()]
        y = 5.0 + (20.0 if day == "Viernes" else 0.0) + rng.random()
        product = "A" if i % 2 == 0 else "B"
        rows.append((product, d, y, 1.0, 1.0, 1.0, 0.0, 1.0, 1.0, 0.0, day, SEASONS[(d.month % 12) // 3]))
    schema = ("producto string, fecha date, cantidad double, " + ", ".join(f"{c} double" for c in FE.NUMERIC_FEATURES)
              + ", dia_semana string, estacion string")
    return spark.createDataFrame(rows, schema)


def test_changed_data_get_a_new_model(spark, tmp_path, monkeypatch):
    trained = []
    monkeypatch.setattr(training, "clean_sales_table", lambda spark, data_dir: None)
    monkeypatch.setattr(training, "train", lambda clean, path, config: trained.append(path) or spark.createDataFrame([(1,)], "position int").write.parquet(f"{path}/layout"))
    raw = spark.createDataFrame([(str(uuid.uuid4()),)], "line_id string")
    raw.write.parquet(f"{tmp_path}/ventas_raw.parquet")
    first = training.trained_model(spark, str(tmp_path))[0]
    assert training.trained_model(spark, str(tmp_path))[0] == first and trained == [first]
    raw.write.mode("append").parquet(f"{tmp_path}/ventas_raw.parquet")
    assert training.trained_model(spark, str(tmp_path))[0] != first and len(trained) == 2
