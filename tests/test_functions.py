import datetime as dt

import pytest
from pyspark.sql import functions as F

from spark_demand.functions import calendar, numeric, packs, text

PACK_CASES = [
    # name, factor, units, base name (default grammar)
    ("ARROZ X 5 KG", 5.0, "KG", "ARROZ"),
    ("ACEITE X 12 BOTELLA X 1,5 LT", 18.0, "BOTELLA x LT", "ACEITE"),
    ("sal x2kg", 2.0, "KG", "sal"),
    ("AZUCAR X 50 KGS", 50.0, "KG", "AZUCAR S"),
    ("HUEVO X 30 UNIDADES", 30.0, "UNID", "HUEVO ADES"),
    ("ATUN X 6 LATAS", 6.0, "L", "ATUN ATAS"),
    ("MIX 2 KG", 2.0, "KG", "MI"),
    ("LEJIA CLOROX", 1.0, "", "LEJIA CLORO"),
    ("PAN x", 1.0, "", "PAN x"),
    ("CAFE X 500 GR", 1.0, "", "CAFE X 500 GR"),
    ("HARINA X 1.000,5 KG", 1.0, "KG", "HARINA"),
    ("LECHE X 0 LT", 0.0, "LT", "LECHE"),
    ("X 5 KG", 5.0, "KG", ""),
    ("\tGARBANZO X 25 KG  ", 25.0, "KG", "GARBANZO"),
]

STRICT_CASES = [
    ("AZUCAR X 50 KGS", 50.0, "KGS", "AZUCAR"),
    ("HUEVO X 30 UNIDADES", 1.0, "", "HUEVO X 30 UNIDADES"),
    ("ATUN X 6 LATAS", 1.0, "", "ATUN X 6 LATAS"),
    ("MIX 2 KG", 1.0, "", "MIX 2 KG"),
    ("LEJIA CLOROX", 1.0, "", "LEJIA CLOROX"),
    ("PAN X", 1.0, "", "PAN"),
    ("sal x2kg", 2.0, "KG", "sal"),
    ("ACEITE X 12 BOTELLA X 1,5 LT", 18.0, "BOTELLA x LT", "ACEITE"),
]


def _packs(spark, cases, strict):
    df = spark.createDataFrame([(c[0],) for c in cases], "n string")
    name = F.col("n")
    rows = df.select(
        "n",
        packs.pack_factor(name, strict).alias("f"),
        packs.pack_units(name, strict).alias("u"),
        packs.base_product_name(name, strict).alias("b"),
    ).collect()
    return {r["n"]: (r["f"], r["u"], r["b"]) for r in rows}


def test_pack_parse_examples(spark):
    got = _packs(spark, PACK_CASES, strict=False)
    for name, factor, units, base in PACK_CASES:
        assert got[name] == (factor, units, base), name


def test_pack_parse_strict_examples(spark):
    got = _packs(spark, STRICT_CASES, strict=True)
    for name, factor, units, base in STRICT_CASES:
        assert got[name] == (factor, units, base), name


def test_decimal_parsing(spark):
    cases = {
        "12,5": 12.5, "1,234": 1.234, "1.234,50": None, "S/ 3": None, "nan": None, "": None,
        " 8.00 ": 8.0, "1e3": 1000.0, "-4": -4.0, "5.": 5.0, ".5": 0.5, "inf": None, "5d": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["p"] for r in df.select("v", text.parse_decimal_comma(F.col("v")).alias("p")).collect()}
    assert got == cases
    quantity = {r["v"]: r["p"] for r in df.select("v", text.parse_decimal(F.col("v")).alias("p")).collect()}
    assert quantity["12,5"] is None and quantity[" 8.00 "] == 8.0


def test_sale_dates(spark):
    cases = {
        '  "3/4/2024" ': dt.date(2024, 3, 4), "2/30/2024": None, '" 3/4/2024"': None, "3/4/2024 10:30": None,
        "2024-03-04": dt.date(2024, 3, 4), "13/5/2022": None, "2/29/2024": dt.date(2024, 2, 29), "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["d"] for r in df.select("v", calendar.parse_sale_date(F.col("v")).alias("d")).collect()}
    assert got == cases


@pytest.mark.parametrize(
    "day,weekday,season",
    [
        (dt.date(2024, 2, 29), "Jueves", "verano"),
        (dt.date(2024, 3, 1), "Viernes", "otoño"),
        (dt.date(2024, 6, 1), "Sábado", "invierno"),
        (dt.date(2024, 9, 1), "Domingo", "primavera"),
        (None, None, None),
    ],
)
def test_calendar_labels(spark, day, weekday, season):
    df = spark.createDataFrame([(day,)], "d date")
    row = df.select(calendar.weekday_name(F.col("d")).alias("w"), calendar.season_name(F.col("d")).alias("s")).first()
    assert (row["w"], row["s"]) == (weekday, season)


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(1.015,), (2.5,), (3.5,), (-0.4,), (None,)], "x double")
    rows = df.select(
        numeric.round_half_even(F.col("x"), 2).alias("r2"),
        numeric.round_half_even(F.col("x")).alias("r0"),
        numeric.clamp_at_zero(F.col("x")).alias("c"),
    ).collect()
    assert [r["r2"] for r in rows][:1] == [1.01]
    assert [r["r0"] for r in rows][1:3] == [2.0, 4.0]
    assert rows[3]["c"] == 0.0 and rows[4]["c"] is None


def test_array_std_reads_its_values_once(spark):
    # Random values differ whenever they are calculated again; two equal ones have no deviation.
    value = F.rand(7)
    rows = spark.range(0, 5, 1, 1).select(numeric.array_std(F.array(value, value), 0).alias("std")).collect()
    assert [r["std"] for r in rows] == [0.0] * 5
