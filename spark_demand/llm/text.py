"""Column expressions on whole texts, shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: ASCII white space: blank, tab, line feed, vertical tab, form feed and carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def whole(text: Column) -> Column:
    """The text, where a missing one counts as empty."""
    return F.coalesce(text.cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(whole(text), SPACES), "")


def hash_sample(df: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` rows of each label, those whose ids have the lowest hashes.

    Shares of a label are cut to ``most`` rows first, so no task ranks a whole label.
    """
    share = F.pmod(F.hash("doc_id"), F.lit(256))
    for keys in ([label, share], [label]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id"))
        df = df.withColumn("_rank", rank).filter(F.col("_rank") <= most).drop("_rank")
    return df


def bound(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once.

    Spark evaluates an expression inside a lambda anew for every element; a lambda variable
    holds its value.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def scan_array(values: Column, combine) -> Column:
    """Running totals of an array under an associative ``combine``.

    Doubling steps keep this at n log n element operations, so that a text with very many
    matches stays affordable.
    """

    def doubled(total: Column, step: Column) -> Column:
        return F.transform(total, lambda v, i: F.when(i >= step, combine(F.get(total, i - step), v)).otherwise(v))

    def scanned(items: Column) -> Column:
        steps = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(items) + F.lit(1.0))).cast("int")), lambda k: F.pow(F.lit(2.0), k).cast("int"))
        return F.aggregate(steps, items, doubled)

    return bound(values, scanned)
