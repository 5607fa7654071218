"""Quality rules: one table of thresholds, compiled into one projection over measures of a text.

Lengths, symbols, stop words, repeated lines and repeated phrases are column expressions on
one row: no shuffle and no user functions.  A missing text counts as empty and fails.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.llm.text import bound, read_table, whole, words

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and a in that is it for with as are was on not this by from or an "
    "der die das und ist nicht ein eine zu den mit von im auf für sich dem als des auch es "
    "le la les de un une et est que en dans pour qui sur au avec par plus du pas ce "
    "el los las y se por con no para una su al lo como del o"
).split()

#: Rule table: measure, least and greatest value that passes.
RULES = (
    ("n_words", 50, 1_000_000),
    ("mean_word_chars", 2.5, 15.0),
    ("symbols_per_word", 0.0, 0.2),
    ("stop_word_share", 0.02, 0.9),
    ("repeated_line_share", 0.0, 0.4),
    ("ellipsis_line_share", 0.0, 0.4),
    ("letter_word_share", 0.6, 1.0),
)


def repeated_words(items: Column) -> Column:
    """How many words lie in a three-word window that the text holds at least twice.

    Windows are compared by a 64-bit hash.  Sorted with their places, equal windows stand side
    by side; a text whose windows all differ is recognised before any sorting.
    """

    def covered(placed: Column) -> Column:
        """Places in the windows that equal their neighbour in sorted order."""
        twin = lambda p, i: (p["gram"] == F.get(placed, i - 1)["gram"]) | (p["gram"] == F.get(placed, i + 1)["gram"])
        again = F.filter(placed, twin)
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda p: F.array(p["at"], p["at"] + 1, p["at"] + 2)))))

    def counted(grams: Column) -> Column:
        placed = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(bound(placed, covered))

    starts = F.sequence(F.lit(0), F.size(items) - 3)
    grams = F.transform(starts, lambda i: F.xxhash64(F.get(items, i), F.get(items, i + 1), F.get(items, i + 2)))
    return F.when(F.size(items) < 3, 0).otherwise(bound(grams, counted)).cast("long")


def _share(part: Column, total: Column) -> Column:
    return F.coalesce(part / F.nullif(total, F.lit(0)), F.lit(0.0))


def measured(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that the rules use."""
    body = whole(F.col(text))
    split = df.withColumns({"_words": words(F.col(text)), "_lines": F.filter(F.split(body, "\n", -1), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))})
    stop = F.array(*[F.lit(w) for w in sorted(set(STOP_WORDS))])
    counted = split.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")),
            "_stop": F.size(F.filter("_words", lambda w: (F.length(w) <= 5) & F.array_contains(stop, F.lower(w)))),
            "_letters": F.size(F.filter("_words", lambda w: w.rlike(r"\p{L}"))),
            "_ellipses": F.size(F.filter("_lines", lambda s: s.rlike(r"(\.\.\.|…)\s*$"))),
        }
    )
    n, lines = F.col("n_words"), F.size("_lines")
    return counted.withColumns(
        {
            "mean_word_chars": _share(F.col("word_chars"), n),
            "symbols_per_word": _share(F.col("n_symbols"), n),
            "stop_word_share": _share(F.col("_stop"), n),
            "letter_word_share": _share(F.col("_letters"), n),
            "repeated_line_share": _share(F.col("n_dup_lines"), lines),
            "ellipsis_line_share": _share(F.col("_ellipses"), lines),
        }
    ).drop("_words", "_lines", "_stop", "_letters", "_ellipses")


def passes(rules=RULES) -> Column:
    """The rule table as one condition."""
    return reduce(lambda a, b: a & b, [F.col(name).between(low, high) for name, low, high in rules])


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document.

    Short texts and texts that mostly repeat themselves fail outright; the rule table decides
    on the others.
    """
    rated = measured(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & passes()).alias("kept"),
        "mean_word_chars", "symbols_per_word", "stop_word_share", "letter_word_share", "repeated_line_share", "ellipsis_line_share",
    )
