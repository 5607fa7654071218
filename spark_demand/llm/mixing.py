"""Mix sources to target weights by entropy balancing.

Every document gets a rate: how often the mix should take it.  Among all rates that meet the
word target of each source, entropy balancing picks those closest to taking every document
once.  They have the form exp(lambda * x), where lambda is one number per source and x, between
0 and 1, grows with the document's length: words / (words + mean words).  Long documents carry
most of the change, short ones stay near their natural rate.  No rate exceeds ``CAP``.

The numbers lambda solve a convex dual problem by Newton steps.  As the rate depends only on
source and length, each step aggregates a table of distinct lengths, not the documents.  Rates
then become whole copies, source by source in order of length, so that rounding errors cancel.

Documents without words are never taken.  A missing source is a source of its own.  Repeated
rows count as separate documents.  Results depend on the data alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_demand.llm.text import read_table, words
from spark_demand.session import materialize

#: Most copies of a document, and most words of a source as a multiple of its own.
CAP = 3
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Documents of one source and length are told apart in this many groups, so none grows large.
GROUPS = 1024
NEWTON_STEPS, TOLERANCE = 60, 1e-6


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: int = CAP) -> DataFrame:
    """Words per source and its target: a share by weight, at most ``cap`` times its own words.

    What capped sources leave is shared among the others by weight until none is above its cap.
    Sorted by the level at which they reach the cap, the capped sources come first, so running
    sums over one row per source give the final level.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(w) for w in weights]), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))))
    levels = sources.withColumn("weight", weight.cast("double")).withColumn("full_at", cap * F.col("source_size") / F.col("weight"))
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap * F.col("source_size")).over(before), F.lit(0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    shared = levels.withColumn("level", level).withColumn("level", F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "level"))).over(everything)["level"])
    return shared.select("source", "source_size", F.least(cap * F.col("source_size"), F.col("level") * F.col("weight")).cast("double").alias("target"))


def _rate(x: Column, tilt: Column, cap: int) -> Column:
    return F.least(F.lit(float(cap)), F.exp(F.least(tilt * x, F.lit(700.0))))


def balanced_rates(lengths: DataFrame, targets: DataFrame, cap: int = CAP) -> DataFrame:
    """Add ``rate`` to ``lengths`` (source_id, size, n), meeting each source's target.

    Newton steps on the dual, all sources at once.  Each source keeps an interval that holds
    its solution; a step that leaves it is replaced by the middle.
    """
    words_n, n = lengths.agg(F.sum(F.col("size") * F.col("n")), F.sum("n")).first()
    mean = (words_n or 1) / (n or 1)
    rows = lengths.withColumn("x", F.col("size") / (F.col("size") + F.lit(mean)))
    least_x = 1 / (1 + mean)
    share = F.col("target") / F.col("source_size")
    state = targets.filter("source_size > 0").select(
        "source_id", "target",
        F.when(share >= cap * (1 - 1e-12), F.log(F.lit(float(cap))) / least_x).otherwise(0.0).alias("tilt"),
        F.least(F.log(share) / least_x, F.lit(0.0)).alias("low"), (F.log(F.lit(float(cap))) / least_x).alias("high"),
    )
    for _ in range(NEWTON_STEPS):
        rate = _rate(F.col("x"), F.col("tilt"), cap)
        taken = F.col("n") * F.col("size") * rate
        sums = rows.join(state, "source_id").groupBy("source_id", "target", "tilt", "low", "high").agg(
            F.sum(taken).alias("taken"), F.sum(F.when(rate < cap, taken * F.col("x")).otherwise(0.0)).alias("slope")
        )
        gap = F.col("taken") - F.col("target")
        near = F.abs(gap) <= TOLERANCE * F.col("target")
        sums = sums.withColumns({"low": F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")), "high": F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))})
        step = F.col("tilt") - gap / F.nullif("slope", F.lit(0.0))
        inside = (step > F.col("low")) & (step < F.col("high"))
        moved = F.when(near, F.col("tilt")).when(inside, step).otherwise((F.col("low") + F.col("high")) / 2)
        state = materialize(sums.select("source_id", "target", moved.alias("tilt"), "low", "high", near.alias("near")), "balance")
        if state.filter(~F.col("near")).isEmpty():
            break
    else:
        missed = state.filter(~F.col("near")).select("source_id").limit(5).collect()
        raise ArithmeticError(f"no balance within {NEWTON_STEPS} steps for sources such as {[r[0] for r in missed]}")
    return rows.join(state.select("source_id", "target", "tilt"), "source_id").withColumn("rate", _rate(F.col("x"), F.col("tilt"), cap)).drop("x", "tilt")


def whole_copies(rates: DataFrame, cap: int = CAP, repairs: int = 4) -> DataFrame:
    """Copies to take in total of each source and length (``copies``).

    Rounding the running sum from long to short keeps the word error below one long document;
    then a few single copies of fitting length move each source closer to its target.
    """
    w = Window.partitionBy("source_id").orderBy(F.desc("size"))
    total = F.sum(F.col("n") * F.col("rate")).over(w)
    copies = rates.withColumn("total", F.round(total).cast("bigint"))
    copies = materialize(copies.withColumn("copies", F.col("total") - F.coalesce(F.lag("total").over(w), F.lit(0))).drop("total"), "copies")
    for _ in range(repairs):
        missing = copies.groupBy("source_id").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing"))
        at = copies.join(missing, "source_id")
        off = F.abs(F.abs("missing") - F.col("size"))
        room = F.when(F.col("missing") > 0, F.col("copies") < cap * F.col("n")).otherwise(F.col("copies") > 0)
        best = at.filter(room & (off < F.abs("missing"))).groupBy("source_id").agg(F.min_by(F.struct("size", F.signum("missing").cast("bigint").alias("change")), F.struct(off, "size")).alias("best"))
        change = F.when(F.col("size") == F.col("best.size"), F.col("best.change")).otherwise(0)
        copies = materialize(copies.join(best, "source_id", "left").withColumn("copies", F.col("copies") + change).drop("best"), "copies")
    return copies


def mix_sources(df: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = WEIGHTS, cap: int = CAP) -> DataFrame:
    """One row per document: id, source, size in words, its source's size and target, copies."""
    sized = df.select(F.col(id_column).alias("doc_id"), F.col(source).cast("string").alias("source"), F.size(words(F.col(text))).cast("bigint").alias("size"))
    # A key that is never null, for joins: missing sources form a source of their own.
    keyed = sized.withColumn("source_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    keyed = materialize(keyed.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS))), "sizes")
    targets = materialize(source_targets(keyed, weights, cap).withColumn("source_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))), "targets")
    lengths = materialize(keyed.filter("size > 0").groupBy("source_id", "size").agg(F.count("*").alias("n")), "lengths")
    copies = whole_copies(balanced_rates(lengths, targets, cap), cap)
    # Documents of equal source and length differ by one copy at most; the groups share the rest.
    parts = keyed.filter("size > 0").groupBy("source_id", "size", "part").agg(F.count("*").alias("n_part"))
    before = F.coalesce(F.sum("n_part").over(Window.partitionBy("source_id", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shares = copies.select("source_id", "size", F.floor(F.col("copies") / F.col("n")).alias("each"), F.pmod("copies", "n").alias("more"))
    given = parts.withColumn("before", before).join(shares, ["source_id", "size"]).select("source_id", "size", "part", "each", (F.col("more") - F.col("before")).alias("more"))
    rank = F.row_number().over(Window.partitionBy("source_id", "size", "part").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    taken = keyed.withColumn("rank", rank).join(given, ["source_id", "size", "part"], "left")
    number = F.coalesce(F.col("each") + (F.col("rank") <= F.col("more")).cast("bigint"), F.lit(0))
    return taken.select("doc_id", "source_id", "size", number.alias("copies")).join(targets, "source_id").select("doc_id", "source", "size", "source_size", "target", "copies")


def mixture_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, next to its source's size and target."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
