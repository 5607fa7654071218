"""I-Match document fingerprints over randomised sub-lexicons.

A lexicon keeps the terms whose inverse document frequency lies in a chosen band: words found
everywhere say nothing about a document, words found almost nowhere are noise.  A document's
distinct lexicon terms are sorted and hashed once as a whole, and once for each of several
random sub-lexicons.  The sub-lexicons come at several densities, each holding about a quarter
of the terms of the one before, so that documents of any length share some hashes with an
edited version of themselves.  The likeness of two fingerprints is the share of equal hashes
among the sub-lexicons that hold a term of either document.

Equal texts have equal fingerprints.  A missing text counts as empty; a text without lexicon
terms is identified by the hash of all its terms.  Repeated rows each keep their own result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_demand.llm.text import bound, read_table, whole
from spark_demand.session import materialize

#: Band of inverse document frequency, as the natural logarithm of documents per holder.
IDF_BAND = (2.5, 7.6)
#: Random sub-lexicons: independent draws, and densities of each draw.
DRAWS, DENSITIES = 16, 5
#: Lexicons up to this many terms (8 bytes each) are broadcast; larger ones are joined by shuffle.
BROADCAST_TERMS = 2_000_000
#: Documents are ordered in this many blocks (a power of two) of about equal row counts.
BLOCKS = 4096


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words."""
    found = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.array_distinct(F.transform(found, lambda w: F.xxhash64(w)))


def lexicon(df: DataFrame, text: str = "text", band: tuple[float, float] = IDF_BAND) -> DataFrame:
    """Terms of all documents whose inverse document frequency lies in ``band``."""
    n = df.count()
    held = df.select(F.explode(terms(whole(F.col(text)))).alias("term")).groupBy("term").count()
    return materialize(held.filter(F.log(F.lit(float(max(n, 1))) / F.col("count")).between(*band)).select("term"), "lexicon")


def signature(found: Column, all_terms: Column) -> Column:
    """Hashes of the whole sorted term list and of its part in every sub-lexicon; '0000' if none."""

    def thinned(sets: Column, draw: Column, level: Column) -> Column:
        return F.concat(sets, F.array(F.filter(F.element_at(sets, -1), lambda t: F.xxhash64(t, draw, level).bitwiseAND(3) == 0)))

    def draws(sorted_terms: Column) -> Column:
        # Terms are hashes already: two bits of their own decide the first, largest part of a draw.
        def one(draw: Column) -> Column:
            bits = F.call_function("shiftleft", F.lit(3).cast("bigint"), 2 * draw)
            quarter = bound(bits, lambda mask: F.filter(sorted_terms, lambda t: t.bitwiseAND(mask) == 0))
            return F.aggregate(F.sequence(F.lit(2), F.lit(DENSITIES)), F.array(quarter), lambda sets, level: thinned(sets, draw, level))

        return F.flatten(F.transform(F.sequence(F.lit(1), F.lit(DRAWS)), one))

    mark = lambda h: F.lower(F.hex(h.bitwiseAND(0x7FFF) + 0x8000))
    slots = bound(F.sort_array(found), lambda t: F.transform(draws(t), lambda part: F.when(F.size(part) == 0, "0000").otherwise(mark(F.xxhash64(part)))))
    full = F.when(F.size(found) == 0, all_terms).otherwise(F.xxhash64(F.sort_array(found)))
    return F.concat(F.lpad(F.lower(F.hex(full)), 16, "0"), F.array_join(slots, ""))


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: equal sub-lexicon hashes among those that either fingerprint fills."""
    starts = F.sequence(F.lit(9), F.lit(9 + 2 * (DRAWS * DENSITIES - 1)), F.lit(2))
    empty = F.unhex(F.lit("0000"))

    def compared(both: Column) -> Column:
        slot = lambda side, i: F.substring(both[side], i, F.lit(2))
        filled = F.filter(starts, lambda i: (slot("a", i) != empty) | (slot("b", i) != empty))
        return bound(filled, lambda at: F.coalesce(F.size(F.filter(at, lambda i: slot("a", i) == slot("b", i))) / F.nullif(F.size(at), F.lit(0)), F.lit(0.0)))

    return F.when(a == b, 1.0).otherwise(bound(F.struct(F.unhex(a).alias("a"), F.unhex(b).alias("b")), compared))


def with_next(df: DataFrame, order: str, text: str) -> DataFrame:
    """Rows in blocks by ``order``; each block ends with a copy of the first row after it.

    Block bounds are quantiles, so the blocks are even however the ids are spread.  Adds
    ``block``, ``place`` (from 1 within the block), ``borrowed`` for the copies, and
    ``next_text``; the last row of all is followed by the first.
    """
    spark = df.sparkSession
    cuts = df.select(F.percentile_approx(order, [i / BLOCKS for i in range(1, BLOCKS)], 20 * BLOCKS)).first()[0] or []
    bounds = F.split(F.lit(",".join(map(str, [*cuts, *[2**63 - 1] * (BLOCKS - 1 - len(cuts))]))), ",").cast("array<bigint>")
    halves = F.array(*[F.lit(BLOCKS >> k) for k in range(1, BLOCKS.bit_length())])
    block = F.aggregate(halves, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= F.coalesce(F.col(order), F.lit(-(2**63))), at + step).otherwise(at))
    placed = df.withColumn("block", block)
    firsts = sorted(tuple(r) for r in placed.groupBy("block").agg(F.min(order)).collect())
    heads = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts) if first is not None]
    heads = F.broadcast(spark.createDataFrame(heads, f"`{order}` bigint, block_before int"))
    copies = placed.join(heads, order).drop("block").withColumnRenamed("block_before", "block")
    both = placed.withColumn("borrowed", F.lit(False)).unionByName(copies.withColumn("borrowed", F.lit(True)))
    w = Window.partitionBy("block").orderBy("borrowed", order, F.xxhash64(text))
    return both.withColumns({"place": F.row_number().over(w), "next_text": F.lead(text).over(w)})


def fingerprint_pairs(df: DataFrame, lex: DataFrame, first: str, second: str, keys: list[str], carried: tuple[str, ...] = ()) -> DataFrame:
    """``fingerprint_a`` and ``fingerprint_b`` of two text columns; ``keys`` identify a row.

    Each term travels with the keys alone; the ``carried`` columns travel once per row.  A row
    and its terms stay in one partition when ``df`` is partitioned by a key.
    """
    hashed = df.withColumns({"_a": F.sort_array(terms(F.col(first))), "_b": F.sort_array(terms(F.col(second)))})
    once = F.struct(*carried, F.xxhash64("_a").alias("_all_a"), F.xxhash64("_b").alias("_all_b"))
    item = lambda term, side, row: F.struct(term.alias("term"), F.lit(side).alias("side"), row.alias("row"))
    sided = lambda found, side: F.transform(found, lambda t: item(t, side, F.when(F.lit(False), once)))
    # Term 0 stands for the row itself, so that one without lexicon terms is not lost.
    items = F.concat(
        F.array(item(F.lit(0).cast("bigint"), 0, once)),
        sided(F.array_intersect("_a", "_b"), 3), sided(F.array_except("_a", "_b"), 1), sided(F.array_except("_b", "_a"), 2),
    )
    known = lex.unionByName(lex.sparkSession.range(1).select(F.col("id").alias("term")))
    if lex.count() <= BROADCAST_TERMS:
        known = F.broadcast(known)
    of = lambda side: F.collect_list(F.when(F.col("side").bitwiseAND(side) != 0, F.col("term")))
    exploded = hashed.select(*keys, F.explode(items).alias("_t")).select(*keys, "_t.*")
    grouped = exploded.join(known, "term").groupBy(*keys).agg(of(1).alias("_a"), of(2).alias("_b"), F.first("row", ignorenulls=True).alias("row")).select(*keys, "_a", "_b", "row.*")
    return grouped.select(*keys, *carried, signature(F.col("_a"), F.col("_all_a")).alias("fingerprint_a"), signature(F.col("_b"), F.col("_all_b")).alias("fingerprint_b"))


def fingerprints_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and a version of it whose second half comes from the next one.

    The likeness to the edited text and to the next document shows how well the fingerprints
    tell an edited copy from an unrelated text.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", whole(F.col("text")).alias("text"))
    lex = lexicon(docs)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    rows = with_next(docs, "doc_id", "text").withColumn("edited", edited).withColumns({"n_chars": F.length("text").cast("bigint"), "edited_sha256": F.sha2("edited", 256)})
    marked = fingerprint_pairs(rows, lex, "text", "edited", ["block", "place"], ("borrowed", "doc_id", "n_chars", "edited_sha256"))
    following = marked.withColumn("_next", F.lead("fingerprint_a").over(Window.partitionBy("block").orderBy("place")))
    return following.filter(~F.col("borrowed")).select(
        "doc_id", "n_chars", "edited_sha256", F.col("fingerprint_a").alias("fingerprint"), F.col("fingerprint_b").alias("edited_fingerprint"),
        likeness(F.col("fingerprint_a"), F.col("fingerprint_b")).alias("near_edited"), likeness(F.col("fingerprint_a"), F.col("_next")).alias("near_next"),
    )
