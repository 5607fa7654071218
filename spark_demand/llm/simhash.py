"""SimHash near-duplicates through a byte-position index with count filtering.

A fingerprint has 64 bits, that is 8 bytes.  Two fingerprints that differ in at most d bits
share at least 8 - d bytes at the same places.  The index lists every distinct fingerprint under
small sets of byte positions with their values, chosen so that any 8 - d positions contain one
of the sets: every near pair meets in the index.  Where two meet, their shared positional bytes
are tallied; pairs below the guaranteed count go, and the others are verified by their bits.

Copies share one fingerprint and enter the index once, so large groups of copies cost nothing.
A text without words has fingerprint zero and is linked like any other; a missing text counts
as empty; repeated rows each keep their own result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.llm.text import read_table, whole
from spark_demand.session import materialize

SHINGLE_WORDS, MAX_BITS, SEED = 3, 3, 42


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """Bits set in over half the hashes of all word shingles (lower-cased in ASCII only)."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle)])) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def simhash(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """Fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def hashed(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return hashed(whole(text))


def position_sets(shared: int) -> list[tuple[int, ...]]:
    """Sets of ``shared - 1`` byte positions, one of which lies in any ``shared`` positions."""
    left, chosen = set(combinations(range(8), shared)), []
    while left:
        best = max(combinations(range(8), max(shared - 1, 1)), key=lambda c: sum(set(c) <= set(s) for s in left))
        chosen.append(best)
        left = {s for s in left if not set(best) <= set(s)}
    return chosen


def near_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of distinct ``fingerprint`` values within ``max_bits`` bits."""
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must lie between 0 and 6: nearer pairs share at least two bytes")
    byte = lambda h, i: F.shiftrightunsigned(h, 8 * i).bitwiseAND(255)
    f = F.col("fingerprint")
    mask = lambda places: sum(255 << 8 * i for i in places)
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = [F.struct(F.lit(k).alias("places"), f.bitwiseAND(F.lit(signed(mask(s)))).alias("bytes")) for k, s in enumerate(position_sets(8 - max_bits))]
    index = fingerprints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")
    a, b = F.col("a.fingerprint"), F.col("b.fingerprint")
    tally = sum(((byte(a, i) == byte(b, i)).cast("int") for i in range(8)), F.lit(0))
    met = (F.col("a.places") == F.col("b.places")) & (F.col("a.bytes") == F.col("b.bytes")) & (a < b)
    near = index.alias("a").join(index.alias("b"), met & (tally >= 8 - max_bits) & (F.bit_count(a.bitwiseXOR(b)) <= max_bits))
    return near.select(a.alias("a"), b.alias("b")).distinct()


def connected(pairs: DataFrame) -> DataFrame:
    """Node and the smallest node of its component, for all but those smallest nodes.

    Alternates two steps that hang every node's neighbours under its smallest neighbour, first
    the larger ones, then the smaller ones, until each component is a star.
    """
    edges = materialize(pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        large = both.join(lowest, "node").filter("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        large = materialize(large, "edges")
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").filter("root > low").select(F.col("root").alias("node"), F.col("low").alias("root")).unionByName(lowest.select("node", F.col("low").alias("root")))
        edges = materialize(small.distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now


def near_duplicate_groups(df: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``: the smallest id reachable over links."""
    marked = materialize(df.select(F.col(id_column).alias("doc_id"), simhash(F.col(text), shingle).alias("fingerprint")), "simhash")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    stars = connected(near_pairs(distinct, max_bits)).select(F.col("node").alias("fingerprint"), "root")
    rooted = distinct.join(stars, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
