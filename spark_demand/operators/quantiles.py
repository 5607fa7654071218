"""Exact and approximate quantiles that never gather a whole column into one task.

``percentile`` keeps every distinct value of the group in one aggregation buffer, so for an
exact answer we select order statistics instead:

1. count the values per distinct value (map-side combined);
2. cut the distinct values into buckets at approximate quantiles, count rows per bucket
   (a few hundred numbers reach the driver);
3. find the bucket that holds each wanted rank and rank values only inside it.

The result is interpolated linearly between the neighbouring order statistics, as NumPy's
default ``linear`` method does.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def _lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation in NumPy's form, exact at both ends."""
    diff = b - a
    if t >= 0.5:
        return b - diff * (1.0 - t)
    return a + diff * t


def order_statistics(values: DataFrame, col: str, ranks: list[int], n: int, buckets: int = DEFAULT_BUCKETS, cuts: list[float] | None = None) -> dict[int, float]:
    """Values at the given zero-based ranks of the ascending, non-null ``col``.

    ``cuts`` are approximate quantiles of ``col`` used as bucket boundaries; they are
    computed here when not given.
    """
    if not ranks:
        return {}
    if cuts is None:
        probs = [i / buckets for i in range(1, buckets)]
        cuts = values.agg(F.percentile_approx(col, probs, 10 * buckets).alias("cuts")).first()["cuts"]
    splits = sorted(set(cuts or []))
    split_arr = F.array(*[F.lit(float(s)) for s in splits]) if splits else F.array().cast("array<double>")
    counts = (
        values.groupBy(col)
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_b", F.size(F.filter(split_arr, lambda s: s < F.col(col))))
        .persist()
    )
    try:
        per_bucket = {r["_b"]: r["_n"] for r in counts.groupBy("_b").agg(F.sum("_c").alias("_n")).collect()}
        starts, running = {}, 0
        for b in sorted(per_bucket):
            starts[b] = running
            running += per_bucket[b]
        targets = {}
        for rank in ranks:
            for b in sorted(per_bucket):
                if starts[b] <= rank < starts[b] + per_bucket[b]:
                    targets[rank] = (b, rank - starts[b])
                    break
        wanted = sorted({b for b, _ in targets.values()})
        w = Window.partitionBy("_b").orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = (
            counts.where(F.col("_b").isin(wanted))
            .withColumn("_hi", F.sum("_c").over(w))
            .withColumn("_lo", F.col("_hi") - F.col("_c"))
        )
        conditions = None
        for b, offset in targets.values():
            cond = (F.col("_b") == b) & (F.col("_lo") <= offset) & (F.col("_hi") > offset)
            conditions = cond if conditions is None else conditions | cond
        rows = ranked.where(conditions).select("_b", "_lo", "_hi", col).collect()
    finally:
        counts.unpersist()
    result = {}
    for rank, (b, offset) in targets.items():
        for r in rows:
            if r["_b"] == b and r["_lo"] <= offset < r["_hi"]:
                result[rank] = float(r[col])
    return result


def exact_quantiles(df: DataFrame, col: str, probs: list[float], buckets: int = DEFAULT_BUCKETS) -> tuple[int, list[float | None]]:
    """``(n, [q_p ...])``: exact linearly interpolated quantiles of the non-null ``col``.

    The p-quantile lies at zero-based rank ``p * (n - 1)`` and is interpolated between the
    neighbouring values.  Null for an empty input.
    """
    values = df.select(F.col(col).cast("double").alias(col)).where(F.col(col).isNotNull())
    probs_b = [i / buckets for i in range(1, buckets)]
    head = values.agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(col, probs_b, 10 * buckets).alias("cuts")
    ).first()
    n = head["n"]
    if n == 0:
        return 0, [None for _ in probs]
    positions = [p * (n - 1) for p in probs]
    ranks = sorted({math.floor(x) for x in positions} | {min(math.floor(x) + 1, n - 1) for x in positions})
    stats = order_statistics(values, col, ranks, n, buckets, head["cuts"])
    out = []
    for x in positions:
        lo = math.floor(x)
        hi = min(lo + 1, n - 1)
        out.append(_lerp(stats[lo], stats[hi], x - lo))
    return n, out


def approx_quantiles(col: Column, probs: list[float], relative_error: float = 0.001) -> Column:
    """Approximate quantiles whose rank error is at most ``relative_error * n``.

    Each returned value is an input value; no interpolation is done.
    """
    accuracy = int(math.ceil(1.0 / relative_error))
    return F.percentile_approx(col, probs, accuracy)


def iqr_fences(q1: float | None, q3: float | None, k: float = 1.5) -> tuple[float | None, float | None, float | None]:
    """``(iqr, lower, upper)`` for Tukey fences ``[q1 - k*iqr, q3 + k*iqr]``."""
    if q1 is None or q3 is None:
        return None, None, None
    iqr = q3 - q1
    return iqr, q1 - k * iqr, q3 + k * iqr
