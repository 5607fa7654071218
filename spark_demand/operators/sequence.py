"""Previous values along an ordered sequence per key, without one task per key.

A window partitioned by product sends all of a product's lines to one task, and one product
may hold a large share of all lines.  Here the sequence of each key is cut into chunks (for
order lines: one chunk per calendar day).  Windows run per (key, chunk); only the first few
rows of a chunk need values from earlier chunks, and those come from a small per-chunk table
("carry"): the last ``n`` values of the preceding chunks, found with a window over chunks,
which has one row per key and day whatever the line volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_values(
    df: DataFrame,
    key: str,
    chunk: Column,
    order: list[Column],
    value: str,
    n: int = 2,
) -> DataFrame:
    """Add ``_prev_1 .. _prev_n``: structs ``{v}`` of the rows before, null where no row exists.

    ``chunk`` must be non-null and monotone in ``order`` (rows of an earlier chunk come
    first), and ``order`` must make the sequence unique within a key.  The carry join uses
    the same (key, chunk) partitioning as the windows, so the rows are shuffled once.  A missing row gives a
    null struct, while a row with a null value gives a struct holding null.
    """
    cols = df.columns
    staged = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(key, "_chunk").orderBy(*order)
    staged = staged.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_cnt", F.count(F.lit(1)).over(Window.partitionBy(key, "_chunk"))
    )
    for k in range(1, n + 1):
        staged = staged.withColumn(f"_in_{k}", F.lag(F.struct(F.col(value).alias("v")), k).over(w))

    # Last n values of every chunk, oldest first.
    tails = (
        staged.where(F.col("_rn") > F.col("_cnt") - n)
        .groupBy(key, "_chunk")
        .agg(F.sort_array(F.collect_list(F.struct("_rn", F.struct(F.col(value).alias("v")).alias("s")))).alias("_t"))
        .select(key, "_chunk", F.transform("_t", lambda x: x["s"]).alias("_tail"))
    )
    over_chunks = Window.partitionBy(key).orderBy("_chunk")
    before = [F.coalesce(F.lag("_tail", k).over(over_chunks), F.array().cast("array<struct<v:double>>")) for k in range(n, 0, -1)]
    joined_tails = F.concat(*before)
    start = F.greatest(F.size(joined_tails) - n + 1, F.lit(1))
    carry = tails.select(key, "_chunk", F.slice(joined_tails, start, n).alias("_carry"))

    joined = staged.join(carry, [key, "_chunk"], "left")
    out = joined
    for k in range(1, n + 1):
        from_carry = F.try_element_at(F.col("_carry"), F.lit(0) - (F.lit(k) - F.col("_rn") + 1))
        out = out.withColumn(f"_prev_{k}", F.when(F.col("_rn") > k, F.col(f"_in_{k}")).otherwise(from_carry))
    return out.select(*cols, *[f"_prev_{k}" for k in range(1, n + 1)])
