"""Periodic runs of words, found by block convolution with an exact number-theoretic transform.

A run is a stretch of words that repeats itself at least twice without a break: words that lie one
period apart are equal, and no neighbouring word continues it.  Generated text that is stuck in a loop,
menus and copied lines show up as runs.

A run of period q holds a stretch of at least q places whose word recurs q words later.  At each
dyadic scale the text is cut into blocks of B words, and every run with 2B - 1 <= q <= 4B - 2 has a
whole block in that stretch.  The sum of squared differences between a block and each place of the
window after it comes from one convolution, computed modulo a prime; where it is zero, the block recurs.
These distances are seeds: each is extended to both sides as far as words agree, which also confirms it.

Blocks with a pair of words that does not recur within reach cannot be seeds, and neither can blocks whose whole
window lies in a run found already; they are left out before the transform, so ordinary prose costs
little.  A missing text counts as empty and holds no run; repeated rows each keep their own result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_demand.llm.text import whole

#: Shortest run, in words.
SHORTEST = 12
#: A prime with roots of unity of every order up to 2**23, and a generator of its residues.
PRIME, GENERATOR = 998_244_353, 3
#: Numbers that one transform holds at a time.
CHUNK = 1 << 19

RUN = "struct<start:long,length:long,period:long>"


def word_numbers(words: list[bytes]) -> np.ndarray:
    """Words as numbers from 1, equal ones alike."""
    numbers = defaultdict(count(1).__next__)
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def powers(root: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``root`` modulo the prime."""
    out = np.ones(1, np.int64)
    while len(out) < n:
        out = np.concatenate([out, out * pow(root, len(out), PRIME) % PRIME])
    return out[:n]


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of every row; row lengths are powers of two."""
    count, size = rows.shape
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    roots = powers(pow(root, -1, PRIME) if inverse else root, max(size // 2, 1))
    # Each step joins transforms of even and odd places; the results come out in natural order.
    data, parts = rows.reshape(count, size, 1), 1
    while parts < size:
        half = size // parts // 2
        even, odd = data[:, :half], data[:, half:] * roots[np.arange(parts) * half] % PRIME
        data = np.concatenate([even + odd, even - odd], axis=2) % PRIME
        parts *= 2
    data = data.reshape(count, size)
    return data * pow(size, -1, PRIME) % PRIME if inverse else data


def recurrences(numbers: np.ndarray, starts: np.ndarray, block: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and distances, from ``low`` to ``high``, at which blocks recur (modulo the prime).

    The sum of squared differences is the block's squares, plus the window's, less twice their product.
    """
    size = 4 * block
    padded = np.concatenate([numbers, np.zeros(high + block, np.int64)])
    squares = np.concatenate([[0], np.cumsum(padded * padded % PRIME)])
    found_starts, found_distances = [], []
    for some in np.array_split(starts, -(-len(starts) * size // CHUNK)):
        pattern, window = np.zeros((len(some), size), np.int64), np.zeros((len(some), size), np.int64)
        pattern[:, -np.arange(block) % size] = padded[some[:, None] + np.arange(block)]
        width = high - low + block
        window[:, :width] = padded[some[:, None] + low + np.arange(width)]
        product = transform(transform(pattern) * transform(window) % PRIME, inverse=True)[:, : high - low + 1]
        places = some[:, None] + low + np.arange(high - low + 1)
        own = squares[some + block] - squares[some]
        differences = (own[:, None] + squares[places + block] - squares[places] - 2 * product) % PRIME
        at, distance = np.nonzero(differences == 0)
        found_starts.append(some[at])
        found_distances.append(distance + low)
    return np.concatenate(found_starts), np.concatenate(found_distances)


class Extensions:
    """How far two places of a text agree, from names for its stretches of 1, 2, 4, ... words."""

    def __init__(self, numbers: np.ndarray):
        self.names, n, width = [numbers], len(numbers), 1
        while 2 * width <= n:
            last = self.names[-1]
            pairs = last[: n - 2 * width + 1] * (n + 2) + last[width : n - width + 1]
            self.names.append(np.unique(pairs, return_inverse=True)[1])
            width *= 2

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words from places ``a`` and ``b`` > ``a`` on that are equal, one after the other."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            names = self.names[k]
            fits = b + length < len(names)
            left, right = np.where(fits, a + length, 0), np.where(fits, b + length, 0)
            length += (fits & (names[left] == names[right])).astype(np.int64) << k
        return length


def periodic_runs(numbers: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """Start, length and smallest period of every run, ordered by start and period."""
    n, none = len(numbers), np.zeros((0, 3), np.int64)
    if n < shortest:
        return none
    pairs = numbers[:-1] * (n + 2) + numbers[1:]
    order = np.argsort(pairs, kind="stable")
    steps, same = np.diff(order), np.diff(pairs[order]) == 0
    recurs = np.full(n, n, np.int64)  # distance to the next place of the same two words
    recurs[order[:-1][same]] = steps[same]
    found, block, forward, backward = none, 2, None, None
    farthest = recurs[: n // 2 * 2 : 2]  # by block, of the pairs that begin at even places
    while 2 * block - 1 <= n // 2 or block == 2:
        low, high = (1 if block == 2 else 2 * block - 1), 4 * block - 2
        starts = np.flatnonzero(farthest <= high) * block
        if len(starts):
            covered = np.zeros(n + 1, np.int64)  # where the run ends that reaches farthest from here
            known = found[found[:, 2] <= block]
            np.maximum.at(covered, known[:, 0], known[:, 0] + known[:, 1])
            covered = np.maximum.accumulate(covered)
            starts = starts[covered[starts] < np.minimum(starts + high + block, n)]
        if len(starts):
            starts, distances = recurrences(numbers, starts, block, low, high)
            new = covered[starts] < starts + distances + block
            starts, distances = starts[new], distances[new]
            # Of neighbouring blocks at one distance, the first stands for all.
            keys = distances * (n + block) + starts
            first = ~np.isin(keys - block, keys)
            starts, distances = starts[first], distances[first]
        if len(starts):
            forward = forward or Extensions(numbers)
            backward = backward or Extensions(numbers[::-1].copy())
            ahead = forward.agree(starts, starts + distances)
            behind = backward.agree(n - starts - distances, n - starts)
            length = behind + ahead + distances
            good = (ahead >= block) & (length >= np.maximum(shortest, 2 * distances))
            found = np.concatenate([found, np.stack([starts - behind, length, distances], axis=1)[good]])
            # The same stretch at a multiple of its period is no run of its own.
            found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
            found = found[np.r_[True, (np.diff(found[:, :2], axis=0) != 0).any(axis=1)][: len(found)]]
        block *= 2
        farthest = farthest[: len(farthest) // 2 * 2].reshape(-1, 2).max(axis=1)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def kept_words(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``n`` words stay when every run keeps its first period only."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:n]) == 0


def analysed(text: Column, shortest: int = SHORTEST) -> Column:
    """``runs`` and ``collapsed``: the text's words, joined by blanks, with every run cut to one period."""

    @F.pandas_udf(f"struct<runs:array<{RUN}>,collapsed:string>")
    def found(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            all_runs, collapsed = [], []
            for text in texts:
                words = text.encode("utf-8", "replace").split()
                runs = periodic_runs(word_numbers(words), shortest)
                if len(runs):
                    words = [w for w, keep in zip(words, kept_words(len(words), runs)) if keep]
                all_runs.append([{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()])
                collapsed.append(b" ".join(words).decode())
            yield pd.DataFrame({"runs": pd.Series(all_runs, dtype=object), "collapsed": pd.Series(collapsed, dtype=object)})

    # Spark would otherwise run the function once for each field that is read.
    return found.asNondeterministic()(whole(text))


def find_runs(df: DataFrame, text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """Add ``runs``, an array of (start, length, period) in words, and ``collapsed``, the shortened text.

    Columns of these names are replaced; all others are kept.
    """
    both = df.withColumn("runs", analysed(F.col(text), shortest))
    return both.withColumns({"runs": F.col("runs.runs"), "collapsed": F.col("runs.collapsed")})


def run_report(df: DataFrame, text: str = "text") -> DataFrame:
    """The longest run of every document of (doc_id, text), and digests of all runs and of the shortened text.

    Of runs of equal length the first counts, then that of the smallest period.  A document without
    runs has nulls for its longest run.
    """
    found = find_runs(df.select("doc_id", text), text)
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    ranked = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, period = F.col("best.length"), -F.col("best.period")
    return ranked.select("doc_id", "n_runs", (-F.col("best.start")).alias("start"), length.alias("length"), period.alias("period"), F.floor(1000 * length / period).cast("long").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
