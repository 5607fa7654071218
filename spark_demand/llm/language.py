"""Language identification by prediction by partial matching (PPM).

For every language a tree of byte contexts of up to three bytes predicts the next byte.  A
context gives each byte it has seen c / (n + d), for c sightings, n in total and d distinct
bytes; the rest, d / (n + d), is its escape probability, which the next shorter context shares
out among the other bytes.  Statistics are frozen after training, so the code length of a byte
depends only on the bytes before it: a table holds them all, and the language that codes a text
in the fewest bits is predicted.

Training uses a bounded sample of labelled rows (``SAMPLE`` per language); prediction reads whole
texts.  A missing text, or one without a letter, is ``und`` with score 0, and so is every text
when nothing could be learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.llm.text import hash_sample, read_table, whole

#: Labelled rows to learn from, per language.
SAMPLE = 500
#: Longest context in bytes, and most table cells (contexts x bytes) of each language.
ORDER, CELLS = 3, 1_000_000
UNKNOWN = "und"


def held_out(doc_id: Column) -> Column:
    """A fifth of the rows by the CRC-32 of their id; they are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


@dataclass
class ContextTree:
    """``move`` leads from a context to the one that also holds the byte before it; without
    one it leads to a closed twin, from which nothing leads on.  ``bits`` has the code length
    of each byte after each context."""

    move: np.ndarray
    bits: np.ndarray

    def lengths(self, data: np.ndarray) -> np.ndarray:
        """Code length of every byte but the first ``ORDER``."""
        state = np.zeros(len(data) - ORDER, np.int32)
        for back in range(1, ORDER + 1):
            state = self.move[state, data[ORDER - back : len(data) - back]]
        contexts, width = self.bits.shape
        return self.bits.ravel()[(state % contexts) * width + data[ORDER:]]


@dataclass
class ContextTrees:
    """One tree per language; ``code`` numbers the bytes that any of them has seen."""

    languages: list[str]
    code: np.ndarray
    trees: list[ContextTree]

    def lengths(self, texts: list[bytes]) -> np.ndarray:
        """Code length in bits of every text (rows) under every language (columns)."""
        pad = b"\n" * ORDER
        data = self.code[np.frombuffer(pad + pad.join(texts), np.uint8)]
        size = np.array([len(t) for t in texts], np.int64)
        start = np.cumsum(size + ORDER) - size - ORDER
        out = np.empty((len(texts), len(self.languages)))
        for k, tree in enumerate(self.trees):
            total = np.concatenate([[0.0], np.cumsum(tree.lengths(data), dtype=np.float64)])
            out[:, k] = total[start + size] - total[start]
        return out


def count_grams(df: DataFrame) -> DataFrame:
    """Sightings of every run of four bytes, per ``lang``, over (lang, text) rows."""

    def counted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for lang, texts in part.groupby("lang")["text"]:
                joined = b"\n" * ORDER + (b"\n" * ORDER).join(t.encode("utf-8", "replace") for t in texts)
                data = np.frombuffer(joined, np.uint8).astype(np.int64)
                grams = sum(data[i : len(data) - ORDER + i] << 8 * (ORDER - i) for i in range(ORDER + 1))
                gram, n = np.unique(grams, return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram, "n": n})

    return df.select("lang", whole(F.col("text")).alias("text")).mapInPandas(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def build_tree(gram: np.ndarray, n: np.ndarray, code: np.ndarray, width: int) -> ContextTree:
    """The context tree of one language from counts of its byte runs."""
    most = max(1, CELLS // width)
    # Contexts by length, the most frequent first; each one's shorter context is in the table.
    places, level, keys = {(): 0}, [[0]], {0: np.zeros(1, np.int64)}
    parents = [0]
    for length in range(1, ORDER + 1):
        context = (gram >> 8) & ((1 << 8 * length) - 1)
        found, inverse = np.unique(context, return_inverse=True)
        total = np.bincount(inverse, n)
        order = np.argsort(-total, kind="stable")[: max(0, (most - len(parents)) if length == ORDER else (most - len(parents)) // 2)]
        kept = []
        for key in found[order[total[order] >= 4]].tolist():
            back = tuple(key >> 8 * i & 255 for i in range(length))  # nearest byte first
            if back[:-1] in places:
                places[back] = len(parents)
                parents.append(places[back[:-1]])
                kept.append((key, places[back]))
        level.append([p for _, p in kept])
        keys[length] = np.array([k for k, _ in kept], np.int64)
    contexts = len(parents)
    move = np.repeat((np.arange(2 * contexts) % contexts + contexts)[:, None], width, 1).astype(np.int32)
    for back, place in places.items():
        if back:
            move[parents[place], code[back[-1]]] = place
    odds = np.empty((contexts, width))
    for length in range(ORDER + 1):
        at = np.array(level[length], np.int64)
        if not len(at):
            continue
        counts = np.zeros((len(at), width))
        order = np.argsort(keys[length])
        context = (gram >> 8) & ((1 << 8 * length) - 1)
        spot = np.minimum(np.searchsorted(keys[length][order], context), len(at) - 1)
        hit = keys[length][order][spot] == context
        np.add.at(counts, (order[spot[hit]], code[gram[hit] & 255]), n[hit])
        shorter = odds[np.array(parents)[at]] if length else np.full(counts.shape, 1 / width)
        total, distinct = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
        rest = np.where(counts > 0, 0, shorter)
        left = rest.sum(1, keepdims=True)
        escape = np.where(left > 0, distinct / np.maximum(total + distinct, 1), 0)
        odds[at] = (1 - escape) * counts / np.maximum(total, 1) + escape * rest / np.where(left > 0, left, 1)
    return ContextTree(move, -np.log2(np.maximum(odds, 1e-12)).astype(np.float32))


def build_trees(grams: pd.DataFrame) -> ContextTrees | None:
    """A context tree for each language from counts of byte runs."""
    if grams.empty:
        return None
    seen = np.unique(grams["gram"].to_numpy() & 255)
    code = np.zeros(256, np.int32)  # 0: a byte never seen
    code[seen] = np.arange(1, len(seen) + 1)
    parts = {lang: build_tree(part["gram"].to_numpy(), part["n"].to_numpy(float), code, len(seen) + 1) for lang, part in grams.groupby("lang")}
    return ContextTrees(sorted(parts), code, [parts[lang] for lang in sorted(parts)])


def learn_languages(df: DataFrame, sample: int = SAMPLE) -> ContextTrees | None:
    """Trees from at most ``sample`` rows per language of (doc_id, text, lang)."""
    chosen = hash_sample(df.filter("lang is not null and doc_id is not null").select("doc_id", "lang"), "lang", sample).select("doc_id").distinct()
    # The sample has a bounded number of ids, so it may be sent to every executor.
    return build_trees(count_grams(df.filter("lang is not null").join(F.broadcast(chosen), "doc_id").filter("text is not null")).toPandas())


def predict_language(df: DataFrame, trees: ContextTrees | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the posterior probability under equal priors."""
    if trees is None:
        return df.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = df.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in parts:
            data = [t.encode("utf-8", "replace") for t in texts]
            group = np.cumsum([len(t) for t in data]) >> 22  # about 4 MB of text at a time
            found = []
            for g in np.unique(group):
                bits = model.lengths([t for t, k in zip(data, group) if k == g])
                best = bits.argmin(1)
                odds = np.exp2(np.minimum(bits.min(1, keepdims=True) - bits, 0)).sum(1)
                found.append(pd.DataFrame({"lang_pred": np.array(model.languages, object)[best], "score": 1 / odds}))
            yield pd.concat(found, ignore_index=True)

    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rated = df.withColumn("_language", predict(whole(F.col(text)))).withColumn("_readable", readable)
    return rated.withColumns(
        {"lang_pred": F.when(F.col("_readable"), F.col("_language.lang_pred")).otherwise(UNKNOWN), "score": F.when(F.col("_readable"), F.col("_language.score")).otherwise(0.0)}
    ).drop("_language", "_readable")


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    trees = learn_languages(docs.filter(~held_out(F.col("doc_id"))))
    return predict_language(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), trees).select("doc_id", "held_out", "lang_pred", "score")
