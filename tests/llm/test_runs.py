"""Periodic runs against a search of every period."""

import hashlib
import random

import numpy as np

from spark_demand.llm import runs


def every_run(words, shortest=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - i + period
            if end > i and length >= max(shortest, 2 * period):
                found.setdefault((i, length), period)
            i = max(end, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, found):
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping(rng, n):
    words = [rng.choice("abcde"[: rng.choice([1, 2, 3, 5])]) for _ in range(n)]
    start, period = rng.randrange(n), rng.randrange(1, n // 2 + 1)
    return [words[i] if i < start or rng.random() < 0.01 else words[start + (i - start) % period] for i in range(n)]


def test_runs_equal_a_full_search():
    rng = random.Random(1)
    for _ in range(1500):
        words = looping(rng, rng.randrange(2, 150))
        found = runs.periodic_runs(runs.word_numbers(words))
        assert sorted(map(tuple, found.tolist())) == every_run(words), words


def test_transform_is_exact():
    rng = np.random.default_rng(2)
    for size in (1, 2, 8, 64):
        a, b = rng.integers(0, runs.PRIME, (2, 3, size))
        product = runs.transform(runs.transform(a) * runs.transform(b) % runs.PRIME, inverse=True)
        for x, y, z in zip(a.tolist(), b.tolist(), product.tolist()):
            assert z == [sum(x[j] * y[(i - j) % size] for j in range(size)) % runs.PRIME for i in range(size)]


def test_long_texts():
    same = runs.periodic_runs(np.ones(300_000, np.int64))
    assert same.tolist() == [[0, 300_000, 1]]


def test_report(spark):
    rng = random.Random(3)
    texts = {i: " ".join(looping(rng, rng.randrange(2, 200))) for i in range(60)} | {100: None, 101: "", 102: " \n ", 103: "no run here"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in runs.run_report(docs.unionAll(docs.where("doc_id = 5"))).collect()}
    for doc_id, text in texts.items():
        words, r = (text or "").split(), found[doc_id]
        expected = every_run(words)
        start, length, period = min(expected, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        assert (r.n_runs, r.start, r.length, r.period) == (len(expected), start, length, period)
        assert r.exponent_milli == (1000 * length // period if length else None)
        listed = "".join("%d,%d,%d\n" % x for x in sorted(expected, key=lambda x: (x[0], x[2])))
        assert r.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(collapsed(words, expected).encode()).hexdigest()
    extra = docs.selectExpr("*", "1 as runs", "2 as collapsed")
    assert runs.find_runs(extra).columns == extra.columns and runs.run_report(docs.limit(0)).count() == 0
