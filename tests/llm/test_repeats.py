"""Removal of repeated passages against a brute-force search."""

import random

from spark_demand.llm import repeats


def brute_force(rows, length=100):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            part = data[i : i + length]
            if part in seen:
                gone[i : i + length] = [True] * length
            seen.add(part)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET", 5000)
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passage = noise(300)
    rows = [(1, None), (2, ""), (3, "x" * 450), (4, noise(99)), (5, passage), (6, passage), (9, passage[:150] + "!" + passage[150:])]
    for i in range(10, 60):
        a = rng.randrange(200)
        rows.append((i, noise(rng.randrange(200)) + passage[a : a + rng.randrange(80, 300)] + noise(rng.randrange(90))))
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id long, text string, kept string").repartition(5)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(df).collect()}
    assert found == brute_force(rows)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert repeats.remove_repeats(spark.createDataFrame([], schema)).count() == 0
    twice = repeats.remove_repeats(spark.createDataFrame([(1, "word " * 21)] * 2 + [(None, None)], schema)).collect()
    assert sorted(r.n_removed for r in twice) == [0, 100, 105]


def test_cover_reaches_every_shift():
    differences = {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER}
    assert differences == set(range(repeats.PERIOD))
