"""The stages of the corpus pipeline on a table with missing, empty, repeated and odd rows.

Texts, insults and credentials are made up for the tests.
"""

import random

import corpus_pipeline

WORDS = "the house and garden were quiet when we came home from a long walk in rain".split()


def test_stages(spark, tmp_path):
    rng = random.Random(9)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    rows = [(i, prose(60) + (" you blockhead" if i % 5 == 0 else ""), "en", "ab"[i % 2], 0, "x") for i in range(200)]
    rows += [(300, None, None, None, None, None), (301, "", "en", "a", 0, "x"), (302, 'password = "hunter2hunter2" ' + prose(50), "en", "a", 0, "x")]
    rows += [rows[1], rows[1], (400, rows[2][1], "en", "b", 0, "x")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row string"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda df: sorted(r.doc_id for r in df.collect())

    clean = stages["toxicity"](spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and ids(clean) == sorted(r[0] for r in rows if "blockhead" not in (r[1] or ""))
    single = stages["near_duplicates"](spark, docs, str(tmp_path))
    texts = [r.text or "" for r in single.collect()]
    assert single.columns == docs.columns and len(texts) == len(set(texts)) and {r[1] or "" for r in rows} >= set(texts)
    hidden = stages["secrets"](spark, docs, str(tmp_path))
    assert ids(hidden) == ids(docs) and "hunter2" not in hidden.where("doc_id = 302").first().text
    mixed = stages["mixing"](spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(ids(docs)) and max(map(ids(mixed).count, range(200))) <= 3
    tokens = stages["tokens"](spark, docs, str(tmp_path))
    assert ids(tokens) == ids(docs) and not tokens.where("doc_id = 300").first().token_ids
    for name, stage in stages.items():
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
