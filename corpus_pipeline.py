"""Prepare a text corpus for training: filter, deduplicate, redact, mix and tokenize.

Each stage takes the documents that the one before it kept and returns those to go on with.  All
but the last keep the columns of the input table.  ``run`` writes every stage's result as Parquet
and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.llm.bpe import default_ranks_file, encoded
from spark_demand.llm.mixing import mix_sources
from spark_demand.llm.secrets import redact_secrets
from spark_demand.llm.simhash import near_duplicate_groups
from spark_demand.llm.text import read_table
from spark_demand.llm.toxicity import labelled_sample, learn_toxicity, score_toxicity
from spark_demand.session import materialize


def _with_rows(docs: DataFrame) -> DataFrame:
    """Documents (``doc``) with a number for every row, as ids may be missing or repeated."""
    return materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not rated toxic by a model of the labelled ones."""
    model = learn_toxicity(labelled_sample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")), corpus=docs)
    rated = score_toxicity(docs.select(F.struct("*").alias("doc"), "text"), model)
    return rated.filter("toxicity < 0.5").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    numbered = _with_rows(docs)
    groups = near_duplicate_groups(numbered, "row", "doc.text")
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return numbered.join(first, "row", "left_semi").select("doc.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents left out, kept or repeated so that sources get their share of words."""
    numbered = _with_rows(docs)
    copies = mix_sources(numbered, "row", "doc.text", "doc.source").filter("copies > 0").select(F.col("doc_id").alias("row"), "copies")
    repeated: Column = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return numbered.join(copies, "row").select("doc", repeated.alias("copy")).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return docs.select("doc_id", "lang", "source", encoded(F.col("text"), default_ranks_file()).alias("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
