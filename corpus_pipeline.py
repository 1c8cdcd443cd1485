"""A training corpus from raw documents: each stage reads what the one before it kept.

``run(spark, data_dir)`` applies the stages to the ``documents`` table. Every result is
written, so a lost executor costs one stage's tasks and no more.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import secrets, toxicity
from loglens.llm.bpe import Codec, read_ranks
from loglens.llm.expressions import word_count
from loglens.llm.mixing import mix_sources
from loglens.llm.near_duplicates import one_of_each_group
from loglens.operators.partitioning import materialized
from loglens.session import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model trained on the ``labels`` table doesn't call toxic."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = toxicity.train_on(docs, labels)
    return toxicity.score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80% or more."""
    return one_of_each_group(docs, width=5, percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` counted anew."""
    clean = secrets.redact(docs, secrets.train_on(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A mix of 150% of the words, sources weighing 3, 1, 2 in turn; a document taken twice is two rows.

    Rows with the same id and text are taken together.
    """
    hashed = docs.withColumn("_hash", F.xxhash64("text"))
    units = hashed.select("doc_id", "_hash", "source", word_count(F.col("text")).alias("size")).groupBy(
        "doc_id", "_hash", "source").agg(F.sum("size").alias("size"))
    taken = mix_sources(units, weights=(3, 1, 2), share=1.5, preference=1 / F.log(F.col("size") + 3)).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("_hash").alias("_text"), F.col("source").alias("_source"), "copies")
    return (hashed.join(taken, F.expr("doc_id <=> _id AND _hash = _text AND source <=> _source"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, by the vocabulary in the folder that TOKENIZER_DIR names."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return Codec(spark, ranks).encode(docs.select("doc_id", "lang", "source", "text")).withColumn(
        "n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the encoded corpus."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
