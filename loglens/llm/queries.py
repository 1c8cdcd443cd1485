"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)``, reads the whole tables and returns one
row for each input row, unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.arc import arc_records, mark_revisits, read_archives, warc_records, write_warc
from loglens.llm.bpe import Codec, read_ranks
from loglens.llm.expressions import word_count
from loglens.llm.hard_negatives import mine_hard_negatives
from loglens.llm.hilbert import hilbert_shards, write_shards
from loglens.llm.kneser_ney import quality_filter
from loglens.llm.lexical import rank_documents
from loglens.llm.mixing import mix_sources
from loglens.llm.near_duplicates import near_duplicates
from loglens.llm.nearest import nearest_neighbours
from loglens.llm.personal_data import find_personal_data
from loglens.llm.secrets import scan_secrets
from loglens.llm.secrets import train_on as train_secrets
from loglens.llm.toxicity import score_toxicity, train_on
from loglens.operators.partitioning import materialized
from loglens.session import scratch_dir, table_path

SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def hilbert_sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 16 shards of equal row counts, cut from a Hilbert curve over source,
    language, size and id.

    The whole documents are written as shard files; sizes and digests are those of the
    texts in the files. ``grown_shard`` is null: another shard count moves rows.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    docs = read_table(spark, data_dir, "documents").withColumn("size", size)
    sharded = hilbert_shards(docs, ["source", "lang", "size", "doc_id"], SHARDS)
    files = scratch_dir(spark, "document-shards")
    write_shards(sharded, files)
    return spark.read.schema(sharded.schema).parquet(files).select(
        "doc_id", size.alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source", "lang")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of 150% of the corpus takes from each document.

    Sources weigh 3, 1, 2 in turn and give at most twice their words. Within a source,
    longer documents have slightly lower odds, so a few very long ones don't use up
    what is left of its target.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(docs, weights=(3, 1, 2), share=1.5, preference=1 / F.log(F.col("size") + 3))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every text's token ids and of the bytes they decode to.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    codec = Codec(spark, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return codec.decode(codec.encode(docs)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets overlap by 85% or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=85)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, a row for each pair."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, F.col("id") % 100 == 0).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A fifth of the ids is held out: their labels are not learned."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = train_on(docs.where(~held_out), labels)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in every document: those of the fixed rules, counted and digested, and all."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_secrets(docs, train_secrets(docs)).select(
        "doc_id", _count("assign"), _count("access"), _count("hex"),
        F.sha2(_written(F.filter("spans", lambda s: s["kind"] != "learned")).cast("binary"), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document and whether it is kept; texts labelled good are the trusted ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.col("lang").alias("language"), "text")
    return quality_filter(docs, read_table(spark, data_dir, "labels").where("quality = 1"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, five for each of its five nearest of the same label.

    Every seventh vector first gets the next label, so the labels hold some noise.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return mine_hard_negatives(rows, F.col("id") % 100 == 0)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document: those of the fixed rules, counted and digested, and all."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_personal_data(docs).select(
        "doc_id", *[_count(kind) for kind in ("email", "ip", "card", "phone")],
        F.sha2(_written(F.filter("spans", lambda s: s["kind"] != "learned")).cast("binary"), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"))


def converted_archives(spark: SparkSession, arc_dir: str) -> DataFrame:
    """Convert the ARC files in a folder to WARC and tell what the new archives say of each page.

    Pages carry their id in the HTTP header ``X-Page-Id``. Of pages with equal payloads the
    one with the largest id is stored, and the others refer to it. An empty payload is a
    payload like any other; a page without an id has a null ``page_id``.
    """
    warc = scratch_dir(spark, "warc")
    page_id = F.expr(r"try_cast(regexp_extract(cast(http_header AS string), 'X-Page-Id: (-?\\d+)', 1) AS bigint)")
    write_warc(mark_revisits(read_archives(spark, arc_dir, arc_records), page_id), warc)
    found = materialized(read_archives(spark, warc, warc_records).select(
        page_id.alias("page_id"), "record_id", "warc_type", "refers_to", "payload_length", "payload_digest"), "warc-records")
    first = found.where("warc_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("first_page"), F.col("payload_length").alias("first_length"))
    return found.join(first, "refers_to", "left").select(
        "page_id", F.coalesce("payload_length", "first_length").alias("payload_bytes"), "payload_digest",
        F.col("warc_type").alias("record_type"), F.col("first_page").alias("refers_to"))
