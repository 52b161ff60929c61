"""Turn raw documents into a mixed stream of training tokens.

The stages drop low-quality documents, keep one document of each group of near
copies, drop documents that hold benchmark items, interleave the sources by
weight, and store the result as token ids in that order.  Every stage but the
last returns the columns of the documents it got.

Each stage reads what the one before has written, so a lost executor costs at
most the current stage.  Null texts and ids pass through the filters like any
others; the operators state what they do with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmspark.llm import decontaminate, mixing, near_duplicates, quality, token_store
from firmspark.session import run_folder
from firmspark.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, fitted on the stored labels, accepts."""
    model = quality.quality_model(spark, docs, folder)
    return quality.score_quality(docs, model, ["n_chars"], docs.columns).where(F.col("score") >= quality.THRESHOLD).select(docs.columns)


def with_keys(docs: DataFrame) -> DataFrame:
    """The documents with a ``key`` made from all of their columns, so that
    missing or repeated ids never join different documents."""
    return docs.withColumn("key", F.xxhash64(*docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near copies; one
    without an id only where no copy has one."""
    keyed = with_keys(docs)
    groups = near_duplicates.link_near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("key"), "component_id").distinct()
    named = keyed.select("key", "doc_id").distinct().join(groups, "key")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    kept = keyed.join(first.select("first.key"), "key", "left_semi").dropDuplicates(["key"])
    return kept.select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents into which no benchmark item leaks."""
    keyed = with_keys(docs)
    leaks = decontaminate.find_leaks(keyed.select(F.col("key").alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return keyed.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents, written in the order of the weighted mix."""
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return mixing.mix(docs, mixing.flat_weights(docs), buckets).orderBy("slot", "place").select(docs.columns)


def store_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Store the token ids in the order in which the documents were written,
    and return where each document lies in the stream."""
    path = run_folder(spark, "token-stream")
    token_store.write_tokens(docs, path, token_store.word_tokenizer(), order=["_metadata.file_name", "_metadata.row_index"])
    return token_store.token_digests(spark, path)


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontaminate", drop_leaks),
    ("mix_sources", mix_sources),
    ("token_store", store_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents and return the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = run_folder(spark, f"pipeline-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
