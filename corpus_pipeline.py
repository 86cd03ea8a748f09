"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before kept and is written to the
shared folder before the next starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.llm import ngram_join, packing, quality, repeats, toxicity
from ratingscope.llm.common import read
from ratingscope.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below 0.7; null texts count as clean."""
    model = toxicity.fit_toxicity(docs, read(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score("text", model) < 0.7)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality reaches 0.3; null texts score as empty ones."""
    model = quality.fit_quality(docs, read(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score("text", model) >= 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of least doc_id of each group with a Jaccard similarity of 0.8 over five words.

    Texts without words and rows without a doc_id belong to no group and stay.
    Of rows that repeat a doc_id, all stay or all go.
    """
    groups = ngram_join.near_duplicate_groups(docs, words=5, similarity=0.8)
    copies = groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 or more words that occur earlier; texts left empty go.

    ``n_chars`` is counted again. Texts without a repeated passage keep their layout.
    """
    kept = repeats.remove_repeats(docs.withColumn("__whole", F.col("text")), window=50)
    return (kept.where((F.col("n_removed") == 0) | (F.col("text") != ""))
            .withColumn("text", F.when(F.col("n_removed") == 0, F.col("__whole")).otherwise(F.col("text")))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, with their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, window=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's output is written as Parquet and read again."""
    docs, folder = read(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
