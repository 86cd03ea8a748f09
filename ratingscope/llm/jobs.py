"""Jobs over a corpus folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.llm import (language, line_repeats, main_text, nearest, ngram_join, packing, piece_lattice, quality,
                             ranked_search, repeats, token_alignment, toxicity)
from ratingscope.llm.common import fold, read


def toxic_documents(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document; labels of a third of them are held out of the fit for measurement."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = fold("doc_id", 3) == 1
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         toxicity.toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document; labels of a fifth of them are held out of the fit for measurement."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = fold("doc_id", 5) == 0
    model = quality.fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         quality.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language mixture of every document; a third of them is held out of the counts for measurement."""
    docs = read(spark, data_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    model = language.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language.identify_language("text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def packed_documents(spark: SparkSession, data_dir: str, window: int = 2048) -> DataFrame:
    """All documents as token pieces, each with its sequence and its offset there."""
    return packing.pack_documents(read(spark, data_dir, "documents"), window)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every stored web page."""
    pages = read(spark, data_dir, "pages")
    return (pages.select("page_id", "url", main_text.extract_main_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def documents_without_repeats(spark: SparkSession, data_dir: str, window: int = 20) -> DataFrame:
    """Per document, how many words lie in passages seen earlier, and a digest of the words kept."""
    kept = repeats.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"), window)
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def embedding_neighbours(spark: SparkSession, data_dir: str, neighbours: int = 20, every: int = 20) -> DataFrame:
    """For each vector whose id is divisible by ``every``, its nearest among all other vectors."""
    vectors = nearest.usable(read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return nearest.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % every == 0), neighbours)


def near_duplicate_documents(spark: SparkSession, data_dir: str, words: int = 3, similarity: float = 0.9) -> DataFrame:
    """Every document with the least doc_id of its group of near copies."""
    return ngram_join.near_duplicate_groups(read(spark, data_dir, "documents"), words, similarity)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids, with a digest of the text decoded from them."""
    encoded = piece_lattice.encode(read(spark, data_dir, "documents"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids",
                          F.sha2(piece_lattice.decode("ids"), 256).alias("decoded_sha256"))


def documents_without_frequent_lines(spark: SparkSession, data_dir: str, min_docs: int = 10) -> DataFrame:
    """Per document, how many lines it shares with ``min_docs`` documents or more, and a digest of the others."""
    kept = line_repeats.drop_frequent_lines(read(spark, data_dir, "documents").select("doc_id", "text"), min_docs)
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def token_alignment_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document, and how usual its token links are."""
    return token_alignment.align_tokenizers(read(spark, data_dir, "documents"))


def documents_for_benchmark_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every benchmark item, the documents that share most of its rare terms."""
    return ranked_search.rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k)
