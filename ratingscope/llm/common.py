"""Readers, label samples and folds shared by the text operators."""

from __future__ import annotations

import ctypes

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


BATCH_ROWS = 1000
BATCH_BYTES = 4 * 1024 * 1024


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the corpus folder.

    Texts can be long, so the session is told to hand Python few rows and few bytes at a time.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(key: str | Column, folds: int) -> Column:
    """A stable fold number of a row: crc32 of the key's text modulo ``folds`` (null keys: null)."""
    column = F.col(key) if isinstance(key, str) else key
    return F.crc32(column.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Texts with a 0/1 label, at most ``max_rows`` of them, as (doc_id, text, label).

    The rows come in order of a hash of doc_id, so the sample is the same on
    every run and independent of how the tables are stored. Labels other than
    0 and 1 are left out; if a document has several, the greatest counts.
    Only the bounded list of chosen ids is broadcast.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Arrays of whole numbers of one length as one zstd frame."""
    return zstandard.ZstdCompressor(level=1).compress(np.concatenate([a.astype("<i8") for a in arrays]).tobytes())


def unpack_arrays(packed: bytes, n: int) -> np.ndarray:
    """The ``n`` arrays that :func:`pack_arrays` put together."""
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), "<i8").reshape(n, -1)


def visible_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary file stands for.

    Such files write a byte as the character of its number, or as one from
    U+0100 on if that character is not visible.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def release_memory() -> None:
    """Give freed memory back to the operating system.

    The Python processes of an executor live on between tasks and stages, next
    to its JVM. What their allocators keep would be missing there.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
