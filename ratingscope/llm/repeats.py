"""Removal of passages that occurred earlier in the corpus.

Every window of consecutive words is compared with all others of the corpus.
Consecutive windows that share their least word triple (the minimiser) travel
together as one packed string, to the task that owns the minimiser; equal
windows have equal minimisers, so they always meet. There the strings are read
in order of document and position, and a window seen before is a repeat.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.common import release_memory
from ratingscope.llm.hash_filter import HashFilter
from ratingscope.session import cut_lineage

GRAM = 3
# Packed strings that a task gathers before it passes them on.
PACKED_ROWS = 5_000


def words_of(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text between ASCII white space."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def _slide(values: np.ndarray, span: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``span`` consecutive values."""
    size = 1
    while size * 2 <= span:
        values = choose(values[:-size], values[size:])
        size *= 2
    return choose(values[:len(values) - (span - size)], values[span - size:]) if size < span else values


def _triples(words: list[bytes], window: int) -> np.ndarray:
    """A hash of every few consecutive words."""
    gram = min(GRAM, window)
    hashed = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    mixed = hashed[:len(words) - gram + 1].copy()
    for i in range(1, gram):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashed[i:len(words) - gram + 1 + i]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def packed_runs(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(minimiser, first window, number of windows) of each run of windows with one minimiser."""
    if len(words) < window:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    least = _slide(_triples(words, window), window - min(GRAM, window) + 1, np.minimum)
    first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    return least[first], first, np.diff(np.append(first, len(least)))


def minimiser_places(words: list[bytes], window: int) -> np.ndarray:
    """The minimiser at every place where it stands; windows can only be equal if it stands twice."""
    if len(words) < window:
        return np.empty(0, np.uint64)
    triples, span = _triples(words, window), window - min(GRAM, window) + 1
    edge = np.zeros(span - 1, np.uint64)
    around = _slide(np.concatenate([edge, _slide(triples, span, np.minimum), edge]), span, np.maximum)
    return triples[triples == around]


def _recurring(docs: DataFrame, window: int, hot_places: int) -> tuple[HashFilter, HashFilter]:
    """A filter for minimisers that stand in more than one place, and one for those in more than ``hot_places``."""
    def minimisers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [minimiser_places(words_of(text), window) for text in batch["text"]]
            values, n = np.unique(np.concatenate(found) if found else np.empty(0, np.uint64), return_counts=True)
            yield pd.DataFrame({"minimiser": values.view(np.int64), "n": n})
        release_memory()

    counts = cut_lineage(docs.select("text").mapInPandas(minimisers, "minimiser long, n long")
                         .groupBy("minimiser").agg(F.sum("n").alias("n")).where(F.col("n") > 1))
    return HashFilter(counts, "minimiser"), HashFilter(counts.where(F.col("n") > hot_places), "minimiser", bits=24)


def repeated_spans(docs: DataFrame, window: int = 20, hot_places: int = 10_000, salts: int = 64) -> DataFrame:
    """Word spans (doc_id, text_hash, first, last) covered by windows that occur earlier.

    ``docs`` has doc_id, text_hash and text. Earlier means a smaller (doc_id,
    text_hash), or the same and a smaller position. Windows of a minimiser
    in more than ``hot_places`` places are dealt to ``salts`` tasks by document; each of them passes on
    the first occurrence it knows of a window, and these are compared again.
    """
    recurring, frequent = _recurring(docs, window, hot_places)

    columns = ["owner", "doc_id", "text_hash", "start", "packed", "hot"]

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in zip(batch["doc_id"], batch["text_hash"], batch["text"]):
                words = words_of(text)
                values, first, n = packed_runs(words, window)
                kept = np.flatnonzero(recurring.passes(values))
                is_hot = frequent.passes(values[kept])
                salt = np.where(is_hot, hash((doc_id, text_hash)) % salts, 0)
                keys = (values[kept] + salt.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
                rows += [(key, doc_id, text_hash, start, b" ".join(words[start:start + size + window - 1]), also)
                         for key, start, size, also in zip(keys.tolist(), first[kept].tolist(), n[kept].tolist(),
                                                           is_hot.tolist())]
                if len(rows) > PACKED_ROWS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)
        release_memory()

    def repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        owner, seen, whole = None, {}, {}
        for batch in batches:
            spans = []
            for key, doc_id, text_hash, start, text, is_hot in zip(*(batch[c] for c in batch.columns)):
                if key != owner:
                    owner, seen, whole = key, {}, {}
                here = (doc_id, text_hash)
                if text in whole and whole[text] != (here, start):
                    spans.append((*here, start, start + text.count(b" ") + 1, None))
                    continue
                whole[text] = (here, start)
                words = text.split(b" ")
                first = last = None
                for i in range(len(words) - window + 1):
                    one = b" ".join(words[i:i + window])
                    if seen.setdefault(one, (here, start + i)) != (here, start + i):
                        if last is not None and start + i > last:
                            spans.append((*here, first, last, None))
                            first = None
                        first, last = start + i if first is None else first, start + i + window
                    elif is_hot:
                        spans.append((*here, start + i, start + i + window, one))
                if first is not None:
                    spans.append((*here, first, last, None))
            yield pd.DataFrame(spans, columns=["doc_id", "text_hash", "first", "last", "candidate"])
        seen.clear(), whole.clear()
        release_memory()

    runs = docs.select("doc_id", "text_hash", "text").mapInPandas(
        packed, "owner long, doc_id long, text_hash long, start long, packed binary, hot boolean")
    found = cut_lineage(runs.repartition("owner").sortWithinPartitions("owner", "doc_id", "text_hash", "start")
                        .mapInPandas(repeats, "doc_id long, text_hash long, first long, last long, candidate binary"))
    place = F.struct("doc_id", "text_hash", "first", "last")
    again = (found.where("candidate is not null").groupBy("candidate")
             .agg(F.array_sort(F.collect_set(place)).alias("places"))  # at most one place per salt
             .select(F.explode(F.slice("places", F.lit(2), F.size("places"))).alias("place")).select("place.*"))
    return found.where("candidate is null").drop("candidate").unionByName(again)


def remove_repeats(docs: DataFrame, window: int = 20, hot_places: int = 10_000) -> DataFrame:
    """Whole texts without the words covered by a window of ``window`` words that occurs earlier.

    Returns all columns of ``docs``, with ``text`` replaced by the kept words
    joined by one space, and the new columns ``n_words`` and ``n_removed``.
    Earlier means in a document of smaller doc_id, or before in the same one; a
    null doc_id comes first. A null text stays null and has no words. Rows that
    repeat both doc_id and text count as one document and are treated alike.
    """
    lowest = F.lit(-(1 << 63))
    keyed = docs.withColumns({"__id": F.coalesce(F.col("doc_id").cast("long"), lowest), "__hash": F.xxhash64("text")})
    spans = repeated_spans(keyed.select(F.col("__id").alias("doc_id"), F.col("__hash").alias("text_hash"), "text"),
                           window, hot_places)
    spans = (spans.groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
             .agg(F.collect_set(F.struct("first", "last")).alias("__spans")))
    cut = keyed.join(spans, ["__id", "__hash"], "left").withColumn("__kept", _without("text", "__spans"))
    return cut.select(*[F.col("__kept.text").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns
                        if c not in ("n_words", "n_removed")], "__kept.n_words", "__kept.n_removed")


def _without(text: str | Column, spans: str | Column) -> Column:
    """Cut word spans out of a text: struct of the kept text and both word counts."""
    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            rows = []
            for text, parts in zip(texts, found):
                words = words_of(text)
                total, kept, end = len(words), words, 0
                if parts is not None and len(parts):
                    kept = []
                    for first, last in sorted((part["first"], part["last"]) for part in parts):
                        kept += words[end:max(first, end)]
                        end = max(end, last)
                    kept += words[end:]
                rows.append((None if text is None else b" ".join(kept).decode("utf-8", "surrogatepass"),
                             total, total - len(kept)))
            yield pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])
        release_memory()

    return cut(text, spans)
