"""Packing tokenised documents into sequences of a fixed length.

Documents are cut into full windows and a rest. The rests' lengths are then
matched by combinations that fill a window exactly: non-negative least squares
finds how often to repeat each combination so that together they use up the
histogram of lengths, and what rounding leaves over is packed greedily. The
plan depends on the histogram alone, so its size does not grow with the corpus.
"""

from __future__ import annotations

import json
import math
import os
import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingscope.llm.common import release_memory, visible_bytes
from ratingscope.session import cut_lineage

TOKENIZER_FILE = "word_bpe_49k.json"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


# How the vocabulary cuts words up to U+00FF, once in lower case: letters, single digits, and runs of other signs.
LETTERS, DIGITS = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾"
PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{DIGITS}]|[^\t-\r \x85\xa0{LETTERS}{DIGITS}]+")
WORD_END = b"\xff"  # stands for the mark at the end of a word; no UTF-8 text holds this byte


class _WordIds(dict):
    """Token ids (as little-endian bytes) of the white-space separated words seen so far.

    The vocabulary never joins text across white space, so a text's ids are
    those of its words in order, and frequent words are encoded only once.
    Words of Latin letters are merged by a faster encoder with the same
    vocabulary, others and special tokens by the tokenizer itself.
    """

    def __init__(self, path: str, most: int = 150_000):
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        value, special = visible_bytes(), {token["content"] for token in content["added_tokens"]}
        ranks = {bytes(map(value.__getitem__, token.removesuffix("</w>"))) + (WORD_END if token.endswith("</w>") else b""): i
                 for token, i in content["model"]["vocab"].items() if token not in special}
        self.merge = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece

    def learn(self, texts: list[list[bytes]]) -> None:
        """Encode the words of some texts that were not seen before."""
        if len(self) > self.most:
            self.trim(self.most // 2)
        others = []
        for word in set().union(*texts).difference(self):
            text = word.decode("utf-8")
            if "<|" in text or not text.isascii() and max(text) > "ÿ":
                others.append(word)
                continue
            ids = [i for part in PARTS.findall(text.lower()) for i in self.merge(part.encode() + WORD_END)]
            self[word] = struct.pack(f"<{len(ids)}I", *ids)
        found = self.tokenizer.encode_batch_fast([word.decode("utf-8") for word in others], add_special_tokens=False)
        self.update((word, struct.pack(f"<{len(e.ids)}I", *e.ids)) for word, e in zip(others, found))

    def trim(self, most: int = 50_000) -> None:
        """Keep the words seen first, mostly frequent ones."""
        for word in list(self)[most:]:
            del self[word]


@cache
def _word_ids(path: str) -> _WordIds:
    """One table of word ids for each Python process, used by all tasks that run there."""
    return _WordIds(path)


def token_pieces(docs: DataFrame, window: int, end_id: int = 1, tokenizer_file: str | None = None) -> DataFrame:
    """Cut every document's ids (with ``end_id`` after them) into full windows and a rest.

    One row per piece with the checksum of its ids. A null text counts as
    empty and is the end id alone.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = _word_ids(path)
        for batch in batches:
            rows = []
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                texts = [(text or "").encode("utf-8", "replace").split() for text in part["text"]]
                known.learn(texts)
                for doc_id, words in zip(part["doc_id"], texts):
                    ids = b"".join(map(known.__getitem__, words)) + end
                    total = len(ids) // 4
                    rows += [(doc_id, start, min(window, total - start),
                              zlib.crc32(ids[4 * start:4 * (start + window)]), total)
                             for start in range(0, total, window)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
        known.trim()
        release_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)


def combinations(histogram: np.ndarray, window: int, most: int = 6000) -> list[tuple[int, ...]]:
    """Pairs, then triples, of lengths that occur and sum to ``window`` exactly.

    All pairs come first; triples join the most frequent lengths until there
    are ``most`` combinations.
    """
    found = [(a, window - a) for a in range(1, window // 2 + 1) if histogram[a] and histogram[window - a]]
    frequent = [int(a) for a in np.argsort(-histogram, kind="stable") if histogram[a]]
    triples: dict[tuple[int, ...], None] = {}
    for i, a in enumerate(frequent):
        for b in frequent[:i + 1]:
            c = window - a - b
            if c > 0 and histogram[c]:
                triples[tuple(sorted((a, b, c)))] = None
        if len(found) + len(triples) >= most:
            break
    return found + list(triples)


def repeat_counts(columns: list[tuple[int, ...]], histogram: np.ndarray, sweeps: int = 40) -> np.ndarray:
    """Non-negative least squares by coordinate descent: how often to use each combination."""
    rest, times = histogram.astype(float), [0.0] * len(columns)
    rest = rest.tolist()
    shapes = [(list(Counter(column).items()), sum(n * n for n in Counter(column).values())) for column in columns]
    for _ in range(sweeps):
        moved = 0.0
        for i, (uses, norm) in enumerate(shapes):
            step = max(-times[i], sum(n * rest[length] for length, n in uses) / norm)
            if step:
                times[i] += step
                moved = max(moved, abs(step))
                for length, n in uses:
                    rest[length] -= n * step
        if moved < 0.25:
            break
    return np.array(times)


def packing_plan(histogram: np.ndarray, window: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths of a sequence, number of such sequences), using up ``histogram`` exactly.

    ``histogram[n]`` is the number of pieces of length n, 0 to ``window``.
    """
    left = [int(n) for n in histogram]
    plan = [((window,), left[window])] if left[window] else []
    left[window] = 0
    columns = combinations(np.array(left), window)
    times = repeat_counts(columns, np.array(left))
    for i in np.argsort(-times, kind="stable"):
        uses = Counter(columns[i])
        n = min([int(times[i]), *(left[length] // uses[length] for length in uses)])
        if n > 0:
            plan.append((columns[i], n))
            for length in uses:
                left[length] -= n * uses[length]
    # Best fit for the rest: each round repeats one filling until a length runs out.
    lengths = [n for n in range(window, 0, -1) if left[n]]
    while lengths:
        room, filling = window, Counter()
        for length in lengths:
            n = min(room // length, left[length])
            if n:
                filling[length] = n
                room -= n * length
        n = min(left[length] // filling[length] for length in filling)
        plan.append((tuple(filling.elements()), n))
        for length in filling:
            left[length] -= n * filling[length]
        lengths = [length for length in lengths if left[length]]
    return plan


def _slots(spark: SparkSession, plan: list[tuple[tuple[int, ...], int]], window: int) -> DataFrame:
    """Where the pieces of each length go: ranks from ``first`` to before ``last`` of a length
    take the same place in consecutive sequences."""
    used, rows, sequence = [0] * (window + 1), [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], used[length] + times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return spark.createDataFrame(rows, "length long, first long, last long, sequence long, offset long")


def pack(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """Give every piece (a ``length`` from 1 to ``window``) its ``sequence_id`` and ``offset``.

    ``pieces`` is read several times and should be saved. Pieces of one length
    are numbered in about as many parts as a part may have rows, so a length
    shared by many documents is spread over tasks. An empty table gives an
    empty result.
    """
    spark = pieces.sparkSession
    salts = math.isqrt(pieces.count()) + 1
    salted = pieces.withColumn("__salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(salts)))
    sizes = salted.groupBy("length", "__salt").agg(F.count("*").alias("n"))
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    histogram = np.array([counts.get(n, 0) for n in range(window + 1)])
    before = Window.partitionBy("length").orderBy("__salt")
    offsets = sizes.select("length", "__salt", (F.sum("n").over(before) - F.col("n")).alias("before"))
    within = Window.partitionBy("length", "__salt").orderBy("doc_id", "start")
    ranked = (salted.withColumn("rank", F.row_number().over(within) - 1)
              .join(offsets, ["length", "__salt"])
              .withColumn("rank", F.col("rank") + F.col("before")))
    slots = F.broadcast(_slots(spark, packing_plan(histogram, window), window))
    placed = ranked.join(slots, (ranked["length"] == slots["length"]) & (ranked["rank"] >= slots["first"])
                         & (ranked["rank"] < slots["last"])).drop(slots["length"])
    return placed.select(*pieces.columns,
                         (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, window: int = 2048, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenise whole documents and pack them; see :func:`token_pieces` and :func:`pack`."""
    return pack(cut_lineage(token_pieces(docs, window, tokenizer_file=tokenizer_file)), window)
