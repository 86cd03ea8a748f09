"""Ranking of all documents for each of many texts by the terms they share.

Terms belong to owners, the rarest terms to the first. A bundle for each item
and block of documents visits one owner after the other, and each adds the
weights of its terms to the scores of the documents the bundle carries. Scores
are whole numbers, so their order of addition does not matter. A document that
the terms still to come cannot lift among the best of its block is left behind.
"""

from __future__ import annotations

import uuid
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.common import pack_arrays, unpack_arrays
from ratingscope.llm.hash_filter import HashFilter
from ratingscope.operators.relational import dense_index, top_k_per_group
from ratingscope.session import cut_lineage

OWNERS = 4
HIGHEST = 1_000_000  # no term adds its weight more often than this
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Bytes of terms, in lower case, and a space for all others.
TERM_BYTES = bytes(byte if byte > 127 else ord(chr(byte).lower()) if chr(byte).isalnum() else 32 for byte in range(256))
BUNDLE = "block string, part int, item_id long, terms array<string>, factors array<long>, owners array<int>, scores binary"


def terms_of(text: str | None) -> list[bytes]:
    """The UTF-8 terms of a text: runs of digits, letters and characters beyond ASCII, A-Z in lower case."""
    return text.encode().translate(TERM_BYTES).split() if text else []


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term, repeats) of every item. Rows that repeat an item_id add up; those without one take no part."""
    found = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), 0)
    return (items.where("item_id is not null").select(F.col("item_id").cast("long"), F.explode(found).alias("term"))
            .groupBy("item_id", "term").agg(F.count("*").alias("repeats")))


def postings(docs: DataFrame, wanted: HashFilter, block_chars: int) -> DataFrame:
    """Blocks of documents with the places and occurrences of the wanted terms.

    Each block has one row without a term, which packs doc_ids and lengths and
    adds up the latter. ``docs`` counts the documents of a row that have terms.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, lengths, found, size = [], [], defaultdict(list), 0

        def rows() -> pd.DataFrame:
            own = (None, sum(map(bool, lengths)), sum(lengths), pack_arrays(np.array(ids), np.array(lengths)))
            others = [(term.decode(), len(at), None, pack_arrays(*np.array(at).T)) for term, at in found.items()]
            rows = pd.DataFrame([own, *others], columns=["term", "docs", "length", "packed"])
            return rows.assign(block=uuid.uuid4().hex)[["block", *rows.columns]].astype({"length": "Int64"})

        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.iloc[start:start + 200]
                places, terms, times = [], [], []
                for doc_id, text in zip(part["doc_id"].tolist(), part["text"]):
                    words = terms_of(text)
                    counts = Counter(words)
                    places += [len(ids)] * len(counts)
                    terms += counts
                    times += counts.values()
                    ids.append(doc_id)
                    lengths.append(len(words))
                    size += len(text or "") + 100
                hashes = np.fromiter(map(zlib.crc32, terms), np.uint64, len(terms)) << np.uint64(32)
                for i in np.flatnonzero(wanted.passes(hashes)).tolist():
                    found[terms[i]].append((places[i], times[i]))
                if size >= block_chars:
                    yield rows()
                    ids, lengths, found, size = [], [], defaultdict(list), 0
        if ids:
            yield rows()

    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(read, "block string, term string, docs long, length long, packed binary"))


def _weights(packed: pd.DataFrame, n_docs: int, total: int) -> tuple[np.ndarray, dict[str, tuple[np.ndarray, np.ndarray]]]:
    """A block's doc_ids, and how often each document adds each term's weight."""
    ids, lengths = unpack_arrays(packed["packed"][packed["term"].isna()].iloc[0], 2)
    size = 100 - 75 + 75 * lengths * n_docs // total
    found = {}
    for term, packed_places in zip(packed["term"], packed["packed"]):
        if term is not None:
            at, times = unpack_arrays(packed_places, 2)
            found[term] = at, 1_000_000_000 * times // (1000 * times + 8 * size[at])
    return ids, found


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_chars: int = 8_000_000,
                   part_items: int = 2000) -> DataFrame:
    """The ``k`` documents of highest score for each item: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    not read. All documents are scored and equal scores are ordered by doc_id.
    Documents that share no term of any weight with an item do not appear, so
    an item may have fewer rows, or none. Rows without a doc_id take no part;
    rows that repeat one are documents of their own.

    A term that stands in df of N documents weighs floor(1000 ln((2N+2) /
    (2df+1))), and more occurrences in a shorter document add it more often.
    """
    asked = cut_lineage(item_terms(items))
    wanted = HashFilter(asked.select(F.shiftleft(F.crc32(F.col("term").cast("binary")), 32).alias("hash")), "hash")
    saved = cut_lineage(postings(docs, wanted, block_chars))
    own = saved.where("term is null")
    n_blocks, n_docs, total = own.agg(F.count("*"), F.sum("docs"), F.sum("length")).first()
    if not total:
        return asked.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")

    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    share = F.col("weight") / (1000 * float(np.log((2 * n_docs + 2) / 3)))
    known = (saved.where("term is not null").groupBy("term").agg(F.sum("docs").alias("df"))
             .select("term", weight.alias("weight")).where("weight > 0")
             .withColumn("owner", F.greatest(F.lit(0), F.least(F.lit(OWNERS - 1), F.floor((1 - share) * OWNERS))).cast("int")))
    known = cut_lineage(asked.select("term").distinct().join(known, "term"))

    # Items are dealt to parts, so that no task carries the bundles of more than a bounded number of them.
    parts = -(-asked.select("item_id").distinct().count() // part_items) or 1
    bundles = (asked.join(known, "term").groupBy("item_id")
               .agg(F.collect_list("term").alias("terms"), F.collect_list(F.col("repeats") * F.col("weight")).alias("factors"),
                    F.collect_list("owner").alias("owners"))
               .withColumns({"part": F.pmod(F.xxhash64("item_id"), F.lit(parts)).cast("int"),
                             "position": F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))), "scores": F.lit(None).cast("binary")})
               .join(dense_index(own, "block"), "position"))
    columns = [field.split()[0] for field in BUNDLE.split(", ")]

    def visit(owner: int):
        def add(carried: pd.DataFrame, packed: pd.DataFrame) -> pd.DataFrame:
            ids, found = _weights(packed, n_docs, total) if len(carried) else (None, None)
            rows = []
            for block, part, item_id, terms, factors, owners, scores in carried[columns].itertuples(index=False):
                reached = np.zeros(len(ids), np.int64)
                if scores is not None:
                    at, before = unpack_arrays(scores, 2)
                    reached[at] = before
                for i in np.flatnonzero(owners == owner):
                    if terms[i] in found:
                        at, times = found[terms[i]]
                        reached[at] += factors[i] * times
                still = int(factors[owners > owner].sum()) * HIGHEST
                least = np.partition(reached, -k)[-k] if len(ids) > k else 0
                at = np.flatnonzero((reached > 0) & (reached + still >= least))
                if owner < OWNERS - 1:
                    rows.append((block, part, item_id, terms, factors, owners, pack_arrays(at, reached[at])))
                else:
                    best = at[np.lexsort((ids[at], -reached[at]))[:k]]
                    rows += [(item_id, *row) for row in zip(ids[best].tolist(), reached[best].tolist())]
            return pd.DataFrame(rows, columns=columns if owner < OWNERS - 1 else ["item_id", "doc_id", "score"])

        return add

    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    for owner in range(OWNERS):
        owned = (saved.join(known.where(F.col("owner") == owner).select("term"), "term", "left_semi").unionByName(own)
                 .select(F.col("block").alias("block"), "term", "packed", every_part))
        bundles = (bundles.select(columns).groupBy("block", "part").cogroup(owned.groupBy("block", "part"))
                   .applyInPandas(visit(owner), BUNDLE if owner < OWNERS - 1 else "item_id long, doc_id long, score long"))
    best = top_k_per_group(bundles, "item_id", [F.col("score").desc(), F.col("doc_id")], k)
    return best.select("item_id", F.col("rank").cast("int"), "doc_id", "score")
