"""Groups of documents whose sets of word n-grams are nearly equal (Jaccard).

The join is size-aware. Two sets that are similar enough share several of the
first elements in any fixed order, so small sets are posted under every pair
of their first elements, and large sets under each single one; the size at
which a set counts as large is chosen by cost. Sets that meet under a key are
compared by a small bit sketch that never rules out a true match, and what is
left is checked exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.common import release_memory
from ratingscope.llm.components import connected_components
from ratingscope.llm.hash_filter import HashFilter
from ratingscope.session import cut_lineage

SKETCH_BITS = 1024
SIGNED = "id long, n int, digest binary, sketch binary, first binary"
KEYED = "key long, id long, n int, sketch binary, component long"
MOST_SUBSETS = 36


def shingle_set(text: str | None, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's distinct word n-grams and the n-grams' lengths in letters.

    ``A-Z`` are lower-cased and words end at ASCII white space. A text of fewer
    words is one n-gram; without words the set is empty.
    """
    tokens = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not tokens:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    width = min(words, len(tokens))
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    count = len(tokens) - width + 1
    mixed, length = np.full(count, width, np.uint64), np.zeros(count, np.int64)
    for i in range(width):
        mixed = (mixed ^ hashed[i:count + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
        length += sizes[i:count + i]
    values, at = np.unique(mixed, return_index=True)
    return values, length[at]


def shared_elements(size):
    """How many of its first elements a large set must share with a match: more, the larger it is."""
    return 1 + size // 100


def first_elements(size: int, similarity: float, shared: int = 1) -> int:
    """How many first elements of a set must be looked at to share ``shared`` of them with any match."""
    return size - math.ceil(similarity * size - 1e-9) + shared


def _signature(text: str | None, words: int, similarity: float) -> tuple[int, bytes, bytes, bytes]:
    """(size, digest, sketch, first elements) of a text's set."""
    values, length = shingle_set(text, words)
    if not len(values):
        return 0, b"", b"", b""
    # Long n-grams are rare; taking them first keeps the lists of documents under a key short.
    usual = first_elements(len(values), similarity, max(2, shared_elements(len(values))))
    first = values[np.lexsort((values, -length))][:usual]
    bits = np.bincount((values >> np.uint64(40)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) & 1
    return (len(values), xxhash.xxh3_128_digest(values.tobytes()), np.packbits(bits.astype(bool)).tobytes(), first.tobytes())


def _keys(n: int, first: np.ndarray, similarity: float, small: int, recurring: HashFilter) -> np.ndarray:
    """Keys of a set: pairs of first elements up to size ``small``, single ones from just below it.

    Elements that no other set has among its first are left out, as nothing could meet there.
    """
    again = recurring.passes(first)
    keys = [first[:0]]
    if n <= small:
        pairs = np.sort(first[:first_elements(n, similarity, 2)][again[:first_elements(n, similarity, 2)]])
        a, b = np.triu_indices(len(pairs), 1)
        keys.append(pairs[a] * np.uint64(3) ^ pairs[b] * np.uint64(5))
    if n > similarity * small:
        usual = first_elements(n, similarity, shared_elements(n))
        keys.append(first[:usual][again[:usual]])
    return np.concatenate(keys)


def _small_size(sizes: dict[int, int], list_length: float, similarity: float) -> int:
    """The boundary with the least total cost: posted pairs of small sets plus lists read by large ones."""
    pairs = {n: math.comb(first_elements(n, similarity) + 1, 2) for n in sizes}
    lists = {n: first_elements(n, similarity) * list_length for n in sizes}
    options = [0, *(n for n in sorted(sizes) if pairs[n] <= MOST_SUBSETS)]
    return min(options, key=lambda b: (sum(count * (pairs[n] if n <= b else lists[n]) for n, count in sizes.items()), b))


def _candidates(keyed: DataFrame, small: int, similarity: float, all_pairs: bool) -> DataFrame:
    """Pairs (a, b) that meet under a key and may be similar, judged by size and sketch.

    Without ``all_pairs`` a document is paired only with the first one that it may
    resemble, which already links most groups. With it, every pair counts, but
    only across the components found so far. Large sets must meet several times;
    two sets up to size ``small`` may have just one pair of elements to meet under.
    """
    slack = (1 - similarity) / (1 + similarity)

    def met(group: list[list]) -> Iterator[tuple[int, int, int]]:
        """Pairs of one key, each with the number of keys it must meet under.

        Short lists are compared by plain integers, long ones as arrays.
        """
        if len(group) <= 12:
            left = [(i, n, int.from_bytes(sketch), component) for i, n, sketch, component in group]
            while len(left) > 1:
                (i, n, sketch, component), *left = left
                near = [component != c and min(n, m) >= similarity * max(n, m) - 1e-9
                        and (sketch ^ other).bit_count() <= slack * (n + m) + 1e-9 for _, m, other, c in left]
                yield from ((i, row[0], 1 if max(n, row[1]) <= small else shared_elements(min(n, row[1]))) for row, fits in zip(left, near) if fits)
                if not all_pairs:
                    left = [row for row, fits in zip(left, near) if not fits]
            return
        ids, n, component = (np.array([row[i] for row in group]) for i in (0, 1, 3))
        sketches = np.frombuffer(b"".join(row[2] for row in group), np.uint64).reshape(len(group), -1)
        left = np.arange(len(group))
        while len(left) > 1:
            i, left = left[0], left[1:]
            fits = ((component[left] != component[i])
                    & (np.minimum(n[left], n[i]) >= similarity * np.maximum(n[left], n[i]) - 1e-9))
            tried = left[fits]
            differ = np.bitwise_count(sketches[tried] ^ sketches[i]).sum(axis=1)
            fits[fits] = differ <= slack * (n[tried] + n[i]) + 1e-9
            near = left[fits]
            needed = np.where(np.maximum(n[near], n[i]) <= small, 1, shared_elements(np.minimum(n[near], n[i])))
            yield from zip([int(ids[i])] * len(near), ids[near].tolist(), needed.tolist())
            if not all_pairs:
                left = left[~fits]

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, group, found = None, [], Counter()

        def counted() -> pd.DataFrame:
            rows = [(*pair, times) for pair, times in found.items()]
            return pd.DataFrame(rows, columns=["a", "b", "needed", "times"], dtype="int64")

        for batch in batches:
            for at, *row in zip(*(batch[c] for c in ("key", "id", "n", "sketch", "component"))):
                if at != key:
                    if len(group) > 1:
                        found.update(met(group))
                    key, group = at, []
                group.append(row)
            if len(found) > 200_000:
                yield counted()
                found.clear()
        found.update(met(group))
        yield counted()
        release_memory()

    return cut_lineage(keyed.repartition("key").sortWithinPartitions("key", "id")
                       .mapInPandas(pairs, "a long, b long, needed long, times long")
                       .groupBy("a", "b", "needed").agg(F.sum("times").alias("times"))
                       .where("times >= needed").select("a", "b"))


def _linked(pairs: DataFrame, docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs whose sets, built again from the whole texts, are similar enough.

    Texts stay where they are: a filter of the ids in ``pairs`` picks them.
    """
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    wanted = HashFilter(ids.select(F.xxhash64("id").alias("hash")), "hash")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[wanted.passes(batch["hash"].to_numpy(np.int64).view(np.uint64))]
            yield pd.DataFrame({"id": batch["id"],
                                "elements": [shingle_set(text, words)[0].tobytes() for text in batch["text"]]})
        release_memory()

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def test(a: bytes, b: bytes) -> bool:
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            return both >= similarity * (len(a) + len(b) - both) - 1e-9
        return pd.Series([test(a, b) for a, b in zip(left, right)], dtype=bool)

    needed = cut_lineage(docs.withColumn("hash", F.xxhash64("id")).mapInPandas(sets, "id long, elements binary"))
    return (pairs.join(needed.select(F.col("id").alias("a"), F.col("elements").alias("left")), "a")
            .join(needed.select(F.col("id").alias("b"), F.col("elements").alias("right")), "b")
            .where(similar("left", "right")).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents are linked if the Jaccard similarity of their n-gram sets is at
    least ``similarity``; component_id is the least doc_id reachable by links.
    Empty and null texts have no n-grams and no links. A null doc_id keeps a row
    of its own with a null component. If a doc_id repeats with other texts, its
    row with the greatest digest stands for it.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_signature(text, words, similarity) for text in batch["text"]]
            yield pd.concat([batch[["id"]], pd.DataFrame(rows, columns=["n", "digest", "sketch", "first"])], axis=1)
        release_memory()

    signatures = cut_lineage(texts.mapInPandas(signed, SIGNED))
    # Equal sets form one class; its least document stands for them all.
    classes = cut_lineage(signatures.where("n > 0 and id is not null").groupBy("digest")
                          .agg(F.min(F.struct("id", "n", "sketch", "first")).alias("one")).select("digest", "one.*"))
    sizes = {row["n"]: row["count"] for row in classes.groupBy("n").count().collect()}

    def elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, n = np.unique(np.frombuffer(b"".join(batch["first"]), np.int64), return_counts=True)
            yield pd.DataFrame({"element": values, "n": n})
        release_memory()

    single = cut_lineage(classes.select("first").mapInPandas(elements, "element long, n long")
                         .groupBy("element").agg(F.sum("n").alias("n")).where("n > 1"))
    recurring = HashFilter(single, "element")

    def index(found: DataFrame | None, small: int) -> DataFrame:
        """Every key of every class, with the component it belongs to so far."""
        def posted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                keys = [_keys(n, np.frombuffer(first, np.uint64), similarity, small, recurring)
                        for n, first in zip(batch["n"], batch["first"])]
                if keys:
                    rows = batch.loc[batch.index.repeat(list(map(len, keys))), ["id", "n", "sketch", "component"]]
                    yield rows.assign(key=np.concatenate(keys).view(np.int64))
            release_memory()

        one = classes.select("id", "n", "sketch", "first")
        one = (one.withColumn("component", F.col("id")) if found is None else
               one.join(found, "id", "left").withColumn("component", F.coalesce("component", "id")))
        return one.mapInPandas(posted, KEYED)

    lengths = single.agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("length")).first()["length"] or 1.0
    small = _small_size(sizes, lengths, similarity)
    text_of = texts.where("id is not null")
    tried = _candidates(index(None, small), small, similarity, False)
    links = cut_lineage(_linked(tried, text_of, words, similarity))
    found = cut_lineage(connected_components(links))
    untried = _candidates(index(found, small), small, similarity, True).join(tried, ["a", "b"], "left_anti")
    more = cut_lineage(_linked(cut_lineage(untried), text_of, words, similarity))
    if not more.isEmpty():
        found = cut_lineage(connected_components(links.union(more)))
    groups = (classes.select("digest", "id").join(found, "id", "left")
              .select("digest", F.coalesce("component", "id").alias("component")))
    return (signatures.select("id", "n", "digest").join(groups, "digest", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))
