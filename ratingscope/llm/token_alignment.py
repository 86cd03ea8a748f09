"""How two tokenizers cut the same texts, and which of their tokens go together.

Tokens of the two vocabularies are linked where their byte ranges overlap. The
corpus-wide number of documents that link a pair is found by external counting:
tasks write the sorted pairs of a few million characters as compressed runs,
one for each radix of the first vocabulary's ids; runs are merged through a
heap, which sums each pair's documents, and because one first id's pairs follow
each other, also yields its highest count. The sums then go back to the runs.
A pair counts once a run before anything is shuffled, so no pair, however
common, is a burden to the task that counts it.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import cache, partial
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.common import pack_arrays, unpack_arrays, visible_bytes
from ratingscope.session import cut_lineage

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RADIXES = 32
DOC_COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")


class ByteTokenizer:
    """Byte-level BPE without special tokens."""

    BLANK_RUN = re.compile(r"\s{5000}")

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        value = visible_bytes()
        special = {token["content"] for token in content["added_tokens"]}
        ranks = {bytes(map(value.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.plain = Tokenizer.from_file(path)
        self.plain.encode_special_tokens = True
        self.bytes = [b""] * (max(content["model"]["vocab"].values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text. The faster encoder cannot split very long white space, so such texts take the other."""
        return [self.plain.encode(text, add_special_tokens=False).ids if len(text) >= 5000 and self.BLANK_RUN.search(text)
                else self.fast.encode_ordinary(text) for text in texts]


class PieceTokenizer:
    """A SentencePiece vocabulary, which puts a space before each text itself."""

    BYTE = re.compile(r"<0x([0-9A-F]{2})>")

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.BYTE.fullmatch(piece) else piece.replace("▁", " ").encode()
                      for piece in pieces]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class _Vocabularies:
    def __init__(self, byte_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = ByteTokenizer(byte_file), PieceTokenizer(piece_file)
        self.lengths = [np.array([len(token) for token in side.bytes]) for side in (self.a, self.b)]
        # Each id as text, followed by what may stand after it.
        self.written = [np.array([f"{i}{end}" for end in ends for i in range(len(side.bytes))], dtype=object)
                        for side, ends in ((self.a, ",|"), (self.b, ",;"))]


@cache
def _vocabularies(byte_file: str, piece_file: str) -> _Vocabularies:
    """The tables of both vocabularies, read once for each Python process."""
    return _Vocabularies(byte_file, piece_file)


def align(ids: tuple[np.ndarray, np.ndarray], lengths: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Links and groups of two token sequences over the same bytes.

    Every stretch of bytes between neighbouring token ends, of either side,
    lies in one token of each side and is the whole overlap of these two.
    Returns the tokens' places on both sides for each link, the byte where each
    link ends, and the bytes where tokens of both sides end.
    """
    ends = [np.cumsum(lengths[side][ids[side]]) for side in (0, 1)]
    marks = np.zeros((2, (int(ends[0][-1]) if len(ends[0]) else 0) + 1), dtype=bool)
    for side in (0, 1):
        marks[side, ends[side]] = True
    links = np.flatnonzero(marks[0] | marks[1])
    places = [np.cumsum(marks[side], dtype=np.int32)[links] - marks[side, links] for side in (0, 1)]
    return *places, links, np.flatnonzero(marks[0] & marks[1])


def _write_groups(ids: tuple[np.ndarray, np.ndarray], group_ends: list[np.ndarray], written: list[np.ndarray]) -> np.ndarray:
    """The ids of all groups in order, as text parts: ``a1,a2|b1;a3|b2,b3;``."""
    parts = np.empty(len(ids[0]) + len(ids[1]), dtype=object)
    sizes = [np.diff(ends, prepend=0) for ends in group_ends]
    before = [group_ends[1] - sizes[1], group_ends[0]]  # tokens of the other side that stand before the group's
    for side in (0, 1):
        last = np.zeros(len(ids[side]), dtype=np.int64)
        last[group_ends[side] - 1] = len(written[side]) // 2
        parts[np.arange(len(last)) + np.repeat(before[side], sizes[side])] = written[side][ids[side] + last]
    return parts


def make_run(doc_ids: list, texts: list[str | None], known: _Vocabularies) -> tuple[dict, bytes, list[tuple[int, bytes]]]:
    """Encode and align some documents.

    Returns their own columns, their pairs (as places in the lists of pairs
    that follow) with occurrences, and for each radix the sorted pairs with
    their numbers of documents.
    """
    spaced = [" " + text if text else "" for text in texts]
    tokens = [known.a.encode(spaced), known.b.encode([text or "" for text in texts])]
    for i, text in enumerate(spaced):
        whole = text.encode()
        if any(b"".join(map(side.bytes.__getitem__, found[i])) != whole for side, found in zip((known.a, known.b), tokens)):
            tokens[0][i] = tokens[1][i] = []
    counts = [np.array([len(found) for found in side]) for side in tokens]
    ids = tuple(np.fromiter((i for found in side for i in found), np.int64, int(n.sum())) for side, n in zip(tokens, counts))
    del tokens
    at_a, at_b, links, shared = align(ids, known.lengths)
    doc_bytes = np.append(0, np.cumsum(known.lengths[0][ids[0]]))[np.cumsum(counts[0])]
    link_ends, group_ends = np.searchsorted(links, doc_bytes, "right"), np.searchsorted(shared, doc_bytes, "right")
    n_links = np.diff(link_ends, prepend=0)

    last_link = np.searchsorted(links, shared)
    parts = _write_groups(ids, [at_a[last_link] + 1, at_b[last_link] + 1], known.written)
    ends = np.cumsum(counts[0] + counts[1])
    digests = [hashlib.sha256("".join(parts[end - n:end].tolist())[:-1].encode()).hexdigest() if n else ""
               for end, n in zip(ends.tolist(), (counts[0] + counts[1]).tolist())]
    del parts
    columns = dict(zip(DOC_COLUMNS, (doc_ids, counts[0], counts[1], np.diff(group_ends, prepend=0), n_links, digests)))

    size_b = len(known.lengths[1])
    pair, doc = ids[0][at_a] * size_b + ids[1][at_b], np.repeat(np.arange(len(texts)), n_links)
    span = len(known.lengths[0]) * size_b
    linked, times = np.unique(doc * span + pair, return_counts=True)
    pairs, place, n_docs = np.unique(linked % span, return_inverse=True, return_counts=True)
    radix = pairs // size_b % RADIXES
    order = np.argsort(radix, kind="stable")
    moved = np.empty_like(order)
    moved[order] = np.arange(len(order))
    cuts = np.searchsorted(radix[order], np.arange(RADIXES + 1))
    heads = [(i, pack_arrays(pairs[order[a:b]], n_docs[order[a:b]]))
             for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return columns, pack_arrays(linked // span, moved[place], times), heads


def merge_runs(runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted (pair, documents) runs through a heap, adding up each pair's documents."""
    # One whole number holds a pair and its count, so that the heap compares plain numbers.
    streams = [map(lambda pair, n: pair << 64 | n, *map(np.ndarray.tolist, unpack_arrays(run, 2))) for run in runs]
    low = (1 << 64) - 1
    found = [(pair, sum(record & low for record in same))
             for pair, same in groupby(heapq.merge(*streams), key=lambda record: record >> 64)]
    return tuple(np.array(found, dtype=np.int64).reshape(-1, 2).T)


def align_tokenizers(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None,
                     run_chars: int = 3_000_000) -> DataFrame:
    """Per row of ``docs``: tokens, groups and links of a byte-level (A) and a piece vocabulary (B).

    Both sides encode a space and the text. Bytes where tokens of both sides end
    cut the tokens into ``n_groups`` groups; ``groups_sha256`` digests their ids,
    written as ``a1,a2|b1;a3|b2``. The count of a linked id pair is the number of
    rows that link it anywhere. ``n_best`` are the links whose count is the
    highest of their A id (ties included), ``count_sum`` adds up the counts of
    all links. Texts that are null, empty or not restored by both sides have
    zeros and an empty digest. Repeated rows count each. Other columns of
    ``docs`` are not read. A run of pairs covers about ``run_chars`` characters.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = byte_file or os.path.join(folder, BYTE_FILE), piece_file or os.path.join(folder, PIECE_FILE)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _vocabularies(*files)

        def rows(ids: list, texts: list) -> Iterator[pd.DataFrame]:
            columns, links, heads = make_run(ids, texts, known)
            run = uuid.uuid4().hex
            yield pd.DataFrame({"run": [run], "radix": pd.array([None], "Int32"), "packed": [links]}
                               | {name: [list(values)] for name, values in columns.items()})
            yield pd.DataFrame([(run, radix, head, *[None] * len(DOC_COLUMNS)) for radix, head in heads],
                               columns=["run", "radix", "packed", *DOC_COLUMNS])

        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64").astype(object).where(batch["doc_id"].notna(), None), batch["text"]):
                ids.append(doc_id)
                texts.append(text)
                size += len(text or "") + 100
                if size >= run_chars:
                    yield from rows(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield from rows(ids, texts)

    runs = cut_lineage(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        encode, "run string, radix int, packed binary, doc_id array<long>, n_a array<long>, n_b array<long>, "
                "n_groups array<long>, n_links array<long>, groups_sha256 array<string>"))
    # Runs are merged in about as many slices as a slice has runs, so that no task reads them all.
    slices = int(np.ceil(np.sqrt(runs.where("radix is null").count()))) or 1
    heads = (runs.where("radix is not null").select("run", "radix", "packed")
             .withColumn("slice", F.pmod(F.xxhash64("run"), F.lit(slices)).cast("int")))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"radix": rows["radix"].iloc[:1], "packed": [pack_arrays(*merge_runs(list(rows["packed"])))]})

    def rate(rows: pd.DataFrame, size_b: int) -> pd.DataFrame:
        pairs, n_docs = merge_runs(list(rows["packed"]))
        first = np.flatnonzero(np.diff(pairs // size_b, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(n_docs, first), np.diff(np.append(first, len(pairs))))
        return pd.DataFrame({"radix": rows["radix"].iloc[:1], "packed": [pack_arrays(pairs, n_docs, n_docs == highest)]})

    size_b = len(PieceTokenizer(files[1]).bytes)
    sums = (heads.groupBy("radix", "slice").applyInPandas(merge, "radix int, packed binary")
            .groupBy("radix").applyInPandas(partial(rate, size_b=size_b), "radix int, packed binary"))
    sums = sums.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))

    def answer(own: pd.DataFrame, rated: pd.DataFrame) -> pd.DataFrame:
        pairs, n_docs, best = unpack_arrays(rated["packed"].iloc[0], 3)
        places = [np.searchsorted(pairs, unpack_arrays(packed, 2)[0]) for packed in own["packed"]]
        return pd.DataFrame({"run": own["run"], "radix": own["radix"],
                             "packed": [pack_arrays(n_docs[at], best[at]) for at in places]})

    answers = (heads.groupBy("radix", "slice").cogroup(sums.groupBy("radix", "slice"))
               .applyInPandas(answer, "run string, radix int, packed binary"))

    def finish(own: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
        row = own.iloc[0]
        n_docs, best = np.concatenate([np.empty((2, 0), np.int64), *(
            unpack_arrays(packed, 2) for packed in answered.sort_values("radix")["packed"])], axis=1)
        doc, place, times = unpack_arrays(row["packed"], 3)
        sums = np.zeros((2, len(row["n_a"])), np.int64)
        np.add.at(sums[0], doc, best[place] * times)
        np.add.at(sums[1], doc, n_docs[place] * times)
        columns = {name: row[name] for name in DOC_COLUMNS} | {"n_best": sums[0], "count_sum": sums[1]}
        return pd.DataFrame(columns).astype({"doc_id": "Int64"})

    return (runs.where("radix is null").drop("radix").groupBy("run").cogroup(answers.groupBy("run"))
            .applyInPandas(finish, RESULT))
