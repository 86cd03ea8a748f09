"""Aligned tokens of two vocabularies against a plain count over all pairs."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from ratingscope.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def texts() -> list[str | None]:
    """Sentences, symbols and odd rows, made up for the test."""
    rng = random.Random(2)
    words = ["the", "analysis", "Überraschung", "niño", "12,345", "don't", "\n\n", "🙂", "internationalization", "<|endoftext|>", "<s>", "日本"]
    found = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(40)]
    return found + [None, "", " ", "  x", "a\tb", "▁ lost", found[3], found[3], "\x00", "x" * 20_000, "\n" * 9_000 + "end"]


def brute_force(rows: list[str | None]) -> list[tuple]:
    plain = Tokenizer.from_file(os.path.join(FOLDER, token_alignment.BYTE_FILE))
    plain.encode_special_tokens = True
    known = token_alignment._vocabularies(*(os.path.join(FOLDER, name) for name in (token_alignment.BYTE_FILE, token_alignment.PIECE_FILE)))
    aligned, holders = [], Counter()
    for text in rows:
        ids = [plain.encode(" " + text, add_special_tokens=False).ids, known.b.encode([text])[0]] if text else [[], []]
        parts = [[side.bytes[i] for i in found] for side, found in zip((known.a, known.b), ids)]
        if not text or any(b"".join(part) != (" " + text).encode() for part in parts):
            aligned.append(None)
            continue
        spans = []
        for part in parts:
            end, found = 0, []
            for token in part:
                found.append((end, end + len(token)))
                end += len(token)
            spans.append(found)
        shared = sorted({end for _, end in spans[0]} & {end for _, end in spans[1]})
        groups, start = [], 0
        for end in shared:
            groups.append("|".join(",".join(str(i) for i, (a, b) in zip(ids[s], spans[s]) if start <= a and b <= end) for s in (0, 1)))
            start = end
        links, first = [], 0
        for i, (a, b) in enumerate(spans[0]):
            while spans[1][first][1] <= a:
                first += 1
            at = first
            while at < len(spans[1]) and spans[1][at][0] < b:
                links.append((ids[0][i], ids[1][at]))
                at += 1
        holders.update(set(links))
        aligned.append((len(ids[0]), len(ids[1]), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    highest = defaultdict(int)
    for (a, _), n in holders.items():
        highest[a] = max(highest[a], n)
    return [(0, 0, 0, 0, 0, 0, "") if row is None else
            (*row[:3], len(row[3]), sum(holders[link] == highest[link[0]] for link in row[3]), sum(map(holders.get, row[3])), row[4])
            for row in aligned]


@pytest.mark.parametrize("run_chars", [400, 10_000_000])
def test_links_equal_brute_force(spark, run_chars):
    rows = texts()
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(rows)], "doc_id long, text string, run string").repartition(3)
    got = {row.doc_id: tuple(row)[1:] for row in token_alignment.align_tokenizers(docs, run_chars=run_chars).collect()}
    assert got == dict(enumerate(brute_force(rows)))


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert token_alignment.align_tokenizers(spark.createDataFrame([], schema)).isEmpty()
    got = token_alignment.align_tokenizers(spark.createDataFrame([(None, "one"), (None, None)], schema)).collect()
    assert sorted((row.doc_id, row.n_a > 0) for row in got) == [(None, False), (None, True)]
    assert {row.groups_sha256 for row in token_alignment.align_tokenizers(spark.createDataFrame([(1, None)], schema)).collect()} == {""}
