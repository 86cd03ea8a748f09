"""Ranked documents against scores computed for every pair of item and document."""

import math
import random
import re
from collections import Counter

import pytest

from ratingscope.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def corpus() -> tuple[list[tuple], list[tuple]]:
    """Documents and items of words with very different frequencies, with odd rows, made up for the test."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(400)] + ["Été", "été", "W1", "日本", "ÀB", "x_y", "a-b"]
    odds = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, odds, k=rng.randint(1, 120))), 0) for i in range(400)]
    docs += [(500, None, 0), (501, "", 0), (502, "?! \n", 0), (503, docs[7][1], 0), (504, docs[7][1], 0), docs[9], (None, "w1 w2", 0)]
    docs += [(505, " ".join(rng.choices(words, k=30_000)), 0)]
    items = [(i, " ".join(rng.choices(words, odds, k=rng.randint(1, 40))), 0) for i in range(30)]
    return docs, items + [(40, None, 0), (41, "", 0), (42, "unheard of", 0), (43, docs[7][1], 0), (None, "w1", 0), (3, "w9 w9", 0)]


def expected(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    found = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text, _ in docs if i is not None]
    n_docs, total = sum(map(bool, dict(enumerate(c for _, c in found)).values())), sum(c.total() for _, c in found)
    df = Counter(term for _, counts in found for term in counts)
    asked: dict = {}
    for i, text, _ in items:
        if i is not None:
            asked.setdefault(i, Counter()).update(TERM.findall((text or "").translate(LOWER)))
    rows = set()
    for item, terms in asked.items():
        scores = []
        for doc, counts in found:
            m = 100 - 75 + 75 * counts.total() * n_docs // total
            scores.append((-sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                                * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t, n in terms.items() if counts[t]), doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1) if score}
    return rows


@pytest.mark.parametrize("block_chars,part_items", [(3000, 7), (8_000_000, 2000)])
def test_ranks_equal_brute_force(spark, block_chars, part_items):
    docs, items = corpus()
    tables = (spark.createDataFrame(docs, "doc_id long, text string, score int").repartition(3),
              spark.createDataFrame(items, "item_id long, text string, rank int"))
    got = ranked_search.rank_documents(*tables, 10, block_chars, part_items).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == expected(docs, items, 10)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "one")], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert ranked_search.rank_documents(docs.limit(0), items).isEmpty()
    assert ranked_search.rank_documents(docs, items.limit(0)).isEmpty()
    assert ranked_search.rank_documents(docs.selectExpr("doc_id", "cast(null as string) text"), items).isEmpty()
