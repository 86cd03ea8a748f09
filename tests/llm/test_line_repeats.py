"""Lines shared by many documents against a brute-force count."""

import random

import pytest
from pyspark.sql import functions as F

from ratingscope.llm import line_repeats

BLANKS = " \t\n\x0b\f\r"


def corpus() -> list[tuple]:
    """Documents with shared lines and odd rows, made up for the test: (doc_id, text, n_lines)."""
    rng = random.Random(4)
    shared = ["Menu", "  menu\t", "MENU\r", "Straße Ä", "straße Ä", "STRAßE Ä", " menu", "", " ", "Sign in", "x"]
    rows = [(None, "Menu\nnull id", 1), (None, None, 1), (1, None, 1), (2, "", 1), (3, "\n", 1), (4, "menu", 1)]
    for i in range(5, 90):
        rows.append((i, "\n".join(rng.choice(shared + [f"line {rng.randrange(60)}"]) for _ in range(rng.randint(1, 9))), 1))
    rows += [(91, "\n".join(["own " + str(i % 700) for i in range(900)] + ["menu"] * 3 + ["end"]), 1)]
    return rows + rows[20:24] + [(5, "same id, other text\nmenu", 1)]


def expected(rows: list[tuple], min_docs: int, keep_first: bool) -> dict:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    keys = {(i, text): [line.strip(BLANKS).translate(lower) for line in (text or "").split("\n")] for i, text, _ in rows}
    holders: dict = {}
    for doc, lines in keys.items():
        for line in set(lines) - {""}:
            holders.setdefault(line, set()).add(doc)
    frequent = {line for line, docs in holders.items() if len(docs) >= min_docs}
    result, seen = {}, set()
    for i, text in sorted(keys, key=lambda doc: (doc[0] is not None, doc[0] or 0)):
        kept = []
        for line, key in zip((text or "").split("\n"), keys[i, text]):
            if key not in frequent or keep_first and key not in seen:
                kept.append(line)
            seen.add(key)
        n = len(keys[i, text])
        result[i, text] = (None if text is None else "\n".join(kept), n, n - len(kept))
    return result


@pytest.mark.parametrize("crowded", [2, 1000])
def test_frequent_lines_go_from_every_document(spark, monkeypatch, crowded):
    bitmaps = line_repeats.keep_bitmaps
    monkeypatch.setattr(line_repeats, "keep_bitmaps", lambda *args: bitmaps(*args, crowded=crowded))
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int").repartition(4)
    got = line_repeats.drop_frequent_lines(docs.withColumn("whole", F.col("text")), 10).collect()
    assert len(got) == len(rows)
    want = expected(rows, 10, False)
    for row in got:
        assert (row.text, row.n_lines, row.n_dropped) == want[row.doc_id, row.whole]


@pytest.mark.parametrize("crowded", [1, 1000])
def test_first_occurrence_can_stay(spark, monkeypatch, crowded):
    bitmaps = line_repeats.keep_bitmaps
    monkeypatch.setattr(line_repeats, "keep_bitmaps", lambda *args: bitmaps(*args, crowded=crowded))
    rows = [row for row in corpus() if row[0] is not None and row[1] != "same id, other text\nmenu"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int")
    want = expected(rows, 2, True)
    for row in line_repeats.drop_frequent_lines(docs.withColumn("whole", F.col("text")), 2, keep_first=True).collect():
        assert (row.text, row.n_lines, row.n_dropped) == want[row.doc_id, row.whole]


def test_no_documents(spark):
    assert line_repeats.drop_frequent_lines(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
