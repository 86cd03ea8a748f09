"""The text and vector operators against brute force, exact round trips and odd rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratingscope.llm import (language, main_text, nearest, ngram_join, order_minhash, packing, quality,
                             repeats, toxicity)

SCHEMA = "doc_id long, text string, score double, component_id long"


def texts(seed: int = 3, n: int = 60) -> list[str | None]:
    """Random sentences with copies, near copies, a shared passage and odd rows, made up for the test."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choices(words, k=40))
    found: list[str | None] = [None, "", " \t\n", "one", "x " * 90, "é🙂 ß\nz"]
    for _ in range(n):
        found.append(" ".join(rng.choices(words, k=rng.randint(1, 200))))
    found += [found[20], found[20] + " end", found[21].replace("w1 ", "W1 "), f"{found[22]} {passage}", f"{passage}\n{found[23]}"]
    return found


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, 0.5, 7) for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def collected(df) -> dict:
    return {row[0]: row for row in df.collect()}


def shingles(text: str | None, size: int) -> frozenset:
    words = text.encode().lower().split() if text else []
    size = min(size, len(words))
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1)) if words else frozenset()


@pytest.mark.parametrize("size,similarity", [(3, 0.9), (5, 0.8), (1, 0.6)])
def test_near_duplicate_groups_equal_brute_force(docs, size, similarity):
    sets = {i * 3: shingles(text, size) for i, text in enumerate(texts())}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = collected(ngram_join.near_duplicate_groups(docs, size, similarity))
    assert {i: (row.n_shingles, row.component_id) for i, row in got.items()} == {
        i: (len(sets[i]), group[i]) for i in sets}


def test_small_sets_that_share_one_pair_of_first_elements_are_linked(spark):
    usual = [f"common-long-word-{i}" for i in range(8)]
    rows = [(i, " ".join(usual + [f"d{i}w{j}" for j in range(132)])) for i in range(20)]
    inner = [f"s{j}" for j in range(110)]
    rows += [(100, " ".join(inner)), (101, " ".join(inner + [f"longer-{j}" for j in range(5)]))]
    got = collected(ngram_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 1, 0.95))
    assert {i: row.component_id for i, row in got.items()} == {i: min(i, 100) for i, _ in rows}


@pytest.mark.parametrize("window,hot_places", [(2, 10_000), (20, 10_000), (2, 1), (20, 1)])
def test_removed_repeats_equal_brute_force(docs, window, hot_places):
    seen, expected = set(), {}
    for i, text in enumerate(texts()):
        words = text.split() if text else []
        covered = [False] * len(words)
        for at in range(len(words) - window + 1):
            part = tuple(words[at:at + window])
            if part in seen:
                covered[at:at + window] = [True] * window
            seen.add(part)
        expected[i * 3] = (None if text is None else " ".join(w for w, c in zip(words, covered) if not c), sum(covered))
    got = collected(repeats.remove_repeats(docs, window, hot_places))
    assert {i: (row.text, row.n_removed) for i, row in got.items()} == expected
    assert got[0].score == 0.5  # other columns stay


def test_packing_places_every_piece_once(docs):
    rows = packing.pack_documents(docs, window=64).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (rows["offset"] == ends - rows["length"]).all() and ends.max() <= 64
    assert (rows.groupby("doc_id")["length"].sum() == rows.groupby("doc_id")["doc_tokens"].first()).all()
    assert rows["doc_id"].nunique() == docs.count()
    assert len(ends) and rows["length"].sum() / (64 * rows["sequence_id"].nunique()) > 0.95


def test_ids_of_words_equal_ids_of_whole_texts():
    odd = ["J\u030c. J\u030c", "\u01c5. \u0130. \u0130!", "<|endoftext|>.", "a'S. Don't! ' ...", "x\u00bb. 1. 2,3 \u00bd.", "E\u0301?"]
    odd += ["a<|endoftext|>b <|ENDOFTEXT|>, <|startoftext|>", "NIÑO's ¿Qué? 1½ x²³ aªº\xa0b\x85c \x1c\x1d it'll we'd'", "x" * 5000 + "É" * 3000]
    odd += [" ".join(f"{chr(i)}. A{chr(i)}" for i in range(start, start + 64)) for start in range(0x21, 0x3000, 64)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    known, plain = packing._WordIds(path), Tokenizer.from_file(path)
    for text in [text for text in texts() if text] + odd:
        words = text.encode().split()
        known.learn([words])
        ids = np.frombuffer(b"".join(known[word] for word in words), "<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids


def test_fingerprints_follow_likeness(spark):
    base = texts()[30] * 4
    pairs = [(base, base), (base, base[:-40] + "changed"), (base, texts(seed=8)[40] * 4), (None, ""), (base, None)]
    frame = spark.createDataFrame(pairs, "a string, b string").withColumns(
        {"x": order_minhash.fingerprint("a"), "y": order_minhash.fingerprint("b")})
    same, near, far, empty, half = [r[0] for r in frame.coalesce(1).select(order_minhash.likeness("x", "y")).collect()]
    assert same == empty == 1 and near > 0.6 and far < 0.3 and half < 0.3


def test_nearest_neighbours_reach_brute_force(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(900, 24)) * rng.uniform(0.5, 2, (900, 1))
    points[5] = points[6]
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] * 24)]
    vectors = nearest.usable(spark.createDataFrame(rows + odd, "vec_id long, v array<double>"), "vec_id", "v")
    got = nearest.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 10).collect()
    hits = 0
    for query in range(0, 900, 20):
        scores = points @ points[query]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:10]
        hits += len({row.vec_id for row in got if row.query_id == query} & set(best))
    assert len(got) == 450 and hits >= 0.9 * 450
    assert nearest.nearest_neighbours(vectors.limit(0), vectors.limit(0)).isEmpty()


def test_clustered_vectors_have_all_their_neighbours(spark):
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(500, 32)), 12, axis=0) * 3 + rng.normal(size=(6000, 32))
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + [(9000, [1.0, 2.0]), (9020, [4.0])]
    vectors = nearest.usable(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v")
    index = nearest.fit_index(vectors, sample_rows=2000, list_rows=60)
    got = nearest.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20, index, part_rows=50, query_rows=40).toPandas()
    assert (got.groupby("query_id").size() == 20).all() and got["query_id"].nunique() == 300
    assert not got.duplicated(["query_id", "vec_id"]).any()
    hits = 0
    for query, found in got.groupby("query_id"):
        scores = points @ points[query]
        scores[query] = -np.inf
        hits += len(set(found["vec_id"]) & set(np.argsort(-scores)[:20].tolist()))
    assert index.probes < len(index.centroids) and hits >= 0.9 * 6000


def test_equal_raw_scores_share_their_mean_label():
    raw, labels = np.array([0.2] * 10 + [0.9] * 10), np.array([1.0] + [0.0] * 9 + [1.0] * 10)
    steps, likelihoods = quality.isotonic(raw, labels)
    assert np.allclose(steps, [0.2, 0.9]) and abs(likelihoods[0] - 0.1) < 0.05 and likelihoods[1] > 0.9


def test_wrappers_of_the_page_are_no_side_parts():
    story = "This is the story of a town by the sea where people lived for many years and wrote letters."
    for page in [f'<div class="layout has-sidebar"><h1>Title</h1><p>{story}</div>',
                 f'<form id="aspnetForm"><div><h1>Title</h1><p>{story}</p></div></form>',
                 f'<article><div class="post-header"><h1>Title</h1></div><p>{story}</p></article>',
                 f'<article><h1>Title</h1><p>{story}<p class="advert">Buy these shoes now and save money today.</article>'
                 f'<ul><li class="comment"><p>I do not agree.<li class="comment">{story}</ul>']:
        assert main_text.main_text(page) == f"Title\n{story}"
    assert main_text.main_text(f'<form id="aspnetForm"><p>{story}</p></form>') == story


def test_main_text_leaves_the_rest_of_the_page_out():
    page = """<html><head><title>no</title><style>p{}</style><body><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies on this page to serve you better every day.</div><article><h1>A &amp; B</h1>
    <p><b>First   part<br>of text<p>Short.</p><aside>Read more of this</aside><script>var p="</p>"</script></article>
    <section id="comments"><p>I do not agree with this article at all, it is far too short.</p></section>
    <form>Name <input></form><footer>&copy; 2025</footer>"""
    assert main_text.main_text(page) == "A & B\nFirst part of text\nShort."
    assert main_text.main_text(None) == main_text.main_text("") == ""


def test_misspelled_terms_match_within_their_distance():
    lexicon = toxicity.FuzzyLexicon({"stupid": 5.0, "idiot": 4.0, "vequ*": 3.0}, exempt=["stupor"])
    assert lexicon.match("stupid") == (5.0, 0) and lexicon.match("stuppid") == (4.0, 1)
    assert lexicon.match("idot")[1] == 1 and lexicon.match("vequaire") == (3.0, 0)
    assert lexicon.match("study") is None and lexicon.match("stupor") is None and lexicon.match("") is None


def test_learned_terms_match_when_misspelled(spark):
    # Abuse and its misspellings are made up for the test.
    words = ["stupid", "trash", "idiot", "worthless"]
    rows = [(i, f"you are {words[i % 4]} and nothing else", 1) if i % 2 else (i, f"the weather of day {i} was fine", 0) for i in range(80)]
    rows += [(100 + i, f"you are {words[i % 4]} and nothing else", 1) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.select("doc_id", "toxic"))
    hits = model.hits()
    for word in ["stupid", "sutpid", "stpuid", "stupdi", "trsah", "trassh", "idoit", "idit", "wrothless", "wortless"]:
        assert hits[word] is not None, word
    assert hits["weather"] is None and hits["fine"] is None
    texts = spark.createDataFrame([("what a sutpid idoit",), ("what a fine day",)], "text string")
    abuse, clean = (row[0] for row in texts.coalesce(1).select(toxicity.toxicity_score("text", model)).collect())
    assert abuse > 0.5 > clean


def test_redundant_stems_take_no_place_in_the_lexicon(spark):
    # Abuse made up for the test.
    words = ["stupid", "trash", "idiot", "worthless"]
    rows = [(i, words[i // 2 % 4] if i % 2 else "fine", i % 2) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.select("doc_id", "toxic"), max_terms=8)
    assert set(model.terms) == {*words, "stu*", "tra*", "idi*", "wor*"}


def test_edits_equal_the_distance_with_swaps():
    def distance(a: str, b: str) -> int:
        d = {(i, j): i + j for i in range(len(a) + 1) for j in range(len(b) + 1) if not i or not j}
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
                if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                    d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
        return d[len(a), len(b)]

    rng = random.Random(5)
    for _ in range(3000):
        term = "".join(rng.choices("abc", k=rng.randint(3, 10)))
        word = list(term)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(1, len(word))
            word[at:at + 2] = rng.choice([word[at:at + 2][::-1], word[at + 1:at + 2], [rng.choice("abc")], word[at:at + 2] + ["a"]])
            word += ["b"] * (len(word) < 2)
        word = "".join(word)
        allowed = 0 if len(term) < 5 else 1 if len(term) < 9 else 2
        edits = distance(term[1:], word[1:])
        found = toxicity.FuzzyLexicon({term: 1.0}).match(word)
        assert (found and found[1]) == (edits if edits <= allowed else None), (term, word)


def test_scores_on_held_out_labels(spark, sf001):
    corpus, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1
    scored = corpus.select("doc_id", toxicity.toxicity_score("text", toxicity.fit_toxicity(corpus, labels.where(learn))).alias("toxic"),
                           quality.quality_score("text", quality.fit_quality(corpus, labels.where(learn))).alias("good"),
                           language.identify_language("text", language.fit_languages(corpus.where(learn))).alias("found"))
    held = scored.join(labels.where(~learn).withColumnsRenamed({"toxic": "is_toxic"}), "doc_id").join(corpus.select("doc_id", "lang"), "doc_id").toPandas()
    assert ((held["toxic"] >= 0.7) == held["is_toxic"]).mean() > 0.93
    assert ((held["good"] >= 0.3) == held["quality"]).mean() > 0.95
    assert (held["found"].map(lambda found: found["lang_pred"]) == held["lang"]).mean() > 0.97


def test_models_score_odd_texts(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    scores = docs.select(toxicity.toxicity_score("text", toxicity.fit_toxicity(docs, labels)).alias("a"),
                         quality.quality_score("text", quality.fit_quality(docs, labels)).alias("b")).collect()
    assert all(0 <= row.a <= 1 and 0 <= row.b <= 1 for row in scores)
    assert language.mixture("12 !", language.LanguageModel(["en"], np.zeros((1, language.BUCKETS))))[0] == "und"
    assert len(language.trigram_buckets("\U00030000\U00030001")) == 2
