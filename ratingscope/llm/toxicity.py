"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds words and word stems that mark toxic documents in a labelled
sample. It is kept as a trie, and the words of a text are run through the
product of that trie with a Levenshtein automaton, whose states are built only
when a text first reaches them. The words around each hit then tell abuse from
quotation, and a logistic model turns the sums into a score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.common import labelled_sample, release_memory

STEM_LENGTHS = range(3, 9)
# Digits and signs written in place of a letter.
LOOKALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"})
PUNCTUATION = " \t\r\n.,;:!?\"'()[]{}<>«»“”„‘’…|*#%&-_/\\"
# Words that introduce somebody else's speech, and words that address the reader.
REPORTING = frozenset("said says wrote writes called quoted quote quotes sagte schrieb nannte dit écrit appelé dijo escribió llamó".split())
ADDRESSING = frozenset("you your you're u du dich dein ihr tu te toi vous tú ti usted".split())
WINDOW = 6
FEATURES = 7


def _allowed_edits(term: str) -> int:
    """Edits accepted in a whole word of this length."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class FuzzyLexicon:
    """Trie of weighted terms, matched within a length-dependent edit distance.

    A term ending in ``*`` is a stem: it matches, unchanged, at the start of a
    longer word. Other terms match whole words, with up to two edits after the
    first letter; two neighbouring letters in the wrong order are one edit.
    ``exempt`` words are never taken for misspellings.
    """

    def __init__(self, terms: dict[str, float], exempt: Iterable[str] = ()):
        self.children: list[dict[str, int]] = [{}]
        self.edits_below = [0]
        self.letter_before = [""]
        self.words: dict[int, tuple[float, int]] = {}
        self.stems: dict[int, float] = {}
        self.exempt = frozenset(exempt)
        for term, weight in terms.items():
            stem = term.endswith("*")
            letters = term.rstrip("*")
            edits = 0 if stem else _allowed_edits(letters)
            node, before = 0, ""
            for letter in letters:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.edits_below.append(0)
                    self.letter_before.append(before)
                node, before = self.children[node][letter], letter
                self.edits_below[node] = max(self.edits_below[node], edits)
            if stem:
                self.stems[node] = max(weight, self.stems.get(node, weight))
            else:
                self.words[node] = (weight, edits)
        # States of the product automaton, numbered as texts reach them; number 0 is the start.
        # A place is (node, edits); -node is a node whose last letter came first, so the one before it must follow.
        self.numbers: dict[frozenset, int] = {}
        self.places: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.stem_found: list[float] = []
        self.word_found: list[list[tuple[float, int]]] = []
        self._number(frozenset({(0, 0)}))

    def _number(self, places: frozenset) -> int:
        """The number of a state; what it accepts is worked out once."""
        if places not in self.numbers:
            self.numbers[places] = len(self.places)
            self.places.append(places)
            self.moves.append({})
            self.stem_found.append(max((self.stems.get(node, 0.0) for node, edits in places if not edits), default=0.0))
            ended = [(self.words[node], edits) for node, edits in places if node in self.words]
            self.word_found.append(sorted(((weight * 0.8 ** edits, edits) for (weight, allowed), edits in ended
                                           if edits <= allowed), reverse=True))
        return self.numbers[places]

    def _close(self, places: dict[int, int]) -> frozenset:
        """Add the places reached by leaving out letters of a term."""
        todo = list(places.items())
        while todo:
            node, edits = todo.pop()
            for child in self.children[node].values() if node > 0 else ():
                if edits + 1 <= self.edits_below[child] and places.get(child, 9) > edits + 1:
                    places[child] = edits + 1
                    todo.append((child, edits + 1))
        return frozenset(places.items())

    def _move(self, state: int, letter: str) -> int:
        places: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.edits_below[node] and places.get(node, 9) > edits:
                places[node] = edits

        for node, edits in self.places[state]:
            if node < 0:
                if letter == self.letter_before[-node]:
                    reach(-node, edits)
                continue
            following = self.children[node].get(letter)
            if following is not None:
                places[following] = min(edits, places.get(following, 9))
            if node:
                reach(node, edits + 1)
                for child in self.children[node].values():
                    reach(child, edits + 1)
                    swapped = self.children[child].get(letter)
                    if swapped is not None and edits < self.edits_below[swapped]:
                        places[-swapped] = min(edits + 1, places.get(-swapped, 9))
        return self._number(self._close(places))

    def match(self, word: str) -> tuple[float, int] | None:
        """(weight, edits) of the best term for a lower-case word, or None."""
        state, stem = 0, 0.0
        for letter in word:
            following = self.moves[state].get(letter)
            if following is None:
                following = self.moves[state][letter] = self._move(state, letter)
            state = following
            if not self.places[state]:
                return (stem, 0) if stem else None
            if self.stem_found[state] > stem:
                stem = self.stem_found[state]
        found = [hit for hit in self.word_found[state] if not (hit[1] and word in self.exempt)]
        return max([*found[:1], *([(stem, 0)] if stem else [])], default=None)


class _Hits(dict):
    """Match of every raw token seen so far; emptied when it grows large."""

    def __init__(self, lexicon: FuzzyLexicon, most: int = 300_000):
        super().__init__()
        self.lexicon, self.most = lexicon, most

    def __missing__(self, token: str) -> tuple[float, int] | None:
        if len(self) >= self.most:
            self.clear()
        plain = token.strip(PUNCTUATION)
        found = self.lexicon.match(plain) if plain else None
        if found is None and plain:
            folded = plain.translate(LOOKALIKES)
            found = self.lexicon.match(folded) if folded != plain and not plain.isdigit() else None
        self[token] = found
        return found


@lru_cache(maxsize=1)
def _lexicon(terms: tuple[tuple[str, float], ...], exempt: frozenset[str]) -> FuzzyLexicon:
    """The latest lexicon of this Python process, so that its tasks build the automaton once."""
    return FuzzyLexicon(dict(terms), exempt)


def _features(text: str | None, hits: _Hits) -> list[float]:
    """Sums over the hits of one text; all zero without a hit."""
    tokens = text.lower().split() if text else []
    matched = {token: found for token in set(tokens) if (found := hits[token])}
    if not matched:
        return [0.0] * FEATURES
    direct = quoted = spelled = addressed = 0.0
    count = 0
    open_quote = False
    for at, token in enumerate(tokens):
        marks = sum(token.count(mark) for mark in '"“”«»„')
        found = matched.get(token)
        if found:
            count += 1
            window = tokens[max(0, at - WINDOW):at + WINDOW + 1]
            plain = {word.strip(PUNCTUATION) for word in window}
            cited = open_quote or marks or plain & REPORTING
            if cited:
                quoted += found[0]
            else:
                direct += found[0]
            spelled += found[1]
            addressed += bool(plain & ADDRESSING) and not cited
        if marks % 2:
            open_quote = not open_quote
    return [math.log1p(direct), math.log1p(quoted), math.log1p(spelled), math.log1p(addressed),
            math.log1p(len(matched)), 20.0 * min(count / len(tokens), 0.2),
            max(weight for weight, _ in matched.values())]


@dataclass
class ToxicityModel:
    """What a fit learns; small enough to travel with every task."""

    terms: dict[str, float] = field(default_factory=dict)
    exempt: frozenset[str] = frozenset()
    weights: list[float] = field(default_factory=lambda: [0.0] * FEATURES)
    bias: float = 0.0

    def hits(self) -> _Hits:
        return _Hits(_lexicon(tuple(self.terms.items()), self.exempt))


def _logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Ridge-penalised logistic weights (last one: bias) by Newton steps."""
    x = np.column_stack([rows, np.ones(len(rows))])
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + np.diag(penalty),
                               x.T @ (labels - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _terms_of(text: str | None) -> set[str]:
    """Words of a text and the stems of its longer words (marked with ``*``)."""
    words = {token.strip(PUNCTUATION) for token in text.lower().split()} if text else set()
    words.discard("")
    return words | {word[:n] + "*" for word in words for n in STEM_LENGTHS if len(word) > n}


def _count(sample: DataFrame, terms_of) -> DataFrame:
    """(term, toxic documents, other documents) over the sample, summed per task first."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, other = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                (toxic if label else other).update(terms_of(text))
        terms = list(toxic.keys() | other.keys())
        for at in range(0, len(terms), 50_000):
            part = terms[at:at + 50_000]
            yield pd.DataFrame({"term": part, "toxic": [toxic[t] for t in part],
                                "other": [other[t] for t in part]})
        toxic.clear(), other.clear(), terms.clear()
        release_memory()

    return (sample.mapInPandas(counted, "term string, toxic long, other long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 8000, max_terms: int = 3000,
                 min_docs: int = 4) -> ToxicityModel:
    """Learn lexicon and score weights from ``labels.toxic``.

    At most ``max_rows`` labelled documents are read. A term enters the lexicon
    if at least ``min_docs`` toxic documents hold it and its odds there are
    four times those elsewhere; of a stem and a longer one that says no more,
    the shorter stays. Whole words stay beside their stems, as only they match
    when misspelled. Of more than ``max_terms`` such terms the most telling
    are kept. With no toxic label the model scores every text alike.
    """
    # A few partitions suffice for the bounded sample, and each builds the automaton once.
    sample = labelled_sample(docs, labels, "toxic", max_rows).repartition(8).persist()
    try:
        totals = {row["label"]: row["n"] for row in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
        toxic, other = totals.get(1.0, 0), totals.get(0.0, 0)
        if not toxic or not other:
            return ToxicityModel(bias=4.0 if toxic else -4.0)
        weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("other") + 0.5) / (other + 1))
        found = (_count(sample, _terms_of).where(F.col("toxic") >= min_docs).withColumn("weight", weight)
                 .where(F.col("weight") >= math.log(4)).collect())
        terms: dict[str, float] = {}
        for row in sorted(found, key=lambda row: (len(row["term"].rstrip("*")), row["term"])):
            letters = row["term"].rstrip("*")
            shorter = [terms.get(letters[:n] + "*", 0.0) for n in STEM_LENGTHS if n <= len(letters)]
            if not row["term"].endswith("*") or max(shorter, default=0.0) < row["weight"] - 0.3:
                terms[row["term"]] = row["weight"]
        if len(terms) > max_terms:
            toxic_docs = {row["term"]: row["toxic"] for row in found}
            terms = dict(sorted(terms.items(), key=lambda item: (-item[1] * toxic_docs[item[0]], item[0]))[:max_terms])

        def misspelled(text: str | None) -> set[str]:
            lexicon = _lexicon(tuple(terms.items()), frozenset())
            words = {token.strip(PUNCTUATION) for token in text.lower().split()} if text else set()
            return {word for word in words if word and (hit := lexicon.match(word)) and hit[1]}

        exempt = frozenset(row["term"] for row in _count(sample, misspelled)
                           .where((F.col("other") > 0) & (weight < math.log(4)))
                           .orderBy(F.col("other").desc(), "term").limit(max_terms).collect())
        model = ToxicityModel(terms, exempt)

        def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seen = model.hits()
            for batch in batches:
                yield pd.DataFrame({"label": batch["label"], "row": [_features(t, seen) for t in batch["text"]]})
            seen.clear()
            release_memory()

        rows = sample.mapInPandas(features, "label double, row array<double>").toPandas()
        learned = _logistic(np.array(rows["row"].tolist()), rows["label"].to_numpy())
        return ToxicityModel(terms, exempt, learned[:-1].tolist(), float(learned[-1]))
    finally:
        sample.unpersist()


def toxicity_score(text: str | Column, model: ToxicityModel) -> Column:
    """Likelihood (0 to 1) that a text is toxic; null and empty texts score as texts without a hit."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = model.hits()
        weights = np.array(model.weights)
        for batch in batches:
            rows = np.array([_features(t, seen) for t in batch]).reshape(-1, FEATURES)
            yield pd.Series(1 / (1 + np.exp(-np.clip(rows @ weights + model.bias, -30, 30))))
        seen.clear()
        release_memory()

    return score(text)
