"""Quality scores: kernel ridge regression on document statistics, calibrated.

Random Fourier features stand in for a Gaussian kernel over simple statistics
of a text. Ridge weights come from normal equations whose sums are formed per
partition, and isotonic regression turns raw scores into likelihoods.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.common import fold, labelled_sample, release_memory

UPPER = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
MARKS = b"!#$%&*+<=>?@[]^_`{|}~/\\"
STOPS = b".,;:"


def document_statistics(text: str | None) -> list[float]:
    """Length, vocabulary, repetition, casing and symbol statistics of a whole text."""
    words = text.split() if text else []
    if not words:
        return [0.0] * 16
    raw = text.encode("utf-8", "surrogatepass")
    size, n = len(raw), len(words)
    lengths = list(map(len, words))
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    repeats = sum(map(operator.eq, words, islice(words, 1, None)))
    share = lambda found: (size - len(raw.translate(None, found))) / size
    letters = sum(lengths) / n
    return [
        np.log1p(size), np.log1p(n), min(letters, 30.0),
        np.log(n) - np.log(len(counts)), max(counts.values()) / n, repeats / n,
        share(UPPER), share(DIGITS), share(MARKS), share(STOPS),
        sum(map((3).__ge__, lengths)) / n, lengths.count(1) / n,
        np.log1p(n / len(lines)), 1 - len(set(lines)) / len(lines),
        sum(map(str.isalpha, words)) / n, np.log1p(max(lengths)),
    ]


@dataclass
class QualityModel:
    """Scaling, random frequencies, ridge weights and the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_steps: np.ndarray
    likelihoods: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features, followed by the scaled statistics and a constant."""
        x = np.clip((statistics - self.centre) / self.scale, -6, 6)
        waves = np.cos(x @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, x, np.ones(len(x))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.raw_steps, self.likelihoods)


def isotonic(raw: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing least-squares fit of labels to raw scores, by pooling adjacent violators.

    Returns the mean raw score and the mean label of each pool; labels are
    smoothed slightly toward the overall mean so that no pool claims certainty.
    Equal raw scores share one pool from the start.
    """
    overall = labels.mean()
    values, place, sizes = np.unique(raw, return_inverse=True, return_counts=True)
    pools: list[list[float]] = []
    for size, value, total in zip(sizes.tolist(), values.tolist(), np.bincount(place, weights=labels).tolist()):
        pools.append([float(size), size * value, total])
        while len(pools) > 1 and pools[-2][2] / pools[-2][0] >= pools[-1][2] / pools[-1][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    table = np.array(pools)
    steps, means = table[:, 1] / table[:, 0], (table[:, 2] + overall) / (table[:, 0] + 1)
    return steps, np.maximum.accumulate(means)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20000, waves: int = 256,
                width: float = 4.0, ridge: float = 0.3, seed: int = 7) -> QualityModel:
    """Fit on at most ``max_rows`` texts labelled by ``labels.quality``.

    A fifth of them is kept out of the ridge fit and calibrates the scores.
    With no label at all every text scores 0.5; with one kind of label, all
    texts score near that label.
    """
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                                "x": [document_statistics(text) for text in batch["text"]]})

    sample = (labelled_sample(docs, labels, "quality", max_rows)
              .mapInPandas(measured, "doc_id long, label double, x array<double>")
              .withColumn("part", fold(F.concat(F.lit("calibrate "), F.col("doc_id")), 5)).persist())
    try:
        size = len(document_statistics(None))
        moments = sample.agg(*[f(F.col("x")[i]).alias(f"{name}{i}") for i in range(size)
                               for name, f in (("mean", F.avg), ("spread", F.stddev_pop))]).first()
        rng = np.random.default_rng(seed)
        model = QualityModel(
            np.array([moments[f"mean{i}"] or 0.0 for i in range(size)]),
            np.array([moments[f"spread{i}"] or 1.0 for i in range(size)]),
            rng.normal(0, 1 / width, (size, waves)), rng.uniform(0, 2 * np.pi, waves),
            np.zeros(waves + size + 1), np.array([0.0]), np.array([0.5]))

        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(model.weights), len(model.weights) + 1))
            for batch in batches:
                if len(batch):
                    z = model.features(np.array(batch["x"].tolist()))
                    total += z.T @ np.column_stack([z, batch["label"]])
            yield pd.DataFrame({"total": [total.tobytes()]})

        # The sample is bounded, so a fixed number of partitions sums it.
        parts = sample.where(F.col("part") != 0).select("x", "label").coalesce(8).mapInPandas(sums, "total binary")
        total = sum((np.frombuffer(row["total"]) for row in parts.toLocalIterator()),
                    np.zeros(len(model.weights) * (len(model.weights) + 1)))
        total = total.reshape(len(model.weights), -1)
        penalty = np.full(len(model.weights), ridge)
        penalty[-1] = 1e-6
        model.weights = np.linalg.solve(total[:, :-1] + np.diag(penalty), total[:, -1])
        kept = sample.where(F.col("part") == 0).select("x", "label").toPandas()
        if len(kept):
            raw = model.features(np.array(kept["x"].tolist())) @ model.weights
            model.raw_steps, model.likelihoods = isotonic(raw, kept["label"].to_numpy())
        return model
    finally:
        sample.unpersist()


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """Likelihood (0 to 1) that a text is of good quality; null counts as empty text."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.array([document_statistics(t) for t in texts]).reshape(len(texts), -1)
            yield pd.Series(model.score(rows) if len(texts) else [], dtype=float)
        release_memory()

    return score(text)
