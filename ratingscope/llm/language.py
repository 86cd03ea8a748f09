"""Language identification that allows for several languages in one text.

Letter trigrams are counted per language over all labelled documents. For a
text, expectation-maximisation estimates the proportions in which languages
mix, and a language joins the set only if the gain in likelihood exceeds a
penalty for each further language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
UNDETERMINED = "und"
RESULT = "lang_pred string, score double, languages array<string>, proportions array<double>"


@cache
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else a space."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    table[[code for code in range(0x110000) if chr(code).isalpha()]] = 1
    return np.where(table == 1, np.arange(0x110000, dtype=np.uint32), np.uint32(32))


def trigram_buckets(text: str | None) -> np.ndarray:
    """Hash bucket of every letter trigram of a text, word edges included; empty without a letter."""
    if not text:
        return np.empty(0, dtype=np.int64)
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = _letters()[codes]
    spaces = codes == 32
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = ~(spaces[1:] & spaces[:-1])  # runs of other characters count as one edge
    codes = codes[keep]
    if len(codes) < 3:
        return np.empty(0, dtype=np.int64)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    return ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17)).astype(np.int64)


@dataclass
class LanguageModel:
    """Log-likelihood of each trigram bucket in each language."""

    languages: list[str]
    log_likelihood: np.ndarray


def fit_languages(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Count trigrams per non-null ``lang`` over the whole texts of ``docs``.

    Tasks sum their counts first, so the shuffle and the collected table hold
    at most one number per language and bucket, whatever the corpus size.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = totals.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                total += np.bincount(np.concatenate([trigram_buckets(text) for text in texts]), minlength=BUCKETS)
        for lang, total in totals.items():
            found = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": found, "n": total[found]})

    counts = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
              .mapInPandas(counted, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), BUCKETS), smoothing)
    table[np.searchsorted(languages, counts["lang"]) if languages else [], counts["bucket"]] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def _mix(likelihood: np.ndarray, counts: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Proportions of the rows' languages and the log-likelihood they reach."""
    share = np.full(len(likelihood), 1 / len(likelihood))
    for _ in range(rounds):
        joint = share @ likelihood
        share = share * (likelihood @ (counts / joint)) / counts.sum()
    return share, float(counts @ np.log(share @ likelihood))


def mixture(text: str | None, model: LanguageModel, penalty: float = 4.0) -> tuple[str, float, list, list]:
    """(main language, its proportion, languages, proportions), largest first.

    Languages join one by one, in order of their share in the full mixture,
    while the log-likelihood grows by more than ``penalty`` times the log of
    the number of trigrams. ``und`` with proportion 0 if there is no letter.
    """
    buckets = trigram_buckets(text)
    if not len(buckets) or not model.languages:
        return UNDETERMINED, 0.0, [], []
    buckets, counts = np.unique(buckets, return_counts=True)
    table = model.log_likelihood[:, buckets]
    table = np.exp(table - table.max(axis=0))
    single = np.log(table) @ counts
    order = np.argsort(-single, kind="stable")
    chosen, share, reached = order[:1], np.ones(1), float(single[order[0]])
    if len(order) > 1:
        full, most = _mix(table, counts)
        cost = penalty * np.log(counts.sum() + 1)
        if most - reached > cost:
            ranked = np.argsort(-full, kind="stable")
            for size in range(2, len(ranked) + 1):
                wider, gained = _mix(table[ranked[:size]], counts)
                if gained - reached <= cost:
                    break
                chosen, share, reached = ranked[:size], wider, gained
    order = np.argsort(-share, kind="stable")
    names = [model.languages[i] for i in chosen[order]]
    shares = np.clip(share[order], 0, 1).astype(float).tolist()
    return names[0], shares[0], names, shares


def identify_language(text: str | Column, model: LanguageModel) -> Column:
    """Struct of the main language, its proportion and the whole mixture of a text."""
    @F.pandas_udf(RESULT)
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([mixture(text, model) for text in texts],
                            columns=["lang_pred", "score", "languages", "proportions"])

    return identify(text)
