"""The best matches between two sets of vectors, by a product of matrix blocks.

Both sides are dealt into blocks, and each pair of blocks is one group: a task
multiplies two matrices and keeps only the best few columns of each row. No
task holds more than one block of either side, neither side is broadcast or
collected, and what leaves a group grows with the rows, not with the pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.operators.relational import top_k_per_group

# Products that one task holds at once: rows of a sub-block times columns of a block.
SCORE_CELLS = 16 * 1024 * 1024


def top_per_row(scores: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's first ``n`` finite scores, by score descending then id ascending.

    Every score tied with a row's n-th best is a candidate, so the id order
    decides ties exactly.
    """
    take = min(n, scores.shape[1])
    if take == 0:
        return np.array([], dtype=np.int64), np.array([], dtype=np.int64)
    nth = -np.partition(-scores, take - 1, axis=1)[:, take - 1]
    rows, cols = np.nonzero(np.isfinite(scores) & (scores >= nth[:, None]))
    order = np.lexsort((ids[cols], -scores[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]]) if len(rows) else np.array([], dtype=np.int64)
    lengths = np.diff(np.r_[starts, len(rows)])
    within = np.arange(len(rows)) - np.repeat(starts, lengths)
    keep = within < take
    return rows[keep], cols[keep]


def best_of_block(queries: pd.DataFrame, items: pd.DataFrame, n: int, decimals: int | None,
                  cells: int = SCORE_CELLS) -> pd.DataFrame:
    """The ``n`` best items of one block for every query of another; see :func:`top_products`."""
    found = []
    if len(queries) and len(items):
        items = items.sort_values("item_id")
        ids, matrix = items["item_id"].to_numpy(), np.stack(items["vector"].to_numpy())
        step = max(1, cells // len(ids))
        for at in range(0, len(queries), step):
            part = queries.iloc[at:at + step]
            exact = np.stack(part["vector"].to_numpy()) @ matrix.T
            scores = exact.copy() if decimals is None else np.round(exact, decimals)
            lengths = part["excluded"].str.len().astype("float64").fillna(0).to_numpy(dtype=np.int64)
            if lengths.sum():
                flat = np.concatenate(part["excluded"].dropna().to_numpy()).astype(np.int64)
                owner = np.repeat(np.arange(len(part)), lengths)
                place = np.minimum(np.searchsorted(ids, flat), len(ids) - 1)
                hit = ids[place] == flat
                scores[owner[hit], place[hit]] = -np.inf
            rows, cols = top_per_row(scores, ids, n)
            found.append(pd.DataFrame({"query_id": part["query_id"].to_numpy()[rows], "item_id": ids[cols],
                                       "value": exact[rows, cols]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "item_id": [], "value": []})


def top_products(queries: DataFrame, items: DataFrame, n: int, decimals: int | None = None,
                 block: int = 4096) -> DataFrame:
    """(query_id, rank, item_id, value): each query's ``n`` items of greatest dot product.

    ``queries`` has query_id, vector and excluded (item ids it must not get, or
    null), ``items`` has item_id and vector; ids are longs and all vectors have
    one length. Products are compared after rounding to ``decimals`` and equal
    ones are ordered by item_id; ``value`` is not rounded. ``block`` is about
    the number of rows in a block of either side.
    """
    query_blocks, item_blocks = (-(-side.count() // block) or 1 for side in (queries, items))

    def dealt(side: DataFrame, key: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return side.withColumns({own: F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"),
                                 other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))})

    rows = dealt(queries.select("query_id", "vector", "excluded"), "query_id", "query_block", query_blocks, "item_block", item_blocks)
    # Both sides may come from one table; the alias keeps their vectors apart.
    columns = dealt(items.select(F.col("item_id").alias("item_id"), F.col("vector").alias("vector")), "item_id", "item_block", item_blocks, "query_block", query_blocks)
    best = (rows.groupBy("query_block", "item_block").cogroup(columns.groupBy("query_block", "item_block"))
            .applyInPandas(lambda a, b: best_of_block(a, b, n, decimals), "query_id long, item_id long, value double"))
    compared = F.col("value") if decimals is None else F.round("value", decimals)
    return (top_k_per_group(best, "query_id", [compared.desc(), F.col("item_id")], n)
            .select("query_id", "rank", "item_id", "value"))
