"""DuckDB SQL stating what each job returns, used to test the Spark plans.

Each ``<job>.sql`` file reads the tables as views under their own names
(businesses, reviews, movies, ratings, item_vectors, prediction_requests,
inbound_lines, timed_reviews) with the job's default parameters.
"""

from __future__ import annotations

from importlib import resources


def available() -> dict[str, str]:
    """Job name to SQL text for every job with an SQL statement of its result."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
