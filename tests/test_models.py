"""Model jobs against independent dense NumPy computations on the same tables."""

import numpy as np
import pandas as pd
import pytest

from ratingscope.operators import products
from ratingscope.plans import clustering


def _ratings(data_dir):
    return pd.read_parquet(f"{data_dir}/ratings.parquet", columns=["user_id", "movie_id", "rating"])


def _start(ids, rank):
    j = np.arange(rank)
    return 0.1 + np.mod(np.outer(ids + 1, 2 * j + 31), 101) / 101.0


def _numpy_als(r, rank=5, reg=1.0, rounds=10):
    users = np.sort(r.user_id.unique())
    items = np.sort(r.movie_id.unique())
    ui = np.searchsorted(users, r.user_id.to_numpy())
    ii = np.searchsorted(items, r.movie_id.to_numpy())
    val = r.rating.to_numpy()
    v = _start(items, rank)
    u = np.zeros((len(users), rank))

    def solve(idx_self, idx_other, other, n):
        out = np.zeros((n, rank))
        for k in range(n):
            m = idx_self == k
            y = other[idx_other[m]]
            out[k] = np.linalg.solve(y.T @ y + reg * np.eye(rank), y.T @ val[m])
        return out

    trace = []
    for _ in range(rounds):
        u = solve(ui, ii, v, len(users))
        v = solve(ii, ui, u, len(items))
        sse = float(((val - np.sum(u[ui] * v[ii], axis=1)) ** 2).sum())
        trace.append((sse, sse + reg * float((u ** 2).sum() + (v ** 2).sum())))
    return users, u, items, v, trace


@pytest.fixture(scope="module")
def numpy_model(sf001):
    return _numpy_als(_ratings(sf001))


def _numpy_kmeans(vectors, k=10, rounds=10):
    ids = np.array(sorted(vectors))
    width = max(len(vectors[i]) for i in ids)
    x = np.array([np.pad(vectors[i], (0, width - len(vectors[i]))) for i in ids], dtype=float)
    c = x[:k].copy()
    trace = []
    for rnd in range(rounds):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        cost = d[np.arange(len(x)), a].sum()
        new = c.copy()
        for j in range(k):
            if (a == j).any():
                new[j] = x[a == j].mean(axis=0)
        trace.append((rnd + 1, cost, ((new - c) ** 2).sum()))
        c = new
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    return ids, d.argmin(axis=1), d.min(axis=1), c, trace


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_kmeans_matches_numpy(spark, dataset):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{dataset}"
    pdf = pd.read_parquet(f"{data_dir}/item_vectors.parquet")
    ids, assign, dist, cents, trace = _numpy_kmeans({r.movie_id: np.array(r.cells) for r in pdf.itertuples()})
    got = clustering.movie_cluster_assignments(spark, data_dir).toPandas().set_index("movie_id").loc[ids]
    assert got.cluster.tolist() == assign.tolist()
    np.testing.assert_allclose(got.distance.to_numpy(), dist, rtol=1e-9, atol=1e-9)
    cent = clustering.movie_cluster_centroids(spark, data_dir).toPandas().sort_values("cluster")
    np.testing.assert_allclose(np.stack(cent.centroid.to_numpy()), cents, rtol=1e-9, atol=1e-9)
    assert cent.members.tolist() == [int((assign == j).sum()) for j in range(10)]
    tr = clustering.kmeans_round_trace(spark, data_dir).orderBy("round").collect()
    for row, (rnd, cost, shift) in zip(tr, trace):
        assert row["round"] == rnd
        assert row["cost"] == pytest.approx(cost, rel=1e-9)
        assert row["shift"] == pytest.approx(shift, rel=1e-6, abs=1e-9)
    costs = [row["cost"] for row in tr]
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))


def test_cluster_report_lists_smallest_ids_per_cluster(spark, sf001):
    report = clustering.movie_cluster_report(spark, sf001).toPandas()
    assign = clustering.movie_cluster_assignments(spark, sf001).toPandas()
    movies = set(pd.read_parquet(f"{sf001}/movies.parquet").movie_id)
    for cluster, group in assign.groupby("cluster"):
        firsts = sorted(group.movie_id)[:5]
        expected = [m for m in firsts if m in movies]
        assert sorted(report[report.cluster == cluster].movie_id) == expected


def test_seed_sample_is_reproducible_and_distinct(spark, sf001):
    a = clustering.sample_seed_movies(spark, sf001, k=10, seed=7).collect()
    b = clustering.sample_seed_movies(spark, sf001, k=10, seed=7).collect()
    assert [r.movie_id for r in a] == [r.movie_id for r in b]
    assert len({r.movie_id for r in a}) == 10
    c = clustering.sample_seed_movies(spark, sf001, k=1000, seed=7).count()
    assert c == len(pd.read_parquet(f"{sf001}/item_vectors.parquet"))


@pytest.mark.parametrize("cells", [16 * 1024 * 1024, 7, 1])
def test_best_products_of_a_block_match_brute_force(cells):
    rng = np.random.default_rng(3)
    ids = np.array([40, 7, 12, 3, 25, 31, 9], dtype=np.int64)
    matrix = rng.integers(-2, 3, size=(len(ids), 2)).astype(np.float64)   # small integers: many ties
    users = pd.DataFrame({
        "query_id": np.arange(1, 7, dtype=np.int64),
        "vector": [rng.integers(-2, 3, size=2).astype(np.float64) for _ in range(6)],
        "excluded": [[7, 3], None, list(ids), [99], [], [25]],
    })
    items = pd.DataFrame({"item_id": ids, "vector": list(matrix)})
    out = products.best_of_block(users, items, 3, None, cells)
    for row in users.itertuples():
        rated = set(row.excluded or [])
        scored = sorted((-float(np.dot(row.vector, matrix[i])), int(m)) for i, m in enumerate(ids) if m not in rated)
        expected = [(m, -s) for s, m in scored[:3]]
        got = [(r.item_id, r.value) for r in out[out.query_id == row.query_id].itertuples()]
        assert got == expected
