import math

import numpy as np
import pytest

from growthledger.llm.corpus import read_corpus
from growthledger.llm.neighbours import build_index, nearest_neighbours, search
from growthledger.llm.vector_graph import robust_prune
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_rows, collect_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall_at_k(results_df, points: np.ndarray, k: int = 20) -> float:
    """Verify the scores and return recall@k, using every 20th point as a query."""
    dot_products = points @ points.T
    hits = collect_rows(results_df)
    assert all(
        score == pytest.approx(dot_products[query, hit])
        for query, _, hit, score in hits
    )
    np.fill_diagonal(dot_products, -np.inf)
    queries = range(0, len(points), 20)
    ground_truth = {
        (n, hit)
        for n in queries
        for hit in np.argsort(-dot_products[n].round(9), stable=True)[:k]
    }
    assert len(hits) == len(ground_truth)
    return len(ground_truth & {(query, hit) for query, _, hit, _ in hits}) / len(
        ground_truth
    )


def make_unit_vectors(distribution: str) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3_000, 48))
    if distribution == "unequal norms":
        return points * rng.lognormal(0, 0.7, (3_000, 1))
    if distribution == "clusters":
        return 0.2 * points + points[rng.integers(12, size=3_000)]
    if distribution == "a third are copies":
        points[::3] = points[0]
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "shape", ["unit", "unequal norms", "clusters", "a third are copies"]
)
def test_recall_against_brute_force(spark, shape):
    points = make_unit_vectors(shape)
    vectors_df = spark.createDataFrame(list(enumerate(points.tolist())), VECTOR_SCHEMA)
    index_df = build_index(vectors_df, shard_size=1_500)
    assert sum(len(ids) for (ids,) in collect_rows(index_df.select("ids"))) == len(
        points
    )
    assert (
        recall_at_k(search(index_df, vectors_df.filter("vec_id % 20 = 0"), 20), points)
        >= 0.97
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = sorted(collect_rows(read_corpus(spark, sample_dir, "embeddings")))
    assert (
        recall_at_k(
            nearest_neighbours(spark, sample_dir), np.array([x[1] for x in rows])
        )
        >= 0.99
    )


def test_robust_prune_prefers_diverse_neighbours():
    angles = np.radians([0, 10, 11, -40, 90])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    node = np.array([0])
    candidates = np.array([[4, 3, 2, 1, 1, 0, -1]])
    assert robust_prune(points, node, candidates, 3, 1.0).tolist() == [[1, 3, 0]]
    assert robust_prune(points, node, candidates, 3, 1.2).tolist() == [[1, 3, 4]]


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(
    spark, corpus_dir, many_tasks
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (1, [2.0, 5.0]),
        (1, [2.0, 5.0]),
    ]
    rows += [
        (4, [-1e30, 0.0]),
        (4, [9.0, 9.0]),
        (None, [7.0, 7.0]),
        (200, [1.0, 1.0, 1.0]),
    ]
    rows += [(20 + 20 * n, vector) for n, vector in enumerate(invalid_vectors)]
    data_dir = corpus_dir(
        with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA)),
        "embeddings",
    )
    expected = [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0), (0, 4, 4, -1e30)]
    assert_rows(nearest_neighbours(spark, data_dir), expected)


def test_empty_table_returns_no_neighbours(spark, corpus_dir):
    data_dir = corpus_dir(spark.createDataFrame([], VECTOR_SCHEMA), "embeddings")
    assert_rows(nearest_neighbours(spark, data_dir), [])
