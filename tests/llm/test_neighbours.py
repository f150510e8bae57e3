"""Tests for the recall and correctness of collision-counting approximate neighbour search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from creditloom.llm.neighbours import (
    SearchSettings,
    SortedProjections,
    find_nearest_neighbours,
)
from creditloom.llm.queries import inner_product_neighbours
from creditloom.operators.frames import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import read_table

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"
SMALL_BLOCKS = SearchSettings(vectors_per_block=2500, queries_per_block=100)


def recall(neighbours_df, matrix: np.ndarray, query_ids: range, k: int) -> float:
    """Return recall@k against brute-force search, and check the ranks and scores."""
    by_query, hits = defaultdict(list), 0
    for row in sorted(neighbours_df.collect()):
        by_query[row.query_id].append(row)
    assert sorted(by_query) == list(query_ids)
    for query_id, rows in by_query.items():
        scores = matrix @ matrix[query_id]
        scores[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[r.vec_id] for r in rows], 1e-12
        )
        hits += sum(scores[row.vec_id] >= np.sort(scores)[-k] - 1e-12 for row in rows)
    return hits / (k * len(by_query))


@pytest.mark.parametrize("shape", ["sphere", "uneven lengths", "a third are copies"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(5000, 32))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    if shape == "uneven lengths":
        matrix *= rng.lognormal(size=(5000, 1))
    if shape == "a third are copies":
        matrix[::3] = matrix[0]
    vectors_df = create_local_df(spark, enumerate(matrix.tolist()), EMBEDDING_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, settings=SMALL_BLOCKS
    )
    assert recall(neighbours_df, matrix, range(0, 5000, 20), 10) >= 0.95


def test_recall_on_sample_embeddings(spark, small_dir):
    table = read_table(small_dir, "embeddings").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    neighbours_df = inner_product_neighbours(spark, small_dir)
    assert recall(neighbours_df, matrix, range(0, len(matrix), 20), 20) >= 0.95


def test_collision_counts_match_projections_within_radius():
    rng = np.random.default_rng(2)
    projections = rng.normal(size=(9, 300))
    centres = rng.normal(size=(9, 70))
    radii = rng.random(70)
    within_radius = (
        np.abs(projections[:, None, :] - centres[:, :, None]) <= radii[:, None]
    )
    assert (
        SortedProjections(projections).collisions(centres, radii)
        == within_radius.sum(axis=0)
    ).all()


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1, 0]),
        (3, [2, 5]),
        (2, [2, -1]),
        (2, [2, -1]),
        (4, [-7, 0]),
        (5, [9, 9, 9]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [-math.inf, 1]]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [8, 8])]
    vectors_df = with_conflicting_columns(
        create_local_df(spark, rows, EMBEDDING_SCHEMA), "id vector tile score"
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 5"), 20
    )
    assert sorted(neighbours_df.collect()) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -7.0),
    ]
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df, 3).collect() == []
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0), 3).collect() == []


def test_norm_pruning_preserves_negative_scores_and_ties(spark):
    scales = [*np.linspace(9, 2, 3000), *[1] * 3000]
    vectors_df = create_local_df(
        spark, enumerate([0.1 * n, 0.7 * n] for n in scales), EMBEDDING_SCHEMA
    )
    queries_df = create_local_df(
        spark, [(-1, [0.1, 0.7]), (-2, [-0.1, -0.7])], EMBEDDING_SCHEMA
    )
    neighbours = sorted(find_nearest_neighbours(vectors_df, queries_df, 3).collect())
    assert [row.vec_id for row in neighbours] == [3000, 3001, 3002, 0, 1, 2]

    # The smallest-norm vector is searched last, on its own, and its score ties with all the others.
    tied_df = create_local_df(
        spark, enumerate([[3.0, 0.0], *[[3.0, 4.0]] * 2048]), EMBEDDING_SCHEMA
    )
    queries_df = create_local_df(spark, [(-1, [0.1, 0.0])], EMBEDDING_SCHEMA)
    assert find_nearest_neighbours(tied_df, queries_df, 1).first().vec_id == 0
