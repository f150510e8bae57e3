"""Approximate nearest neighbour search by inner product, using collision-counting LSH.

Vectors are mapped onto the unit sphere, where a larger inner product means a shorter distance
(Neyshabur and Srebro, 2015), and indexed in one sorted array per random projection. A vector
collides with a query in a projection if it lies in a window centred on the query. Candidates that
reach the collision threshold are scored exactly. Widening the windows increases the search radius
without rebuilding the index, and a query terminates once its k-th neighbour lies within the radius
searched (Huang et al., 2015).

Spark hash-partitions the vectors and queries into blocks, searches every pair of query block and
vector block (a tile), and merges the per-tile top-k results.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.rows import column, materialise_to_parquet
from creditloom.llm.tasks import ship_package
from creditloom.operators.ordering import top_n_per_key

# Distances on the unit sphere.
_SMALLEST_RADIUS = 1e-3
_FIRST_RADIUS = 0.25
_DIAMETER = 2.0
# Window half-width as a multiple of the radius, chosen to best separate near and far vectors.
_WINDOW_FACTOR = 1.2
# Multiplicative tolerance for floating-point error in an inner product.
_ROUNDING_FACTOR = 1 + 1e-9

_VECTORS_PER_INDEX = 2048
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. ``miss_chance`` bounds the false negative probability for any data."""

    n_projections: int = 128
    miss_chance: float = 0.05
    growth: float = 1.5
    vectors_per_block: int = 32_768
    queries_per_block: int = 1024
    seed: int = 0

    @property
    def collision_threshold(self) -> int:
        """The collision count an in-radius vector reaches with probability ``1 - miss_chance``."""
        p = 2 * NormalDist().cdf(_WINDOW_FACTOR) - 1
        n = self.n_projections
        distribution = NormalDist(n * p, math.sqrt(n * p * (1 - p)))
        return math.floor(distribution.inv_cdf(self.miss_chance))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need an integer id and a vector column. The score is the double-precision inner
    product of the original vectors, with ties broken by the smaller id. A query is matched against
    all vectors of the same dimension except those with its own id. If there are fewer than ``k``,
    all are returned.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or
    non-finite component. Rows are deduplicated, and queries with the same id are ranked together.
    Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1 or settings.growth <= 1:
        raise ValueError("k must be positive, and the radius must grow.")
    vectors = _prepare_vectors(vectors, id_column, vector_column)
    queries = _prepare_vectors(queries, id_column, vector_column)
    n_vector_blocks = max(math.ceil(vectors.count() / settings.vectors_per_block), 1)
    n_query_blocks = max(math.ceil(queries.count() / settings.queries_per_block), 1)
    n_tasks = min(n_query_blocks * n_vector_blocks, _MAX_TASKS)

    def group_by_tile(df: DataFrame, n_blocks: int, n_replicas: int, tile_expr: str):
        blocks = df.selectExpr(
            "*",
            "size(vector) AS width",
            f"pmod(xxhash64(id, vector), {n_blocks}) AS own",
            f"explode(sequence(0L, {n_replicas - 1})) AS other",
        )
        tiles = blocks.selectExpr(
            "id",
            "vector",
            "width",
            f"{tile_expr} AS tile",
            f"int(({tile_expr}) % {n_tasks}) AS task",
        )
        return tiles.repartitionById(n_tasks, "task").groupBy("task", "tile", "width")

    def search(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_vectors, k, settings)

    ship_package(vectors.sparkSession)
    candidates = (
        group_by_tile(
            queries, n_query_blocks, n_vector_blocks, f"own * {n_vector_blocks} + other"
        )
        .cogroup(
            group_by_tile(
                vectors,
                n_vector_blocks,
                n_query_blocks,
                f"other * {n_vector_blocks} + own",
            )
        )
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    )
    ranked = top_n_per_key(candidates, ["query_id"], "score DESC, vec_id", k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    typed_df = df.select(column(id_column).cast("bigint"), column(vector_column)).toDF(
        "id", "vector"
    )
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_df = typed_df.dropna().filter(
        is_finite & F.exists("vector", lambda x: x != 0)
    )
    return materialise_to_parquet(valid_df.distinct(), "vectors")


class SortedProjections:
    """A vector index storing, per projection, the sorted values and each vector's position."""

    def __init__(self, projected: np.ndarray):
        order = np.argsort(projected, axis=1)
        self.values = np.take_along_axis(projected, order, axis=1)
        self.places = np.empty(projected.shape, np.uint16)
        np.put_along_axis(
            self.places, order, np.arange(projected.shape[1])[None, :], axis=1
        )

    def collisions(self, centres: np.ndarray, half_widths: np.ndarray) -> np.ndarray:
        """Count, for each query and vector, how many of the query's windows contain the vector."""
        starts, ends = np.empty((2, len(half_widths), len(centres), 1), np.uint16)
        for j, (values, centre) in enumerate(zip(self.values, centres)):
            starts[:, j, 0] = np.searchsorted(values, centre - half_widths, "left")
            ends[:, j, 0] = np.searchsorted(values, centre + half_widths, "right")
        counts = np.empty(
            (len(half_widths), self.places.shape[1]), np.min_scalar_type(len(centres))
        )
        window_offsets = np.empty_like(self.places)
        in_window = np.empty(self.places.shape, bool)
        for query_counts, start, width in zip(counts, starts, ends - starts):
            # Positions before the window start underflow to large unsigned values.
            np.less(
                np.subtract(self.places, start, out=window_offsets),
                width,
                out=in_window,
            )
            in_window.view(np.uint8).sum(axis=0, out=query_counts)
        return counts


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def longest_first(cls, table: pa.Table) -> "_Vectors":
        values = (
            table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
        )
        values = values.reshape(len(table), -1)
        unsorted = cls(
            table["id"].to_numpy(), values, np.hypot.reduce(np.abs(values), axis=1)
        )
        return unsorted[np.lexsort((unsorted.ids, -unsorted.norms))]

    def __getitem__(self, indices: np.ndarray | slice) -> "_Vectors":
        return _Vectors(self.ids[indices], self.values[indices], self.norms[indices])


class _QueryBlockSearch:
    """Search state for a block of queries, tracking the top-k neighbours verified so far."""

    def __init__(self, queries: _Vectors, k: int, settings: SearchSettings):
        self.queries, self.settings = queries, settings
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)
        self.directions = _sample_projection_directions(
            queries.values.shape[1] + 1, settings
        )
        self.centres = (
            self.directions[:, :-1] @ (queries.values / queries.norms[:, None]).T
        )

    def look_in(self, vectors: _Vectors) -> None:
        max_norm = vectors.norms.max()
        # The product of the norms bounds the inner product, so skip queries that cannot improve.
        active = np.flatnonzero(
            self.scores[:, -1] <= self.queries.norms * max_norm * _ROUNDING_FACTOR
        )
        if not len(active):
            return
        extra_coordinate = np.sqrt(1 - (vectors.norms / max_norm) ** 2)
        index = SortedProjections(
            self.directions @ np.vstack([vectors.values.T / max_norm, extra_coordinate])
        )
        verified = self.queries.ids[:, None] == vectors.ids

        # If a query already has k neighbours, the distance to the k-th bounds its search radius.
        kth_distance = self._distance_of_last(max_norm)
        radius = np.where(kth_distance < _DIAMETER, kth_distance, _FIRST_RADIUS)
        while len(active):
            counts = index.collisions(
                self.centres[:, active], _WINDOW_FACTOR * radius[active]
            )
            is_candidate = counts >= self.settings.collision_threshold
            is_candidate[radius[active] >= _DIAMETER] = True
            for query_index, is_new in zip(active, is_candidate & ~verified[active]):
                self._verify(query_index, vectors, np.flatnonzero(is_new))
            verified[active] |= is_candidate
            kth_distance = self._distance_of_last(max_norm)
            active = active[kth_distance[active] > radius[active]]
            radius = np.minimum(radius * self.settings.growth, kth_distance)

    def _distance_of_last(self, max_norm: float) -> np.ndarray:
        cosine = np.clip(self.scores[:, -1] / self.queries.norms / max_norm, -1, 1)
        return np.maximum(np.sqrt(2 - 2 * cosine), _SMALLEST_RADIUS)

    def _verify(
        self, query_index: int, vectors: _Vectors, candidates: np.ndarray
    ) -> None:
        # Unlike a matrix product, einsum gives bit-identical scores for equal vectors.
        scores = np.einsum(
            "ij,j",
            vectors.values.take(candidates, axis=0),
            self.queries.values[query_index],
        )
        qualifying = np.flatnonzero(scores >= self.scores[query_index, -1])
        if len(qualifying):
            scores = np.concatenate([self.scores[query_index], scores[qualifying]])
            ids = np.concatenate(
                [self.ids[query_index], vectors.ids[candidates[qualifying]]]
            )
            top_k = np.lexsort((ids, -scores))[: self.ids.shape[1]]
            self.scores[query_index], self.ids[query_index] = scores[top_k], ids[top_k]


def _sample_projection_directions(width: int, settings: SearchSettings) -> np.ndarray:
    """Sample Gaussian directions in orthogonal sets to reduce the variance of collision counts."""
    rng = np.random.default_rng(settings.seed)
    n = settings.n_projections
    basis_size = min(width, n)
    bases = [
        np.linalg.qr(rng.normal(size=(width, basis_size)))[0].T
        for _ in range(0, n, basis_size)
    ]
    return np.vstack(bases)[:n] * np.sqrt(rng.chisquare(width, (n, 1)))


def _search_tile(
    query_table: pa.Table, vector_table: pa.Table, k: int, settings: SearchSettings
) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not len(query_table) or not len(vector_table):
        return schema.empty_table()
    search = _QueryBlockSearch(_Vectors.longest_first(query_table), k, settings)
    # Index similar norms together: on the sphere, vectors far below the max norm are hard to separate.
    vectors = _Vectors.longest_first(vector_table)
    for start in range(0, len(vector_table), _VECTORS_PER_INDEX):
        search.look_in(vectors[start : start + _VECTORS_PER_INDEX])
    filled = np.nonzero(search.scores > -np.inf)
    columns = [search.queries.ids[filled[0]], search.ids[filled], search.scores[filled]]
    return pa.table(columns, schema=schema)
