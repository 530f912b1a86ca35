"""Approximate maximum inner product search using query-aware collision counting.

Vectors are projected onto random lines and sorted along each. A query defines a window around its
own projection on every line, and vectors that fall in enough windows are scored exactly. The same
sorted arrays are searched with wider windows until enough verified vectors lie within the search
radius (Huang et al., "Query-Aware Locality-Sensitive Hashing", 2015).
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from starloom.llm.tasks import stored

# Window half-width as a multiple of the search radius. Radii are distances on the unit sphere.
_REACH = 1.5
_FIRST_RADIUS = 0.5
_RADIUS_GROWTH = 2.0
_DIAMETER = 2.0
# Pages per sorted array. Windows are aligned to page boundaries, so a position fits in one byte.
_PAGES = 255
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    projections: int = 128,
    miss_probability: float = 0.02,
    shard_size: int = 8192,
    block_size: int = 1024,
) -> DataFrame:
    """Return each query's top `count` neighbours: `query_id`, `rank`, `vec_id` and exact `score`.

    Both inputs need `vec_id` and `embedding` columns. Self-matches are excluded, ties go to the
    smaller id, and a query with fewer than `count` candidates returns them all. A true neighbour is
    missed with a probability of at most about `miss_probability`; more `projections` leave fewer
    candidates to verify.

    Rows are dropped if the id is null, or if the vector is null, zero or has a null, infinite or
    NaN component. Duplicate ids keep only the lexicographically smallest vector. Only vectors of
    the same dimension are compared.

    Each task indexes about `shard_size` vectors and runs about `block_size` queries against them.
    """
    vectors = stored(_clean_vectors(vectors), "vectors")
    queries = stored(_clean_vectors(queries), "queries")
    num_shards = vectors.count() // shard_size + 1
    num_blocks = queries.count() // block_size + 1

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [_RESULT_SCHEMA.empty_table()]
        if shard.num_rows and block.num_rows:
            index = CollisionIndex(
                *_to_sorted_matrix(shard), projections, miss_probability
            )
            results.append(index.search(*_to_sorted_matrix(block), count))
        return pa.concat_tables(results)

    group_keys = ["dimension", "shard", "block"]
    vector_groups = _replicate_over_grid(
        vectors, "shard", num_shards, "block", num_blocks
    ).groupBy(*group_keys)
    query_groups = _replicate_over_grid(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy(*group_keys)
    candidates = vector_groups.cogroup(query_groups).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= count)


class CollisionIndex:
    """An index of sorted random projections of a set of vectors.

    Vectors are scaled into the unit ball and augmented with one extra coordinate that puts them on
    the unit sphere, where a larger inner product with a query means a smaller distance from it.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        projections: int,
        miss_probability: float,
    ) -> None:
        self.ids, self.vectors = ids, vectors
        self.verified = 0
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self._scale = norms.max()
        augmented = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        self._lines = np.random.default_rng(0).standard_normal(
            (projections, augmented.shape[1])
        )
        projected = self._lines @ augmented.T
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        self._pages, *self._scratch = np.empty((3, *order.shape), np.uint8)
        np.put_along_axis(
            self._pages, order, np.arange(len(ids)) * _PAGES // len(ids), axis=1
        )

        # The collision count of a vector at exactly the search radius is binomially distributed.
        p_collision = 2 * NormalDist().cdf(_REACH) - 1
        stddev = math.sqrt(projections * p_collision * (1 - p_collision))
        self._threshold = math.ceil(
            NormalDist(projections * p_collision, stddev).inv_cdf(miss_probability)
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, count: int
    ) -> pa.Table:
        """Return the top `count` vectors found for each query, excluding the query's own id."""
        norms = np.hypot.reduce(queries, axis=1, initial=0)
        centres = self._lines[:, :-1] @ (queries.T / norms)
        unseen = self.ids != query_ids[:, None]
        top_k = [(self.ids[:0], np.empty(0))] * len(queries)
        pending = np.arange(len(queries))
        radii = np.full(len(queries), _FIRST_RADIUS)
        while len(pending):
            start_pages, widths = self._windows(centres[:, pending], radii)
            required_radii = np.full(len(pending), _DIAMETER)
            for i, query in enumerate(pending):
                rows = np.flatnonzero(
                    self._collide(start_pages[i], widths[i]) & unseen[query]
                )
                unseen[query, rows] = False
                _, scores = top_k[query] = self._verify(
                    queries[query], rows, *top_k[query], count
                )
                if len(scores) == count:
                    cosine = scores[-1] / self._scale / norms[query]
                    required_radii[i] = min(
                        _DIAMETER, math.sqrt(max(0, 2 - 2 * cosine))
                    )
            active = required_radii > radii
            pending = pending[active]
            radii = np.minimum(radii * _RADIUS_GROWTH, required_radii)[active]

        ids, scores = zip(*top_k)
        repeated_query_ids = query_ids.repeat(
            [len(neighbour_ids) for neighbour_ids in ids]
        )
        return pa.table(
            [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)],
            schema=_RESULT_SCHEMA,
        )

    def _windows(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window's start page and page count for each query and projection."""
        half_width = np.where(radii < _DIAMETER, _REACH * radii, np.inf)
        edges = [
            np.searchsorted(projection, [centre - half_width, centre + half_width])
            for projection, centre in zip(self._sorted, centres)
        ]
        low, high = np.stack(edges, axis=-1) * _PAGES
        start_pages = low // len(self.ids)
        end_pages = -(-high // len(self.ids))
        return start_pages.astype(np.uint8), (end_pages - start_pages).astype(np.uint8)

    def _collide(self, start_pages: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """Return a mask of the vectors whose collision count meets the threshold.

        Unsigned subtraction wraps pages before a window around to offsets past its end.
        """
        offsets, in_window = self._scratch
        np.subtract(self._pages, start_pages[:, None], out=offsets)
        np.less(offsets, widths[:, None], out=in_window.view(bool))
        return (
            in_window.sum(axis=0, dtype=np.min_scalar_type(len(in_window)))
            >= self._threshold
        )

    def _verify(
        self,
        query: np.ndarray,
        rows: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        count: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score `rows`, merge them with the current `ids` and `scores`, and keep the top `count`."""
        self.verified += len(rows)
        # Unlike a matrix product, this gives equal vectors exactly equal scores.
        scores = np.append(
            scores, np.einsum("ij,j->i", self.vectors.take(rows, axis=0), query)
        )
        ids = np.append(ids, self.ids[rows])
        if len(ids) > count:
            meets_cutoff = scores >= np.partition(scores, -count)[-count]
            ids = ids[meets_cutoff]
            scores = scores[meets_cutoff]
        order = np.lexsort((ids, -scores))[:count]
        return ids[order], scores[order]


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr("CAST(vec_id AS long)", "CAST(embedding AS array<double>)")
    valid = typed.filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('Infinity'))"
    )
    return valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _replicate_over_grid(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash each row into a bucket along one grid axis and replicate it along the other."""
    return df.select(
        "vec_id",
        "embedding",
        size("embedding").alias("dimension"),
        pmod(F.hash("vec_id"), lit(num_buckets)).alias(bucket_col),
        explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
    )


def _to_sorted_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and their vectors, sorted by id so results do not depend on shuffle order."""
    table = table.sort_by("vec_id")
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.reshape(table.num_rows, -1)
