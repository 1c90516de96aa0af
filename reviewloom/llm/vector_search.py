"""Exact maximum inner product search using vector-approximation files (VA-files).

Each dimension is quantized into a few cells, and a vector is approximated by its cell indices
(Weber, Schek and Blott, "A quantitative analysis and performance study for similarity-search
methods in high-dimensional spaces", 1998). Scanning the approximations gives lower and upper bounds
on every score. Exact vectors are then read by descending upper bound (equivalent to ascending lower
bound on distance) until no remaining vector can enter the top k.

Vectors are hash-partitioned into files and queries into blocks, both of bounded size. Each
(block, file) pair is searched in its own task, which emits at most k rows per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.llm.arrays import Ragged, concat_ranges
from reviewloom.llm.frames import arrow_schema
from reviewloom.sources.scratch import materialize

SCALE = 64
CELL_BITS = 5

FILE_VECTORS = 8192
BLOCK_QUERIES = 1024

_MAX_SQUARED_LENGTH = 2.0**62
_QUERIES_PER_SCAN = 64
_ROUNDING_TOLERANCE = 1e-12
"""Widens the score bounds enough to cover floating-point rounding error."""

_INDEX_SCHEMA = (
    "file long, vec_ids array<long>, dimensions int, cell_bits int,"
    " lowest binary, highest binary, cells binary, value_bytes int, vectors binary"
)


def quantize_embeddings(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return each `vec_id` with its `embedding` quantized to a `vector` of `floor(scale * x)`.

    Drops rows with a null id or embedding, a null or non-finite component, or a norm large enough
    that a score could overflow 64 bits.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    is_valid = F.col("vec_id").isNotNull() & (squared_norm <= _MAX_SQUARED_LENGTH)
    vector = F.transform(scaled, lambda x: F.floor(x))
    return embeddings.where(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def build_index(
    vectors: DataFrame, cell_bits: int = CELL_BITS, file_vectors: int = FILE_VECTORS
) -> DataFrame:
    """Build a Parquet-compatible index, one row per VA-file, from `quantize_embeddings` output."""
    if not 0 <= cell_bits <= 8:
        raise ValueError(f"A cell's number must fit a byte: {cell_bits} bits.")
    schema = arrow_schema(_INDEX_SCHEMA)

    def build_file(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        file = ApproximationFile.of(
            table["vec_id"].to_numpy(), _to_padded_matrix(table["vector"]), cell_bits
        )
        return pa.Table.from_pylist(
            [{"file": table["file"][0].as_py(), **file.to_row()}], schema
        )

    num_files = max(math.ceil(vectors.count() / file_vectors), 1)
    bucketed = vectors.select(
        "vec_id", "vector", _assign_bucket(num_files).alias("file")
    )
    return bucketed.groupBy("file").applyInArrow(build_file, _INDEX_SCHEMA)


def top_inner_products(
    queries: DataFrame, index: DataFrame, k: int, queries_per_block: int = BLOCK_QUERIES
) -> DataFrame:
    """Return up to `k` top-scoring indexed vectors for each query from `quantize_embeddings`.

    Output columns are `query_id`, `rank` (1-based), `vec_id` and `score`. Ties go to the smaller
    `vec_id`, and a query never matches its own id. Shorter vectors are zero-padded. Duplicates in
    the index are each returned; queries are deduplicated, and those sharing an id share a ranking.
    """
    if k < 1:
        raise ValueError(f"At least one result must be asked for: {k}.")
    ddl = "query_id long, vec_id long, score long"
    schema = arrow_schema(ddl)

    def search_block(block: pa.Table, files: pa.Table) -> pa.Table:
        if not len(block) or not len(files):
            return schema.empty_table()
        file = ApproximationFile.from_row(files.to_pylist()[0])
        matches = file.search(
            block["vec_id"].to_numpy(), _to_padded_matrix(block["vector"]), k
        )
        return pa.table(
            [matches.query_ids, matches.vec_ids, matches.scores], schema=schema
        )

    index = materialize(index)
    queries = materialize(queries.select("vec_id", "vector").distinct())
    num_files = (index.agg(F.max("file")).first()[0] or 0) + 1
    num_blocks = max(math.ceil(queries.count() / queries_per_block), 1)
    replicated_queries = queries.withColumn(
        "block", _assign_bucket(num_blocks)
    ).withColumn("file", _explode_buckets(num_files))
    replicated_index = index.withColumn("block", _explode_buckets(num_blocks))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        replicated_queries.groupBy("block", "file")
        .cogroup(replicated_index.groupBy("block", "file"))
        .applyInArrow(search_block, ddl)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )


@dataclass(frozen=True)
class Matches:
    """Top matches in one file for a batch of queries, and the number of exact vectors read."""

    query_ids: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray
    vectors_read: int


@dataclass(frozen=True)
class ApproximationFile:
    """Vectors sorted by `vec_id`, their cell indices, and min/max values per dimension and cell."""

    vec_ids: np.ndarray
    vectors: np.ndarray
    cells: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(
        cls, vec_ids: np.ndarray, vectors: np.ndarray, cell_bits: int
    ) -> "ApproximationFile":
        """Build a VA-file from a matrix with one vector per row."""
        shape = (vectors.shape[1], 2**cell_bits)
        cells = np.empty(vectors.shape, np.uint8)
        cell_min = np.full(shape, np.inf)
        cell_max = np.full(shape, -np.inf)
        for dimension, values in enumerate(vectors.T.astype(np.float64)):
            # Average equal-frequency binning, whose outer cells are wide, with equal-width binning.
            by_rank = np.searchsorted(np.sort(values), values) / len(values)
            by_value = (values - values.min()) / (np.ptp(values) + 1)
            cell = ((by_rank + by_value) / 2 * 2**cell_bits).astype(np.uint8)
            cells[:, dimension] = cell
            np.minimum.at(cell_min[dimension], cell, values)
            np.maximum.at(cell_max[dimension], cell, values)
        return cls(vec_ids, vectors, cells, cell_min, cell_max)

    def to_row(self) -> dict:
        """Serialize to an index row, storing vectors in the narrowest integer type that fits."""
        value_bytes = np.min_scalar_type(
            -1 - np.abs(self.vectors).max(initial=0)
        ).itemsize
        return {
            "vec_ids": self.vec_ids,
            "dimensions": self.vectors.shape[1],
            "cell_bits": self.lowest.shape[1].bit_length() - 1,
            "lowest": self.lowest.astype("<f8").tobytes(),
            "highest": self.highest.astype("<f8").tobytes(),
            "cells": self.cells.tobytes(),
            "value_bytes": value_bytes,
            "vectors": self.vectors.astype(f"<i{value_bytes}").tobytes(),
        }

    @classmethod
    def from_row(cls, row: dict) -> "ApproximationFile":
        """Deserialize a VA-file from an index row."""
        vectors_shape = (len(row["vec_ids"]), row["dimensions"])
        bounds_shape = (row["dimensions"], 2 ** row["cell_bits"])
        return cls(
            np.array(row["vec_ids"], np.int64),
            np.frombuffer(row["vectors"], f"<i{row['value_bytes']}").reshape(
                vectors_shape
            ),
            np.frombuffer(row["cells"], np.uint8).reshape(vectors_shape),
            np.frombuffer(row["lowest"], "<f8").reshape(bounds_shape),
            np.frombuffer(row["highest"], "<f8").reshape(bounds_shape),
        )

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Matches:
        """Return the top `k` vectors for each row of the query matrix."""
        num_dims = min(queries.shape[1], self.vectors.shape[1])
        cell_indices = (np.arange(num_dims), self.cells[:, :num_dims])
        low = self.lowest[cell_indices].T
        high = self.highest[cell_indices].T
        centre = (low + high) / 2
        radius = (high - low) / 2 + _ROUNDING_TOLERANCE * (abs(low) + abs(high))

        results = []
        for start in range(0, len(queries), _QUERIES_PER_SCAN):
            batch = queries[start : start + _QUERIES_PER_SCAN, :num_dims]
            estimate = batch @ centre
            margin = abs(batch) @ radius
            for query_args in zip(
                query_ids[start:], batch, estimate - margin, estimate + margin
            ):
                results.append(self._refine(*query_args, k))
        rows, scores, read_counts = zip(*results, strict=True)
        return Matches(
            np.repeat(query_ids, [*map(len, rows)]),
            self.vec_ids[np.concatenate(rows)],
            np.concatenate(scores),
            sum(read_counts),
        )

    def _refine(
        self,
        query_id: int,
        query: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Prune by score bounds and return the top `k` rows, their scores and the read count."""
        is_not_self = self.vec_ids != query_id
        eligible_bounds = lower_bounds[is_not_self]
        threshold = (
            np.partition(eligible_bounds, -k)[-k]
            if len(eligible_bounds) >= k
            else -np.inf
        )
        candidates = np.flatnonzero(is_not_self & (upper_bounds >= threshold))
        candidates = candidates[np.argsort(-upper_bounds[candidates])]

        rows = candidates[:0]
        scores = np.zeros(0, np.int64)
        num_read = 0
        while num_read < len(candidates) and (
            len(rows) < k or upper_bounds[candidates[num_read]] >= scores[-1]
        ):
            batch = candidates[num_read : num_read + max(k, num_read // 2)]
            rows = np.concatenate([rows, batch])
            scores = np.concatenate([scores, self.vectors[batch, : len(query)] @ query])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            num_read = num_read + len(batch)
        return rows, scores, num_read


def _to_padded_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert integer lists to a zero-padded matrix with one row per list."""
    vectors = Ragged.from_arrow(lists.combine_chunks())
    matrix = np.zeros((len(vectors), vectors.counts.max()), np.int64)
    matrix[vectors.rows, concat_ranges(0, vectors.counts)] = vectors.values
    return matrix


def _assign_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_buckets - 1)))
