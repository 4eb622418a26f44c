"""Exact top-k inner-product search using the three-phase uniform threshold algorithm (Cao and Wang, PODC 2004).

The dimensions are partitioned round-robin into a few *lists*, so a score is the sum of one partial score per list.

1. Each list returns its top entries. Their full scores give every query a cutoff, which is a lower bound
   on the score of its k-th result.
2. The cutoff is sent to all lists, and each returns the rows that score at least ``cutoff / lists``. A row
   that no list returns cannot reach the cutoff.
3. The cutoff is raised, candidates whose upper bound falls below it are pruned, and the missing partial
   scores of the remaining candidates are fetched.

A task holds one block of queries and one block of rows, for one list. Neither side is collected to the driver.
"""

import math
import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from signalmill.scratch import spool

BLOCK_ROWS = 16_384

# In phase 1 each list returns this multiple of ``k`` entries, because a tight cutoff saves far more work later.
_INITIAL_DEPTH = 10
_MAX_BATCH_SCORES = 2_000_000
_TILE_KEY = ("query_block", "block", "list_no")
_PARTIAL_SCORES_SCHEMA = "query_id long, vec_id long, score long, heard long"
_NO_SCORE = np.iinfo(np.int64).min

# Takes a batch of requests, a block's ids and their partial scores, and returns a mask of the scores to emit.
CandidateSelector = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each valid ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and the integer ``vector``.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Components that
    overflow are clamped to the 64-bit integer range.
    """
    is_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    return embeddings.filter(f"vec_id IS NOT NULL AND {is_finite}").selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
    )


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    lists: int = 2,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs come from :func:`quantize`. A query never matches the row with its own id, and ties go to the
    smaller id. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector.
    A partial score that could make the total overflow 64 bits is clamped to its share of that range.
    """
    # Identical vectors tie, so only k + 1 of them are needed: k results plus the query's own row.
    candidates = _top_n_per_group(
        _deduplicate_vectors(vectors), k + 1, ["vector"], [col("vec_id")]
    ).drop("rank")
    index = _ScoreLists.over(
        _deduplicate_vectors(queries).withColumnRenamed("vec_id", "query_id"),
        candidates,
        lists,
        block_rows,
    )

    depth = _INITIAL_DEPTH * k
    top_per_list = _top_n_per_group(
        index.ask_all(index.queries, partial(_select_top_scores, depth)),
        depth,
        ["query_id", "heard"],
    )
    initial_top_k = spool(
        _top_n_per_group(
            index.completed(spool(_sum_partial_scores(top_per_list))), k
        ).drop("rank")
    )

    requests = index.queries.join(_cutoffs(initial_top_k, k), "query_id")
    partial_sums = spool(
        _sum_partial_scores(
            index.ask_all(requests, partial(_select_by_threshold, lists))
        )
    )

    fully_scored = initial_top_k.unionByName(
        partial_sums.filter(f"bit_count(heard) = {lists}")
    ).distinct()
    # A missing partial score is below (initial cutoff + 1) / lists, so it is at most floor(initial cutoff / lists).
    missing_score_bounds = _cutoffs(initial_top_k, k).selectExpr(
        "query_id", f"(cutoff - pmod(cutoff, {lists})) DIV {lists} AS share"
    )
    final_candidates = partial_sums.join(
        missing_score_bounds.join(_cutoffs(fully_scored, k), "query_id"), "query_id"
    ).filter(
        f"score + ({lists} - bit_count(heard)) * CAST(share AS decimal(20)) >= cutoff"
    )
    final_scores = index.completed(spool(final_candidates.select(partial_sums.columns)))
    return _top_n_per_group(
        final_scores.unionByName(initial_top_k).distinct(), k
    ).select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _ScoreLists:
    """Materialised queries and vectors. In results, ``heard`` is a bitmask of the lists included in ``score``."""

    queries: DataFrame
    vectors: DataFrame
    lists: int
    query_blocks: int
    blocks: int

    @classmethod
    def over(
        cls, queries: DataFrame, vectors: DataFrame, lists: int, block_rows: int
    ) -> "_ScoreLists":
        spooled = [spool(queries), spool(vectors)]
        return cls(
            *spooled,
            lists,
            *(max(1, math.ceil(df.count() / block_rows)) for df in spooled),
        )

    def ask_all(self, requests: DataFrame, selector: CandidateSelector) -> DataFrame:
        """Score each query against every block of every list."""
        return self._ask(
            requests.withColumn("block", _explode_range(self.blocks)).withColumn(
                "list_no", _explode_range(self.lists)
            ),
            selector,
        )

    def completed(self, partial_sums: DataFrame) -> DataFrame:
        """Compute the candidates' full scores, fetching only the partial scores that are missing."""
        requests = (
            partial_sums.withColumn("list_no", _explode_range(self.lists))
            .filter("bit_get(heard, list_no) = 0")
            .groupBy(
                "query_id", "list_no", _block_of("vec_id", self.blocks).alias("block")
            )
            .agg(collect_list("vec_id").alias("wanted"))
        )
        return _sum_partial_scores(
            partial_sums.unionByName(
                self._ask(requests.join(self.queries, "query_id"), _select_requested)
            )
        )

    def _ask(self, requests: DataFrame, selector: CandidateSelector) -> DataFrame:
        subvector = expr(
            f"filter(vector, (x, dimension) -> dimension % {self.lists} = list_no)"
        )
        requests = requests.withColumns(
            {
                "vector": subvector,
                "query_block": _block_of("query_id", self.query_blocks),
            }
        )
        vector_tiles = (
            self.vectors.withColumn("list_no", _explode_range(self.lists))
            .withColumns(
                {"vector": subvector, "block": _block_of("vec_id", self.blocks)}
            )
            .withColumn("query_block", _explode_range(self.query_blocks))
        )
        return (
            requests.groupBy(*_TILE_KEY)
            .cogroup(vector_tiles.groupBy(*_TILE_KEY))
            .applyInArrow(
                _make_block_scorer(selector, self.lists), _PARTIAL_SCORES_SCHEMA
            )
        )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _block_of(column: str, num_blocks: int) -> Column:
    return pmod(xxhash64(column), lit(num_blocks)).cast("int")


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _top_n_per_group(
    df: DataFrame,
    n: int,
    partition_by: list[str] | None = None,
    order_by: list[Column] | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``rank``. Spark also applies the limit before the shuffle."""
    window = Window.partitionBy(partition_by or ["query_id"]).orderBy(
        order_by or [desc("score"), col("vec_id")]
    )
    return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= n)


def _sum_partial_scores(partial_scores: DataFrame) -> DataFrame:
    return partial_scores.groupBy("query_id", "vec_id").agg(
        F.sum("score").alias("score"), bit_or("heard").alias("heard")
    )


def _cutoffs(scored: DataFrame, k: int) -> DataFrame:
    """Return each query's k-th best score and its id. Queries with fewer rows are already complete and are omitted."""
    return (
        _top_n_per_group(scored, k)
        .filter(col("rank") == k)
        .selectExpr("query_id", "score AS cutoff", "vec_id AS cutoff_id")
    )


def _select_top_scores(
    depth: int, requests: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    cutoff_index = max(len(ids) - depth, 0)
    cutoff = np.partition(scores, cutoff_index, axis=1)[:, [cutoff_index]]
    is_above = scores > cutoff
    is_tied = scores == cutoff
    return is_above | is_tied & (
        is_tied.cumsum(axis=1) <= depth - is_above.sum(axis=1, keepdims=True)
    )


def _select_by_threshold(
    lists: int, requests: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    # Ids above cutoff_id lose ties, so must exceed the cutoff. This avoids emitting many ties, e.g. for a zero query.
    min_score = requests["cutoff"].to_numpy()[:, None] + (
        ids > requests["cutoff_id"].to_numpy()[:, None]
    )
    return scores >= -(-min_score // lists)


def _select_requested(
    requests: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    requested_ids = requests["wanted"].combine_chunks()
    mask = np.zeros(scores.shape, bool)
    mask[
        np.repeat(np.arange(len(requested_ids)), requested_ids.value_lengths()),
        np.searchsorted(ids, requested_ids.flatten()),
    ] = True
    return mask


def _make_block_scorer(
    selector: CandidateSelector, lists: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a UDF that scores a request block against a vector block and emits the scores chosen by ``selector``."""

    def score_batches(requests: pa.Table, block: pa.Table) -> Iterator[np.ndarray]:
        ids = block["vec_id"].to_numpy()
        vectors = _to_matrix(block)
        batch_size = max(1, _MAX_BATCH_SCORES // len(ids))
        for start in range(0, len(requests), batch_size):
            batch = requests.slice(start, batch_size)
            query_ids = batch["query_id"].to_numpy()
            scores = _inner_products(
                _to_matrix(batch), vectors, limit=(2**63 - 2) // lists
            )
            scores[query_ids[:, None] == ids] = _NO_SCORE
            row, column = np.nonzero(
                selector(batch, ids, scores) & (scores != _NO_SCORE)
            )
            list_bitmask = np.full(len(row), 1 << batch["list_no"][0].as_py())
            yield np.stack(
                [query_ids[row], ids[column], scores[row, column], list_bitmask]
            )

    def score_block(requests: pa.Table, block: pa.Table) -> pa.Table:
        results = score_batches(requests, block.sort_by("vec_id")) if len(block) else ()
        columns = np.concatenate([np.empty((4, 0), np.int64), *results], axis=1)
        return pa.table(list(columns), names=["query_id", "vec_id", "score", "heard"])

    return score_block


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray, limit: int) -> np.ndarray:
    """Compute exact inner products, clamped to ``limit``. Uses much faster doubles when all sums fit them exactly."""
    num_dims = min(left.shape[1], right.shape[1])
    left = left[:, :num_dims]
    right = right[:, :num_dims]
    left_float = left.astype(np.float64)
    right_float = right.astype(np.float64)
    if (
        num_dims
        * np.abs(left_float).max(initial=0)
        * np.abs(right_float).max(initial=0)
        < 2**52
    ):
        return (left_float @ right_float.T).astype(np.int64)
    products = left @ right.T
    for row, column in np.argwhere(
        np.abs(left_float) @ np.abs(right_float).T > limit / 2
    ):
        exact = sum(map(operator.mul, left[row].tolist(), right[column].tolist()))
        products[row, column] = max(-limit, min(exact, limit))
    return products
