"""Tests comparing norm-bucketed top-k search with brute-force inner products."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpora import create_corpus_df, run_sql, add_conflicting_columns
from tickloom.llm import norm_bucket
from tickloom.llm.norm_bucket import NormBucket
from tickloom.llm.queries import best_inner_products
from tickloom.llm.queries_sql import BEST_INNER_PRODUCTS
from tickloom.llm.top_k import quantize, top_inner_products

SCHEMA = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})


def brute_force_top_k(queries, vectors, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def run_top_k_search(spark, queries, vectors, k, **size_options):
    input_dfs = (
        add_conflicting_columns(create_corpus_df(spark, rows, SCHEMA))
        for rows in (queries, vectors)
    )
    return sorted(
        map(tuple, top_inner_products(*input_dfs, k, **size_options).collect())
    )


def test_handles_skewed_norms_duplicates_and_zero_vectors_across_buckets_and_blocks(
    spark,
):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(900, 6)) * np.exp(rng.normal(3, 1, (900, 1)))).astype(
        int
    )
    matrix[::3], matrix[1::50] = [300, -200, 0, 5, 5, 5], 0
    vectors = list(zip(rng.permutation(900).tolist(), matrix.tolist()))
    queries = vectors[:100]
    assert run_top_k_search(
        spark, queries, vectors, 7, bucket_rows=60, block_rows=40
    ) == brute_force_top_k(queries, vectors, 7)


def test_drops_invalid_rows_and_deduplicates_ids(spark):
    valid_rows = [
        (1, [3, 4]),
        (2, [-3]),
        (3, []),
        (4, [9, 1, 7]),
        (5, [2**30 + 1, 1]),
        (6, [2**30 + 1, 2]),
    ]
    dirty_rows = [
        (None, [9, 9]),
        (7, None),
        (8, [1, None]),
        (9, [2**40, 1]),
        (1, [3, 4]),
        (4, [1, 1, 1]),
    ]
    assert run_top_k_search(
        spark, valid_rows + dirty_rows, valid_rows + dirty_rows, 20
    ) == brute_force_top_k(valid_rows, valid_rows, 20)


@pytest.mark.parametrize(
    "queries, vectors", [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_returns_no_rows_without_queries_or_candidates(spark, queries, vectors):
    assert run_top_k_search(spark, queries, vectors, 3) == []


@pytest.mark.parametrize("spread_of_norms", [0.0, 1.5])
def test_coordinate_or_norm_pruning_skips_most_products_without_losing_recall(
    monkeypatch, spread_of_norms
):
    rng = np.random.default_rng(2)
    directions = np.eye(100)[rng.integers(100, size=4000)] + rng.normal(
        0, 0.01, (4000, 100)
    )
    directions += spread_of_norms
    matrix = (directions * np.exp(rng.normal(7, spread_of_norms, (4000, 1)))).astype(
        np.int64
    )
    scores = matrix[:50] @ matrix.T
    thresholds = np.sort(scores)[:, -8]
    verified_counts = []
    original_best = norm_bucket._best
    monkeypatch.setattr(
        norm_bucket,
        "_best",
        lambda *args: verified_counts.append(args[2].size) or original_best(*args),
    )
    results = NormBucket(np.arange(4000), matrix).search(
        -1 - np.arange(50), matrix[:50], thresholds, 5
    )
    pairs = {
        (-1 - query_id, vec_id)
        for query_ids, vec_ids, _ in results
        for query_id, vec_id in zip(query_ids, vec_ids)
    }
    assert pairs == {
        (i, vec_id)
        for i in range(50)
        for vec_id in np.argsort(-scores[i], kind="stable")[:5]
    }
    assert sum(verified_counts) < 0.05 * scores.size


def test_quantize_rounds_down_and_returns_null_for_non_finite_or_out_of_range_values(
    spark,
):
    components = F.lit([0.5, -0.001, float("nan"), float("inf"), 1e30]).cast(
        "array<float>"
    )
    assert spark.range(1).select(quantize(components)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
    ]


def test_query_matches_reference_sql(spark, large_dir):
    expected = run_sql(BEST_INNER_PRODUCTS, large_dir, "embeddings")
    assert_same_rows(best_inner_products(spark, large_dir).toArrow(), expected)
