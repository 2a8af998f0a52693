"""Exact top-k search by inner product, over buckets of vectors with similar norms."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.corpus import arrow_schema
from tickloom.llm.norm_bucket import NormBucket
from tickloom.session import materialize

# Norms within one level differ by at most this factor.
_LEVEL_RATIO = 1.1
_MAX_NORM = 3e9
_MIN_SCORE = -(2**63)
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


class _NormBand(NamedTuple):
    """Norm levels from ``least_level`` up to the previous band, hashed into ``buckets`` starting at ``first_bucket``."""

    least_level: int
    max_norm: float
    first_bucket: int
    buckets: int


def quantize(embedding: Column, scale: float = 64) -> Column:
    """Quantize each component to floor(``scale`` * x). Non-finite or out-of-range components become null."""
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) <= _MAX_NORM, F.floor(x)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    bucket_rows: int = 16384,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the exact top ``k`` vectors by inner product for each query, excluding the query's own id.

    Both inputs need ``vec_id`` and an integer ``vector``. The result has ``query_id``, ``rank`` (one-based), ``vec_id``
    and ``score``; ties go to the smaller id. Each task holds about ``bucket_rows`` vectors and ``block_rows`` queries.

    The highest-norm bucket is searched first to get a lower bound on each query's k-th score.
    Buckets whose maximum norm is too small to reach that bound are then pruned.

    Rows with a null id, vector or component are dropped, as are vectors whose products could overflow 64 bits. Rows are
    deduplicated by id, keeping the lexicographically greatest vector. Vectors with fewer dimensions, including empty
    ones, are zero-padded. A query with fewer than ``k`` candidates returns all of them. Other columns are ignored.
    The result is empty if either input is empty.
    """
    queries = materialize(_prepare_vectors(queries))
    vectors = materialize(_prepare_vectors(vectors))
    bands = _plan_norm_bands(vectors, bucket_rows)
    n_blocks = max(math.ceil(queries.count() / block_rows), 1)
    level = F.col("level")
    id_hash = F.xxhash64("vec_id")
    bucket_exprs = [
        F.when(
            level >= band.least_level,
            band.first_bucket + F.pmod(id_hash, F.lit(band.buckets)),
        )
        for band in bands
    ]
    vectors = vectors.select(
        "vec_id", "vector", F.coalesce(*bucket_exprs).cast("int").alias("bucket")
    )

    seed_queries = queries.withColumns({"floor": F.lit(_MIN_SCORE), "bucket": F.lit(0)})
    seed_matches = materialize(
        _search_buckets(seed_queries, vectors.filter("bucket = 0"), n_blocks, k)
    )
    kth_score = F.when(F.count("*") == k, F.min("score"))
    min_scores = seed_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
        kth_score.alias("floor")
    )
    queries = queries.join(min_scores, "vec_id", "left").fillna(_MIN_SCORE, "floor")
    last_bucket_exprs = [
        F.when(
            F.col("norm") * band.max_norm * (1 + 1e-9) >= F.col("floor"),
            band.first_bucket + band.buckets - 1,
        )
        for band in reversed(bands)
    ]
    probes = queries.withColumn(
        "bucket", F.explode(F.sequence(F.lit(0), F.coalesce(*last_bucket_exprs)))
    )
    matches = seed_matches.unionByName(
        _search_buckets(
            probes.filter("bucket > 0"), vectors.filter("bucket > 0"), n_blocks, k
        )
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid rows, deduplicate by id, and add each vector's ``norm`` and log-scale norm ``level``."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    df = df.filter(F.col("vec_id").isNotNull() & (norm <= _MAX_NORM))
    df = (
        df.groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("norm", norm)
    )
    return df.withColumn("level", F.floor(F.log(_LEVEL_RATIO, F.col("norm") + 1)))


def _plan_norm_bands(vectors: DataFrame, bucket_rows: int) -> list[_NormBand]:
    """Merge small levels and split large ones, by descending norm. At most a few hundred levels are collected."""
    levels = sorted(
        vectors.groupBy("level").agg(F.max("norm"), F.count("*")).collect(),
        reverse=True,
    ) or [(0, 0.0, 1)]
    bands = []
    next_bucket = 0
    n_rows = 0
    max_norm = 0.0
    for level, norm, count in levels:
        n_rows = n_rows + count
        max_norm = max(max_norm, norm)
        if 4 * n_rows >= bucket_rows or level == levels[-1][0]:
            bands.append(
                _NormBand(level, max_norm, next_bucket, math.ceil(n_rows / bucket_rows))
            )
            next_bucket = next_bucket + bands[-1].buckets
            n_rows = 0
            max_norm = 0.0
    return bands


def _search_buckets(
    queries: DataFrame, vectors: DataFrame, n_blocks: int, k: int
) -> DataFrame:
    """Return each query's top ``k`` matches in every ``bucket`` it probes, processing one query block at a time."""
    schema = arrow_schema(_MATCHES_SCHEMA)

    def search_block(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(vector_table):
            return schema.empty_table()
        matrix = _to_padded_matrix(
            pa.concat_arrays(
                [*query_table["query"].chunks, *vector_table["vector"].chunks]
            )
        )
        bucket = NormBucket(
            vector_table["vec_id"].to_numpy(), matrix[len(query_table) :]
        )
        matches = bucket.search(
            query_table["query_id"].to_numpy(),
            matrix[: len(query_table)],
            query_table["floor"].to_numpy(),
            k,
        )
        return pa.table(
            [np.concatenate(column) for column in zip(*matches)], schema=schema
        )

    query_df = queries.select(
        "bucket", F.pmod(F.hash("vec_id"), F.lit(n_blocks)), "vec_id", "vector", "floor"
    )
    query_df = query_df.toDF("bucket", "block", "query_id", "query", "floor")
    vector_df = vectors.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    return (
        query_df.groupBy("bucket", "block")
        .cogroup(vector_df.groupBy("bucket", "block"))
        .applyInArrow(search_block, _MATCHES_SCHEMA)
    )


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
