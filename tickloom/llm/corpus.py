"""Shared operator utilities for size-bounded text batching, document keys and training data sampling.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Both may contain duplicates and nulls.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.operators.spreading import LookupTable

Record = TypeVar("Record", bound=tuple)

SLICE_BYTES = 2**20
DOC_KEY = "doc_key struct<doc_id: bigint, text_hash: bigint>"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured, since a task holds several copies of each batch."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def doc_key() -> Column:
    """Build a join key that handles null and duplicate ids. Only rows with the same id and text share a key."""
    return F.struct(
        doc_id(), F.xxhash64(F.col("text").cast("string")).alias("text_hash")
    ).alias("doc_key")


def nest_rows_with_key(docs: DataFrame) -> DataFrame:
    """Select ``doc_key`` and nest the original columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(doc_key(), F.struct("*").alias("row"))


def exclude_doc_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``keys`` on ``doc_key``, returning the remaining rows unchanged."""
    return (
        LookupTable(keys.select("doc_key").distinct(), ["doc_key"])
        .join(nest_rows_with_key(docs), "anti")
        .select("row.*")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the document id hashes to ``fold`` out of ``num_folds``. Null ids belong to no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Group whole ``texts`` into slices of about ``slice_bytes`` to limit memory use regardless of batch size."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.unique(np.cumsum(sizes) // slice_bytes, return_index=True)[1].tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL ``schema`` string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns the columns of ``schema``, to ``df`` in slices bounded by ``text`` size."""
    limit_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"], slice_bytes):
                yield pa.record_batch(
                    list(func(batch[row_slice])), schema=output_schema
                )

    return df.mapInArrow(process_batches, schema)


def broadcast_record(spark: SparkSession, record: Record) -> Callable[[], Record]:
    """Broadcast a named tuple of bounded size and return a getter that tasks can call without importing its class."""
    record_type = type(record)
    fields = spark.sparkContext.broadcast(tuple(record))
    return lambda: record_type(*fields.value)


def sample_per_label(examples: DataFrame, size: int) -> DataFrame:
    """Sample about ``size`` distinct, untruncated texts per ``label``: at least one, and all if there are fewer.

    Sampling is based on the text hash, ``draw``, so it is independent of ids, row order and duplicates.
    """
    hashed = examples.select(
        "label", "text", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw")
    )
    cutoff = F.greatest(
        2.0**63 * size / F.count_distinct("draw"), F.min("draw").cast("double")
    )
    label_cutoffs = LookupTable(
        hashed.groupBy("label").agg(cutoff.alias("cutoff")), ["label"]
    )
    return (
        label_cutoffs.join(hashed)
        .where("draw <= cutoff")
        .drop("cutoff")
        .dropDuplicates(["label", "draw"])
    )
