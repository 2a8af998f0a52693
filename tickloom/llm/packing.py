"""Sequence packing: split tokenized documents into pieces, assign them to training sequences and concatenate them."""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.corpus import (
    arrow_schema,
    limit_arrow_batch_size,
    doc_id,
    broadcast_record,
    slices,
    sanitize_text,
)
from tickloom.llm.patterns import Pattern, plan_patterns
from tickloom.llm.runs import (
    lengths_to_offsets,
    to_binary_array,
    offsets_to_run_ids,
    concat_ranges,
)
from tickloom.llm.tokens import WordEncoder, tokenizer_file
from tickloom.session import materialize
from tickloom.settings import get_shuffle_partitions

DEFAULT_SEQUENCE_LENGTH = 2048

# Each distinct word is encoded once per slice, so larger slices benefit more from deduplication.
_SLICE_BYTES = 8 * 2**20
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def split_into_pieces(
    docs: DataFrame,
    tokenizer: str = "byte_bpe_50k.json",
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it only if it exceeds ``capacity`` tokens.

    Each piece has ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Only a document's first piece can be shorter than ``capacity``.

    Null or empty text produces only the EOS token. Each row is treated as a separate document, even if its id is
    duplicated or null. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    tokenizer_json = Path(tokenizer_file(tokenizer)).read_text(encoding="utf-8")
    WordEncoder.check(tokenizer_json)
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = arrow_schema(_PIECES_SCHEMA)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or WordEncoder(tokenizer_bc.value)
            for row_slice in slices(batch["text"], _SLICE_BYTES):
                yield pa.record_batch(
                    _split_batch(batch[row_slice], encoder, capacity, eos_token_id),
                    schema,
                )
        # Python workers are reused across jobs, so release the memory held by the vocabulary and word buffers.
        del encoder
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return docs.select(doc_id(), sanitize_text()).mapInArrow(
        tokenize_and_split, _PIECES_SCHEMA
    )


def _split_batch(
    docs: pa.RecordBatch, encoder: WordEncoder, capacity: int, eos_token_id: int
) -> list:
    ids, offsets = encoder.encode(docs["text"])
    ids = np.insert(ids, offsets[1:], eos_token_id).astype("<u4", copy=False)
    doc_lengths = np.diff(offsets) + 1
    n_pieces = -(-doc_lengths // capacity)
    doc_idx = offsets_to_run_ids(lengths_to_offsets(n_pieces))
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    end = doc_lengths[doc_idx] - capacity * (n_pieces[doc_idx] - 1 - piece_idx)
    start = np.maximum(end - capacity, 0)
    return [
        docs["doc_id"].take(doc_idx),
        piece_idx,
        start,
        end - start,
        to_binary_array(ids, 4 * lengths_to_offsets(end - start)),
    ]


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Bin-pack ``pieces`` contiguously into sequences, adding ``sequence_id`` and ``offset`` columns.

    Only the ``length`` histogram is collected to the driver. Packing patterns are fitted to it, and the n-th piece of
    each length is assigned the n-th slot of that length. Every row, including duplicates, gets its own slot.
    Raises ValueError if a length is null or outside 1 to ``capacity``. Existing ``sequence_id`` and ``offset`` columns
    are overwritten, and all others are preserved. Empty input returns an empty DataFrame.
    """
    spark = pieces.sparkSession
    rows = pieces.select(
        F.struct("*").alias("row"),
        "length",
        F.monotonically_increasing_id().alias("row_nb"),
    )
    rows = materialize(rows).withColumn(
        "lane", F.pmod(F.hash("row_nb"), F.lit(get_shuffle_partitions(spark)))
    )
    lane_counts = materialize(rows.groupBy("length", "lane").count())
    get_slots = broadcast_record(
        spark,
        _Slots.of(
            plan_patterns(_collect_length_histogram(lane_counts, capacity)), capacity
        ),
    )

    # Salt the ranking window with the lane column to spread skewed lengths across tasks.
    lane_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    ranked = rows.join(
        lane_counts.select("length", "lane", lane_offset.alias("earlier")),
        ["length", "lane"],
    )
    rank_in_lane = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("row_nb")
    )
    ranked = ranked.select(
        "row", "length", (F.col("earlier") + rank_in_lane - 1).alias("rank")
    )

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def find_slots(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            get_slots().find(lengths.to_numpy(), ranks.to_numpy()),
            ["sequence_id", "offset"],
        )

    assigned_pieces = ranked.select("row", find_slots("length", "rank").alias("slot"))
    row = (
        F.col("row")
        .withField("sequence_id", F.col("slot.sequence_id"))
        .withField("offset", F.col("slot.offset"))
    )
    return assigned_pieces.select(row.alias("row")).select("row.*")


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _collect_length_histogram(lane_counts: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    for length, count in lane_counts.groupBy(length).sum("count").collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


class _Slots(NamedTuple):
    """Index of a packing plan's slots, ordered by length. A run is one position in a pattern across all its repeats."""

    first_of_length: np.ndarray
    run_starts: np.ndarray
    run_sequences: np.ndarray
    run_offsets: np.ndarray

    @classmethod
    def of(cls, patterns: list[Pattern], capacity: int) -> "_Slots":
        lengths = np.array(
            [length for pattern in patterns for length in pattern.lengths], np.int64
        )
        repeats = np.array([pattern.repeats for pattern in patterns], np.int64)
        pattern_offsets = lengths_to_offsets(
            [len(pattern.lengths) for pattern in patterns]
        )
        pattern_idx = offsets_to_run_ids(pattern_offsets)
        token_offsets = lengths_to_offsets(lengths)
        run_offsets = token_offsets[:-1] - token_offsets[pattern_offsets[pattern_idx]]
        order = np.argsort(lengths, kind="stable")
        run_starts = lengths_to_offsets(repeats[pattern_idx[order]])
        first_of_length = run_starts[
            lengths[order].searchsorted(np.arange(capacity + 1))
        ]
        return cls(
            first_of_length,
            run_starts,
            lengths_to_offsets(repeats)[pattern_idx[order]],
            run_offsets[order],
        )

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> list[np.ndarray]:
        """Look up the sequence id and offset of each slot by its length and its rank within that length."""
        slot_idx = self.first_of_length[lengths] + ranks
        run_idx = self.run_starts.searchsorted(slot_idx, side="right") - 1
        return [
            self.run_sequences[run_idx] + slot_idx - self.run_starts[run_idx],
            self.run_offsets[run_idx],
        ]
