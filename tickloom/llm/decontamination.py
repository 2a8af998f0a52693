"""Find benchmark passages in documents with a prefix-filtered set join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each window of a benchmark item is a set of shingles. A document that contains the window contains all of them, so
the first shingle under any ordering is a sufficient prefix. Shingles are ordered by ascending corpus frequency to
minimize the size of the prefix join.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.bloom import BloomFilter
from tickloom.llm.corpus import (
    DOC_KEY,
    doc_key,
    map_slices,
    broadcast_record,
    sanitize_text,
    exclude_doc_keys,
)
from tickloom.llm.runs import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_run_ids,
    concat_ranges,
)
from tickloom.llm.words import NOT_ALPHANUMERIC, Words, shingle_hashes, split_words
from tickloom.operators.spreading import LookupTable
from tickloom.session import materialize

_CHUNK_WORDS = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 4,
) -> DataFrame:
    """Find where ``docs`` contain ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``).

    Text is split into words on ASCII punctuation, whitespace and control characters, and A to Z are lowercased. An item
    shorter than ``window_words`` forms a single window. Matches are verified against the actual words, so
    ``shingle_words`` affects only performance.

    Returns one row per row of ``docs``: ``doc_id``, ``doc_key``, ``n_words``, ``n_hit`` (words in a matching window),
    ``spans`` (contiguous ranges of those words, as ``start`` and exclusive ``end``) and the sorted ``item_ids``.

    In both inputs, null and empty texts have no words and long texts are not truncated. Duplicate documents get
    identical results; duplicate items count once. An item with a null id still matches but is omitted from
    ``item_ids``. Other columns are ignored. An empty benchmark matches nothing, and empty ``docs`` produce no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(doc_key(), sanitize_text())
    windows = materialize(
        _build_benchmark_windows(benchmark, window_words, shingle_words)
    )
    sizes = [
        size
        for (size,) in windows.select(F.least(F.size("words"), F.lit(shingle_words)))
        .distinct()
        .collect()
    ]
    shingles = windows.select(
        "item_id", "words", F.posexplode("shingles").alias("offset", "shingle")
    )

    frequencies = _count_shingle_frequencies(
        texts, sizes, broadcast_record(spark, BloomFilter.of(shingles, "shingle"))
    )
    with_frequency = (
        LookupTable(frequencies, ["shingle"])
        .join(shingles, "left")
        .fillna(0, "frequency")
    )
    prefixes = with_frequency.groupBy("item_id", "words").agg(
        F.min(F.struct("frequency", "shingle", "offset")).alias("rarest")
    )
    prefixes = LookupTable(
        prefixes.select("item_id", "words", "rarest.*").filter("frequency > 0"),
        ["shingle"],
    )

    chunks = _build_probes(
        texts,
        sizes,
        broadcast_record(spark, BloomFilter.of(prefixes.table, "shingle")),
        window_words,
    )
    candidates = prefixes.join(
        chunks.select(
            "row_nb", "n_words", "context_start", "context", F.inline("probes")
        )
    )
    start = F.col("position") - F.col("offset")
    length = F.size("words")
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )
    is_match = F.when(
        in_bounds,
        F.slice("context", start - F.col("context_start") + 1, length)
        == F.col("words"),
    )
    matches = candidates.filter(is_match).groupBy("row_nb")
    matches = matches.agg(
        F.sort_array(
            F.collect_set(F.struct(start.alias("start"), (start + length).alias("end")))
        ).alias("windows"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )

    doc_matches = chunks.filter("stretch = 0").join(matches, "row_nb", "left")
    covered = F.flatten(
        F.transform("windows", lambda window: F.sequence(window.start, window.end - 1))
    )
    doc_matches = doc_matches.withColumn(
        "covered", F.coalesce(F.array_distinct(covered), F.array())
    )
    return doc_matches.select(
        "doc_key.doc_id",
        "doc_key",
        "n_words",
        F.size("covered").cast("bigint").alias("n_hit"),
        _runs(F.col("covered")).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` matched by ``find_contamination``, leaving the others unchanged."""
    return exclude_doc_keys(docs, contamination.filter("n_hit > 0"))


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return one row per sliding window of each item, with its ``words`` and its hashed ``shingles`` in order."""
    if not 0 < shingle_words <= window_words:
        raise ValueError("a shingle needs at least one word and must fit a window")

    def extract_windows(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"], NOT_ALPHANUMERIC)
        remaining = words.remaining()
        item_indices = offsets_to_run_ids(words.text_bounds)
        starts = np.flatnonzero(
            remaining >= np.minimum(words.counts(), window_words)[item_indices]
        )
        lengths = np.minimum(remaining[starts], window_words)
        counts = np.maximum(lengths - shingle_words + 1, 1)
        shingles = shingle_hashes(words.hashes(), remaining, shingle_words).view(
            np.int64
        )
        shingles = to_list_array(
            shingles[concat_ranges(starts, counts)], lengths_to_offsets(counts)
        )
        return [
            batch["item_id"].take(item_indices[starts]),
            _extract_word_lists(words, starts, lengths),
            shingles,
        ]

    items = benchmark.select("item_id", sanitize_text())
    return map_slices(
        items,
        extract_windows,
        f"item_id {items.dtypes[0][1]}, words array<binary>, shingles array<bigint>",
    )


def _extract_word_lists(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return to_list_array(
        words.strings().take(concat_ranges(starts, lengths)),
        lengths_to_offsets(lengths),
    )


def _filter_shingles(
    words: Words, sizes: Sequence[int], bloom_filter: BloomFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of shingles of the given ``sizes`` that pass the filter, in text order."""
    hashes = words.hashes()
    remaining = words.remaining()
    candidates = [np.empty((2, 0), np.int64)]
    for size in sizes:
        shingles = shingle_hashes(hashes, remaining, size).view(np.int64)
        positions = bloom_filter.find(shingles)
        positions = positions[remaining[positions] >= size]
        candidates.append(np.stack((positions, shingles[positions])))
    candidates = np.concatenate(candidates, axis=1)
    return tuple(candidates[:, candidates[0].argsort()])


def _count_shingle_frequencies(
    texts: DataFrame, sizes: Sequence[int], get_bloom_filter: Callable[[], BloomFilter]
) -> DataFrame:
    """Count the occurrences of each benchmark shingle in the corpus."""

    def count_shingles(batch: pa.RecordBatch) -> tuple:
        _, shingles = _filter_shingles(
            split_words(batch["text"], NOT_ALPHANUMERIC), sizes, get_bloom_filter()
        )
        return np.unique(shingles, return_counts=True)

    partial_counts = map_slices(
        texts.select("text"), count_shingles, "shingle bigint, frequency bigint"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _build_probes(
    texts: DataFrame,
    sizes: Sequence[int],
    get_bloom_filter: Callable[[], BloomFilter],
    window_words: int,
) -> DataFrame:
    """Return the candidate prefix shingles in each document chunk, with the context words needed to verify them.

    ``stretch`` is the chunk index. Every document has a chunk 0, even if it is empty. Row size is bounded regardless
    of document length.
    """

    def extract_probes(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"], NOT_ALPHANUMERIC)
        batch_positions, shingles = _filter_shingles(words, sizes, get_bloom_filter())
        probe_doc_indices = offsets_to_run_ids(
            batch_positions.searchsorted(words.text_bounds)
        )
        positions = batch_positions - words.text_bounds[probe_doc_indices]
        probe_chunk_keys = (probe_doc_indices << 32) | (positions // _CHUNK_WORDS)
        chunk_keys = np.union1d(probe_chunk_keys, np.arange(len(batch)) << 32)
        offsets = np.append(
            probe_chunk_keys.searchsorted(chunk_keys), len(probe_chunk_keys)
        )
        probes = to_list_array(
            pa.StructArray.from_arrays([shingles, positions], ["shingle", "position"]),
            offsets,
        )

        doc_indices, chunk_indices = np.divmod(chunk_keys, 2**32)
        n_words = words.counts()[doc_indices]
        start = np.maximum(chunk_indices * _CHUNK_WORDS - window_words, 0)
        length = (
            np.minimum((chunk_indices + 1) * _CHUNK_WORDS + window_words, n_words)
            - start
        ) * (np.diff(offsets) > 0)
        context = _extract_word_lists(
            words, words.text_bounds[doc_indices] + start, length
        )
        return [
            *batch.select(["row_nb", "doc_key"]).take(doc_indices).columns,
            n_words,
            chunk_indices,
            start,
            context,
            probes,
        ]

    schema = (
        f"row_nb bigint, {DOC_KEY}, n_words bigint, stretch int, context_start int, context array<binary>, "
        "probes array<struct<shingle: bigint, position: int>>"
    )
    return materialize(
        map_slices(
            texts.withColumn("row_nb", F.monotonically_increasing_id()),
            extract_probes,
            schema,
        )
    )


def _runs(positions: Column) -> Column:
    """Collapse ascending ``positions`` into contiguous ranges with a ``start`` and an exclusive ``end``."""
    next_positions = F.transform(positions, lambda position: position + 1)
    starts = F.array_except(positions, next_positions)
    ends = F.array_except(next_positions, positions)
    return F.arrays_zip(starts.alias("start"), ends.alias("end"))
