"""Tests for sequence packing: token ids round-trip exactly and the sequence count is close to optimal."""

import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_corpus_df,
    generate_text,
    read_table_rows,
    to_sorted_tuples,
    add_conflicting_columns,
)
from tickloom.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from tickloom.llm.patterns import (
    fit_repeats,
    enumerate_full_patterns,
    pack_residuals,
    plan_patterns,
)
from tickloom.llm.queries import packed_pieces
from tickloom.llm.tokens import WordEncoder, tokenizer_file

FRAGMENTS = [*" \n\t\u00a0\u3000\x1caéж字😀×1'.", "  ", "The", "'s"]


@pytest.fixture(scope="module")
def definition():
    return Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(definition):
    return WordEncoder(definition)


def compute_expected_pieces(token_ids, capacity):
    """Return the index, start offset, length and bytes of each piece of one document."""
    ends = range(len(token_ids) + 1, 0, -capacity)[::-1]
    pieces = [
        (
            max(end - capacity, 0),
            np.array([*token_ids, 0], "<u4")[max(end - capacity, 0) : end],
        )
        for end in ends
    ]
    return [
        (i, start, len(piece), piece.tobytes())
        for i, (start, piece) in enumerate(pieces)
    ]


def sequence_lengths(packed_rows):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


def count_sequences(plan):
    return sum(pattern.repeats for pattern in plan)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*FRAGMENTS, "<|endoftext|>"])
            | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_word_encoder_matches_full_text_tokenization(encoder, ids_of, fragments):
    texts = ["".join(parts) for parts in fragments]
    token_ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        split_into_pieces(create_corpus_df(spark, []), "word_bpe_49k.json")


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**10]), min_size=1, max_size=30))
def test_plan_packs_each_piece_once_within_capacity(counts):
    packed_counts = Counter()
    for lengths, repeats in plan_patterns(np.array([0, *counts])):
        assert repeats > 0 and sum(lengths) <= len(counts)
        packed_counts.update(
            {length: repeats * lengths.count(length) for length in lengths}
        )
    assert [packed_counts[length + 1] for length in range(len(counts))] == counts


def test_pattern_fitting_finds_near_optimal_packing_that_best_fit_misses():
    histogram = np.bincount([51, 26, 23] * 600 + [37, 36, 27] * 300, minlength=101)
    patterns = enumerate_full_patterns(histogram)
    repeats = dict(zip(map(tuple, patterns.T), fit_repeats(patterns, histogram)))
    assert repeats[23, 26, 51] == pytest.approx(600, rel=0.01)
    assert (
        count_sequences(plan_patterns(histogram))
        <= 901
        < count_sequences(pack_residuals(histogram.tolist()))
    )


def test_edge_case_rows_round_trip_through_packing(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 63),
        (4, " a" * 64),
        (5, generate_text(1, 3000)),
        (None, "x" * 5000),
    ]
    rows += [(6, "a repeated row")] * 40 + [
        (10 + n, generate_text(n, n)) for n in range(40)
    ]
    pieces_df = add_conflicting_columns(
        split_into_pieces(
            add_conflicting_columns(create_corpus_df(spark, rows)), capacity=64
        )
    )
    packed_df = assign_pieces_to_sequences(pieces_df, capacity=64)
    result = packed_df.collect()
    expected = [
        (doc_id, *piece)
        for doc_id, text in rows
        for piece in compute_expected_pieces(ids_of(text), 64)
    ]
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert to_sorted_tuples(row[:5] for row in result) == to_sorted_tuples(expected)
    assert max(sequence_lengths(result)) == 64
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in result
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_pieces_to_sequences(
            split_into_pieces(create_corpus_df(spark, []))
        ).collect()
        == []
    )


def test_rejects_oversized_or_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        assign_pieces_to_sequences(
            spark.createDataFrame([(3,), (9,), (None,)], "length long"), capacity=8
        )


def test_query_packs_corpus_near_optimally(spark, small_dir, ids_of):
    result = packed_pieces(spark, small_dir).collect()
    doc_pieces = (
        (doc["doc_id"], compute_expected_pieces(ids_of(doc["text"]), 2048))
        for doc in read_table_rows(small_dir, "documents")
    )
    expected = [
        (doc_id, *piece[:3], zlib.crc32(piece[3]))
        for doc_id, pieces in doc_pieces
        for piece in pieces
    ]
    lengths = sequence_lengths(result)
    assert to_sorted_tuples(row[:5] for row in result) == to_sorted_tuples(expected)
    assert max(lengths) == 2048 and len(lengths) <= 1.005 * math.ceil(
        sum(lengths) / 2048
    )
