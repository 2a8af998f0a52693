"""Tests comparing the array kernels with pure Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import ascii_lower, create_corpus_df, generate_text
from tickloom.llm.bloom import BloomFilter
from tickloom.llm.corpus import sample_per_label, slices
from tickloom.llm.runs import to_list_array
from tickloom.llm.transitions import Transitions
from tickloom.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, split_words

TEXTS = st.lists(st.none() | st.text("aAbé\0 \n\x1c,字", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_split_words_matches_regex_tokenization(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    for separators, pattern in (
        (WHITE_SPACE, r"[^ \t-\r]+"),
        (NOT_ALPHANUMERIC, r"[^\0-/:-`{-\x7f]+"),
    ):
        words = split_words(column, separators)
        expected = [
            [word.encode() for word in re.findall(pattern, ascii_lower(text))]
            for text in texts
        ]
        assert to_list_array(words.strings(), words.text_bounds).to_pylist() == expected


def test_word_hashes_depend_on_every_byte_but_not_on_word_position():
    distinct_words = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(30)
        for suffix_len in range(30)
    ] + ["\0", "\0\0"]
    hashes = split_words(
        pa.array([" ".join(distinct_words), " ".join(reversed(distinct_words))]),
        WHITE_SPACE,
    ).hashes()
    assert len(set(hashes)) == len(distinct_words)
    assert (hashes == hashes[::-1]).all()


@settings(deadline=None)
@given(TEXTS)
def test_slices_cover_every_text_once(texts):
    assert [
        text
        for batch_slice in slices(pa.array(texts, pa.string()), 20)
        for text in texts[batch_slice]
    ] == texts


@settings(deadline=None)
@given(
    st.lists(
        st.dictionaries(st.sampled_from([0, 1, 2, 7, 255]), st.integers(0, 5)),
        min_size=6,
        max_size=30,
    )
)
def test_transition_table_matches_input_edges(edges):
    table, states = Transitions.of(edges)
    for state, outgoing_edges in zip(states, edges):
        exists, targets = table.step(state, np.arange(256))
        assert dict(zip(np.flatnonzero(exists), targets[exists])) == {
            key: states[node] for key, node in outgoing_edges.items()
        }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash")
    matches = BloomFilter.of(hashes_df.filter("id < 1000"), "hash").find(
        hashes_df.orderBy("id").toArrow()["hash"].to_numpy()
    )
    assert list(matches[:1000]) == list(range(1000))
    assert len(matches) < 1010


def test_stratified_sample_is_bounded_covers_every_label_and_ignores_duplicates(spark):
    rows = [(0, generate_text(seed, 3), "large") for seed in range(2000)] + [
        (0, "again", "small")
    ] * 500
    examples_df = create_corpus_df(spark, rows).withColumnRenamed("source", "label")
    label_counts = dict(
        sample_per_label(examples_df, 100).groupBy("label").count().collect()
    )
    assert label_counts["small"] == 1 and 60 < label_counts["large"] < 140
