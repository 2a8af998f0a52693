"""Check the prefix-filtered join against a brute-force comparison of every n-gram at every position."""

import random
import re

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    create_corpus_df,
    generate_text,
    run_sql,
    to_sorted_tuples,
    add_conflicting_columns,
)
from tickloom.llm.decontamination import drop_contaminated, find_contamination
from tickloom.llm.queries import benchmark_overlap
from tickloom.llm.queries_sql import BENCHMARK_OVERLAP

ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
PASSAGE = generate_text(1, 25).split()


def generate_coin_flip_text(seed, num_words):
    return " ".join(random.Random(seed).choices(["heads", "tails"], k=num_words))


ITEMS = [
    (2, " ".join(PASSAGE)),
    (2, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE[5:17])),
    (3, "Solitary"),
    (4, "Éclair, two"),
    (5, "one two three four five six"),
    (6, generate_coin_flip_text(0, 60)),
    (None, "nameless item"),
    (7, None),
    (8, "?!"),
]
DOCS = [
    (1, ", ".join(PASSAGE).upper()),
    (2, " ".join(PASSAGE[:9] + ["break"] + PASSAGE[9:18])),
    (3, " ".join(PASSAGE[15:] + ["gap"] + PASSAGE[:10] + PASSAGE[:10])),
    (4, "SOLITARY"),
    (4, "SOLITARY"),
    (4, "éclair two, one two three four five"),
    (5, "six Éclair_two one two three four five six"),
    (6, generate_text(2, 50_000) + " " + " ".join(PASSAGE[3:14])),
    (7, None),
    (8, ""),
    (None, "a nameless item"),
    *((100 + seed, generate_coin_flip_text(seed, 5 * seed)) for seed in range(1, 15)),
]


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def compute_expected_overlap(text):
    """Return the word count, the matched word positions and the ids of the matching benchmark items."""
    words = tokenize_words(text)
    positions = set()
    item_ids = set()
    for item_id, item in (
        (item_id, tokenize_words(item))
        for item_id, item in ITEMS
        if tokenize_words(item)
    ):
        size = min(len(item), 10)
        ngrams = {item[start : start + size] for start in range(len(item) - size + 1)}
        for start in (
            start
            for start in range(len(words))
            if words[start : start + size] in ngrams
        ):
            positions.update(range(start, start + size))
            item_ids.add(item_id)
    return len(words), sorted(positions), sorted(item_ids - {None})


@pytest.fixture(scope="module")
def searched(either_plan):
    docs = add_conflicting_columns(create_corpus_df(either_plan, DOCS))
    return docs, find_contamination(
        docs, add_conflicting_columns(create_corpus_df(either_plan, ITEMS, ITEM_SCHEMA))
    )


def test_finds_all_ngram_matches(searched):
    rows = searched[1].collect()
    matched_positions = [
        [pos for span in row.spans for pos in range(span.start, span.end)]
        for row in rows
    ]
    actual = [
        (row.doc_id, row.n_words, positions, row.item_ids)
        for row, positions in zip(rows, matched_positions)
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, *compute_expected_overlap(text)) for doc_id, text in DOCS
    )
    assert [row.n_hit for row in rows] == list(map(len, matched_positions))


def test_keeps_only_uncontaminated_rows(searched):
    clean_df = drop_contaminated(*searched)
    assert clean_df.dtypes == searched[0].dtypes
    assert to_sorted_tuples(row[:2] for row in clean_df.collect()) == to_sorted_tuples(
        row for row in DOCS if not compute_expected_overlap(row[1])[1]
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            create_corpus_df(spark, []), create_corpus_df(spark, ITEMS, ITEM_SCHEMA)
        ).collect()
        == []
    )
    overlap_df = find_contamination(
        create_corpus_df(spark, DOCS), create_corpus_df(spark, [], ITEM_SCHEMA)
    )
    assert [row.n_hit for row in overlap_df.collect()] == [0] * len(DOCS)


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_sql(BENCHMARK_OVERLAP, small_dir, "documents", "benchmark")
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_overlap(spark, small_dir).toArrow(), expected)
