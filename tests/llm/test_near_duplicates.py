"""Check the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    ascii_lower,
    create_corpus_df,
    generate_text,
    read_table_rows,
    to_sorted_tuples,
    add_conflicting_columns,
)
from tickloom.llm import near_duplicates
from tickloom.llm.minhash import Banding
from tickloom.llm.near_duplicates import drop_near_duplicates, jaccard_join
from tickloom.llm.queries import near_duplicate_classes


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


CHAIN = generate_text(3, 200).split()
LONG = generate_text(4, 60_000)
ROWS = [
    *((n, apply_random_edits(generate_text(1, 120), n, n % 4)) for n in range(60)),
    *((100 + n, " ".join(CHAIN[8 * n : 8 * n + 100])) for n in range(12)),
    *(
        (200 + n, f"{generate_text(2, 60)} {generate_text(200 + n, 3 + n)}")
        for n in range(20)
    ),
    (300, LONG),
    (301, apply_random_edits(LONG, 1, 300)),
    *(
        (303 + n, apply_random_edits(generate_text(9 + n // 2, 55_000), n, 5))
        for n in range(6)
    ),
    (302, LONG[: len(LONG) // 2] + generate_text(5, 30_000)),
    (310, "a b c d e f g h i"),
    (311, "a b c d e f g h"),
    (320, None),
    (321, ""),
    (322, " \n"),
    (330, "Three short words"),
    (331, "three  SHORT\twords"),
    (332, "three short"),
    (340, generate_text(6, 30)),
    (340, generate_text(6, 30)),
    (340, generate_text(7, 30)),
    (None, generate_text(6, 30)),
    (None, generate_text(8, 30)),
]


def brute_force_clusters(rows):
    """Return each row's document id, cluster id and number of direct near-duplicate matches."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for i, (_, text) in enumerate(rows):
        words = ascii_lower(text).encode().split()
        shingle_sets.append(
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(i)
    adjacency = []
    for shingles in shingle_sets:
        overlaps = Counter(i for shingle in shingles for i in inverted_index[shingle])
        adjacency.append(
            [
                j
                for j, n in overlaps.items()
                if 5 * n >= 4 * (len(shingles) + len(shingle_sets[j]) - n)
            ]
        )
    labels = [(doc_id is None, doc_id) for doc_id, _ in rows]
    while labels != (
        new_labels := [min(labels[j] for j in matches) for matches in adjacency]
    ):
        labels = new_labels
    return [
        (doc_id, cluster_id, len(matches) - 1)
        for (doc_id, _), (_, cluster_id), matches in zip(rows, labels, adjacency)
    ]


@pytest.fixture
def docs(either_plan, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK_TEXTS", 7)
    monkeypatch.setattr(near_duplicates, "_BLOCK_WORDS", 100_000)
    return add_conflicting_columns(create_corpus_df(either_plan, ROWS))


def test_jaccard_join_matches_brute_force_when_buckets_are_split(docs):
    actual_df = jaccard_join(docs).select("doc_id", "class_id", "n_links")
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(
        brute_force_clusters(ROWS)
    )


def test_sample_rows_cover_exact_threshold_and_transitive_matches():
    expected = {doc_id: rest for doc_id, *rest in brute_force_clusters(ROWS)}
    assert (expected[311], expected[111], expected[302], expected[322]) == (
        [310, 1],
        [100, 1],
        [302, 0],
        [320, 2],
    )


def test_keeps_one_unchanged_row_per_cluster(spark, monkeypatch):
    # Blocks this small rarely contain a pair, so nearly all matches are left to the second pass.
    monkeypatch.setattr(near_duplicates, "_BLOCK_TEXTS", 0.5)
    docs = add_conflicting_columns(create_corpus_df(spark, ROWS[50:]))
    deduplicated_df = drop_near_duplicates(docs)
    canonical_ids = {
        doc_id
        for doc_id, cluster_id, _ in brute_force_clusters(ROWS[50:])
        if doc_id == cluster_id
    }
    expected = {row for row in ROWS if row[0] in canonical_ids} - {
        (None, generate_text(6, 30))
    }
    assert deduplicated_df.dtypes == docs.dtypes
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected)


def test_deduplicates_large_cluster_without_pairwise_block_comparison(
    spark, monkeypatch
):
    def verify_spy(blocks, partners, *args, original_verify=near_duplicates._verify):
        shuffled_counts.append(
            blocks.select(F.sum(F.size("members") * F.size(partners))).first()[0] or 0
        )
        return original_verify(blocks, partners, *args)

    shuffled_counts = []
    rows = [
        (doc_id, apply_random_edits(generate_text(1, 300), doc_id, 1))
        for doc_id in range(600)
    ]
    monkeypatch.setattr(near_duplicates, "_BLOCK_TEXTS", 20)
    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    assert drop_near_duplicates(create_corpus_df(spark, rows)).select(
        "doc_id"
    ).collect() == [(0,)]
    assert (
        sum(shuffled_counts) <= len(rows) * Banding.for_recall(0.8, 0.9999, 192).bands
    )


def test_empty_input_returns_no_rows(spark):
    docs = create_corpus_df(spark, [])
    assert jaccard_join(docs).count() == drop_near_duplicates(docs).count() == 0


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_banding_uses_fewest_bands_for_target_recall(threshold):
    bands, rows = Banding.for_recall(threshold, 0.999, 192)
    assert bands * rows <= 192
    assert (
        Banding(bands - 1, rows).recall(threshold)
        < 0.999
        <= Banding(bands, rows).recall(threshold)
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 16)


def test_query_finds_all_near_duplicates_in_corpus(spark, small_dir):
    expected = brute_force_clusters(
        [
            (doc["doc_id"], doc["text"])
            for doc in read_table_rows(small_dir, "documents")
        ]
    )
    assert to_sorted_tuples(
        row[:3] for row in near_duplicate_classes(spark, small_dir).collect()
    ) == to_sorted_tuples(expected)
