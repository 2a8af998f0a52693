"""Check lattice scores against a brute-force enumeration of all segmentations."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    ascii_lower,
    create_corpus_df,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tickloom.llm.lattice import Lattice, Vocabulary
from tickloom.llm.lm_scoring import score_documents
from tickloom.llm.queries import lattice_scores
from tickloom.llm.tokens import tokenizer_file

PIECES = {
    b" ": 0.1,
    b"a": 0.2,
    b"b": 0.2,
    b" a": 0.15,
    b"ab": 0.15,
    b"bab": 0.1,
    b" abab": 0.1,
}
WORDS = [b"a", b"abab", b"bbb", b"ababab", b""]

ROWS = [
    (1, "The cat sat on the mat", "train"),
    (2, "the\tCAT\nÉ é a\u00a0b 😀", "train"),
    (2, "the\tCAT\nÉ é a\u00a0b 😀", "train"),
    (3, "the unseen cat", "test"),
    (4, None, "test"),
    (5, "", None),
    (None, generate_text(1, 50_000, vocabulary=300) + " " + "x" * 3000, "train"),
]


def enumerate_segmentations(text):
    if not text:
        return [[]]
    return [
        [piece, *tail]
        for piece in PIECES
        if text.startswith(piece)
        for tail in enumerate_segmentations(text[len(piece) :])
    ]


def chance(path):
    return math.prod(PIECES[piece] for piece in path)


def tokenize_text(text):
    return [*ascii_lower(text).encode().split(), b""]


def compute_expected_word_scores(docs):
    """Return token, known-token and training-token counts and the smoothed word score per (text, held_out) pair."""
    counts = Counter(
        token
        for text, held_out in docs
        if not held_out
        for token in tokenize_text(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    counts_per_doc = (
        [counts[token] for token in tokenize_text(text)] for text, _ in docs
    )
    return [
        (
            len(c),
            np.count_nonzero(c),
            counts.total(),
            np.log10((np.array(c) + 0.1) / smoothed_total).sum(),
        )
        for c in counts_per_doc
    ]


def test_forward_algorithm_sums_over_all_segmentations():
    expected = [
        math.log(sum(map(chance, enumerate_segmentations(b" " + word))))
        for word in WORDS
    ]
    assert Lattice(
        pa.array(WORDS), Vocabulary.of(PIECES)
    ).log_likelihoods() == pytest.approx(expected)


def test_expected_counts_weight_segmentations_by_posterior():
    expected = Counter()
    for count, word in enumerate(WORDS, 1):
        paths = enumerate_segmentations(b" " + word)
        for path in paths:
            for piece in path:
                expected[piece] += count * chance(path) / sum(map(chance, paths))
    actual = Lattice(pa.array(WORDS), Vocabulary.of(PIECES)).expected_counts(
        np.arange(1, len(WORDS) + 1)
    )
    assert actual == pytest.approx([expected[piece] for piece in PIECES])


def test_long_word_does_not_underflow():
    lattice = Lattice(pa.array([b"b" * 5000]), Vocabulary.of(PIECES))
    assert lattice.log_likelihoods()[0] == pytest.approx(
        math.log(0.1) + 5000 * math.log(0.2)
    )


@pytest.mark.parametrize("common_bytes", [0, 4000, 2**20])
def test_edge_case_scores_match_local_reference_for_any_broadcast_size(
    spark, common_bytes
):
    train_texts = [text for _, text, split in ROWS if split != "test"]
    word_counts = Counter(
        word for text in train_texts for word in tokenize_text(text)[:-1]
    )
    vocabulary = Vocabulary.load(tokenizer_file("piece_bpe_32k.model"))
    piece_counts = Lattice(pa.array(list(word_counts)), vocabulary).expected_counts(
        np.array(list(word_counts.values()))
    )
    piece_counts += np.exp(vocabulary.log_weights) * len(piece_counts)
    total = piece_counts.sum() + len(train_texts) + 1
    fitted_vocab = vocabulary._replace(log_weights=np.log(piece_counts / total))
    eos_log_prob = math.log((len(train_texts) + 1) / total)
    expected_scores = [
        Lattice(pa.array(tokenize_text(text)), fitted_vocab)
        .log_likelihoods()[:-1]
        .sum()
        + eos_log_prob
        for _, text, _ in ROWS
    ]
    expected_word_scores = compute_expected_word_scores(
        [(text, split == "test") for _, text, split in ROWS]
    )

    docs = add_conflicting_columns(create_corpus_df(spark, ROWS))
    scored_df = score_documents(
        docs, F.col("source") == "test", em_steps=1, common_bytes=common_bytes
    )
    rows = scored_df.orderBy(F.asc_nulls_last("doc_id")).collect()
    assert [row[:2] for row in rows] == [
        (doc_id, split == "test") for doc_id, _, split in ROWS
    ]
    assert np.array([row[2:6] for row in rows]) == pytest.approx(
        np.array(expected_word_scores), rel=1e-9
    )
    assert [row.score * math.log(10) for row in rows] == pytest.approx(
        expected_scores, rel=1e-9
    )


def test_falls_back_to_vocabulary_prior_without_training_rows(spark):
    assert score_documents(create_corpus_df(spark, []), F.lit(False)).count() == 0
    rows = (
        score_documents(
            create_corpus_df(spark, [(1, "the house"), (2, "xqz hvkwj")]), F.lit(True)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert rows[0].train_tokens == 0 and 0 > rows[0].score > rows[1].score


def test_held_out_texts_score_higher_than_scrambled_texts(spark, small_dir):
    texts = [
        doc["text"]
        for doc in read_table_rows(small_dir, "documents")
        if len(doc["text"]) > 200
    ][:300]
    # Build synthetic negative examples by permuting the characters of each text.
    scrambled = [
        "".join(random.Random(1).sample(text, len(text))) for text in texts[:30]
    ]
    docs = create_corpus_df(spark, list(enumerate(scrambled + texts)))
    scores = dict(
        score_documents(docs, F.col("doc_id") < 60).select("doc_id", "score").collect()
    )
    assert all(scores[doc_id] < scores[doc_id + 30] for doc_id in range(30))


def test_query_counts_only_training_folds(spark, small_dir):
    docs = sorted(
        read_table_rows(small_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    expected = compute_expected_word_scores(
        [(doc["text"], zlib.crc32(b"%d" % doc["doc_id"]) % 10 == 0) for doc in docs]
    )
    rows = lattice_scores(spark, small_dir).orderBy("doc_id").collect()
    assert np.array([row[2:6] for row in rows]) == pytest.approx(
        np.array(expected), rel=1e-9
    )
