"""Tests for the toxicity model. The insults and groups are fictional."""

import random
import zlib
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    create_corpus_df,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tickloom.llm.factorization import FactorizationMachine, SparseRows
from tickloom.llm.queries import toxicity_scores
from tickloom.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
# Each word is equally frequent in toxic and clean texts, so only word pairs are predictive.
PAIRS = {
    "slimy martians": 1,
    "rusty venusians": 1,
    "slimy venusians": 0,
    "rusty martians": 0,
}


@pytest.fixture(scope="module")
def examples(spark):
    pairs = random.Random(1).choices(list(PAIRS), k=1200)
    docs = [
        (doc_id, f"{generate_text(doc_id, 12, vocabulary=60)} {pair}")
        for doc_id, pair in enumerate(pairs)
    ]
    labels = [(doc_id, PAIRS[pair]) for doc_id, pair in enumerate(pairs)]
    edge_case_docs = [(None, "no id"), (-1, None), (-2, ""), docs[0]]
    edge_case_labels = [(None, 1), (-1, 0), (-2, None), labels[0]]
    train_labels_df = add_conflicting_columns(
        create_corpus_df(spark, labels[:1000] + edge_case_labels, LABEL_SCHEMA)
    )
    return (
        add_conflicting_columns(create_corpus_df(spark, docs + edge_case_docs)),
        train_labels_df,
        dict(labels[1000:]),
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples[:2])


def accuracy(docs_df, model, true_labels):
    predicted = dict(
        score_toxicity(docs_df, model).select("doc_id", "predicted").collect()
    )
    return len(predicted.items() & true_labels.items()) / len(true_labels)


def test_factorization_machine_includes_all_pairwise_interactions():
    rng = np.random.default_rng(1)
    fm = FactorizationMachine(np.ones(1), rng.normal(size=5), rng.normal(size=(5, 3)))
    x = rng.normal(size=5)
    interactions = sum(
        fm.factors[i] @ fm.factors[j] * x[i] * x[j]
        for i, j in combinations(range(5), 2)
    )
    expected = 1 / (1 + np.exp(-np.array([1 + fm.weights @ x + interactions, 1])))
    assert fm.predict(
        SparseRows(np.arange(5), x, np.array([0, 5, 5]))
    ) == pytest.approx(expected, rel=1e-5)


def test_learns_interactions_that_linear_model_misses(examples, model):
    docs_df, train_labels_df, held_out_labels = examples
    assert accuracy(docs_df, model, held_out_labels) > 0.97
    assert (
        accuracy(
            docs_df, fit_toxicity(docs_df, train_labels_df, rank=0), held_out_labels
        )
        < 0.7
    )


def test_learns_rare_word_interactions_in_large_vocabulary(spark):
    # Each of the 40 pairs occurs in 2.5% of texts. No word is predictive alone, and 300 other words are twice as frequent.
    pair_labels = {
        f"{a}{n}rude {b}{n}folk": int(a == b)
        for n, a, b in product(range(10), "xy", "xy")
    }
    samples = list(enumerate(random.Random(2).choices(list(pair_labels), k=5000)))
    docs_df = create_corpus_df(
        spark,
        [
            (
                n,
                f"{generate_text(n, 30, vocabulary=300)} {generate_text(f'rare {n}', 20)} {pair}",
            )
            for n, pair in samples
        ],
    )
    labels = [(doc_id, pair_labels[pair]) for doc_id, pair in samples]
    model = fit_toxicity(docs_df, create_corpus_df(spark, labels[:4000], LABEL_SCHEMA))
    assert accuracy(docs_df, model, dict(labels[4000:])) > 0.97


def test_every_insult_in_large_vocabulary_increases_score(spark):
    insults = [f"{i}rude" for i in range(3000)]
    rng = random.Random(3)
    texts = [
        " ".join(rng.sample(insults, 100)) if doc_id % 2 else generate_text(doc_id, 100)
        for doc_id in range(1200)
    ]
    labels_df = create_corpus_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(1200)], LABEL_SCHEMA
    )
    model = fit_toxicity(create_corpus_df(spark, list(enumerate(texts))), labels_df)
    base_rate, unseen_word_score, *scores = model.predict(
        pa.array(["", "zzz", *insults])
    )
    assert min(scores) > base_rate == unseen_word_score


def test_training_uses_every_row_even_with_few_steps():
    num_rows = 2000
    rows = SparseRows(np.arange(num_rows), np.ones(num_rows), np.arange(num_rows + 1))
    labels = np.arange(num_rows) % 2
    fm = FactorizationMachine.fit(
        rows, labels, *np.ones((3, num_rows)), rank=2, steps=2
    )
    assert np.array_equal(np.sign(fm.weights), 2 * labels - 1)


def test_model_is_independent_of_partitioning(examples, model):
    retrained_model = fit_toxicity(examples[0].repartition(5), examples[1])
    assert all(
        np.array_equal(*field_pair) for field_pair in zip(model, retrained_model)
    )


def test_edge_case_rows_are_scored_and_filtered_consistently(spark, model):
    long_text = "filler " * 20_000 + "slimy martians " * 2000
    rows = [
        (1, None),
        (2, ""),
        (None, "slimy martians"),
        (3, "rusty martians"),
        (3, "rusty martians"),
        (4, long_text),
    ]
    docs_df = add_conflicting_columns(create_corpus_df(spark, rows))
    scored = score_toxicity(docs_df, model).collect()
    non_toxic_df = drop_toxic(docs_df, model)
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(rows) and all(
        row.predicted == (row.score >= 0.5) for row in scored
    )
    assert 0 <= scores[3] < scores[1] == scores[2] < min(scores[None], scores[4]) <= 1
    assert non_toxic_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == sorted(
        row.doc_id for row in scored if not row.predicted
    )
    assert score_toxicity(create_corpus_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_scores_are_zero_when_training_labels_lack_a_class(spark, labels):
    docs_df = create_corpus_df(spark, [(1, "slimy martians"), (2, None)])
    model = fit_toxicity(docs_df, create_corpus_df(spark, labels, LABEL_SCHEMA))
    assert [row.score for row in score_toxicity(docs_df, model).collect()] == [0, 0]


def test_query_detects_held_out_toxic_documents(spark, large_dir):
    labels = [
        row
        for row in read_table_rows(large_dir, "labels")
        if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    ]
    flagged_ids = {
        row.doc_id
        for row in toxicity_scores(spark, large_dir)
        .filter("held_out AND predicted = 1")
        .collect()
    }
    recall, false_positive_rate = (
        np.mean([row["doc_id"] in flagged_ids for row in labels if row["toxic"] == t])
        for t in (1, 0)
    )
    assert recall > 0.9 and false_positive_rate < 0.01
