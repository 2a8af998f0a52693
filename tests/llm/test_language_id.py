"""Check cross-parsing against a naive substring search, and language ID accuracy on held-out documents."""

import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import create_corpus_df, read_table_rows, add_conflicting_columns
from tickloom.llm import cross_parsing
from tickloom.llm.cross_parsing import SuffixAutomaton
from tickloom.llm.language_id import fit_languages, identify_languages
from tickloom.llm.queries import document_languages
from tickloom.llm.runs import flatten_text_bytes

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
ENGLISH = "the quick brown fox jumps over the lazy dog "
GREEK = "η γρήγορη αλεπού πηδά πάνω από τον σκύλο "
LABELLED_ROWS = [
    (1, ENGLISH, "en"),
    (1, ENGLISH, "en"),
    (2, ENGLISH, "en-copy"),
    (None, GREEK, "el"),
]
INVALID_ROWS = [(3, None, "xx"), (4, "123", "xx"), (5, "no label", None)]


def greedy_phrases(text, sample):
    num_phrases, start = 0, 0
    while start < len(text):
        length = 1
        while start + length < len(text) and text[start : start + length + 1] in sample:
            length += 1
        num_phrases = num_phrases + 1
        start = start + length
    return num_phrases


@settings(deadline=None)
@given(
    st.text("ab ", max_size=60),
    st.lists(st.text("ab c", max_size=50), min_size=1, max_size=5),
)
def test_phrase_counts_match_greedy_parse_across_segments(sample, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cross_parsing, "_SEGMENT_BYTES", 7)
        counts = SuffixAutomaton.of(sample.encode()).count_phrases(
            *flatten_text_bytes(pa.array(texts))
        )
    assert counts.tolist() == [greedy_phrases(text, sample) for text in texts]


def test_predicts_expected_language_for_edge_case_rows(spark):
    model = fit_languages(
        add_conflicting_columns(
            create_corpus_df(spark, LABELLED_ROWS + INVALID_ROWS, SCHEMA)
        )
    )
    cases = {
        "THE LAZY FOX": "en",
        "Ο ΣΚΎΛΟΣ ΠΗΔΆ": "el",
        ENGLISH * 1000 + GREEK * 5000: "el",
        None: "und",
        "": "und",
        "12 + 3 = 15 😀": "und",
    }
    docs = add_conflicting_columns(
        create_corpus_df(
            spark, [(None, text, "wrong") for text in [*cases, *cases]], SCHEMA
        )
    )
    rows = identify_languages(docs, model).collect()
    assert model.automata["lang"].to_pylist() == ["el", "en", "en-copy"]
    assert len(rows) == 2 * len(cases) and all(
        row.lang_pred == cases[row.text] for row in rows
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.4 < row.score <= 1
        for row in rows
    )
    assert (
        identify_languages(create_corpus_df(spark, [], SCHEMA), model).collect() == []
    )


def test_boilerplate_shared_across_languages_does_not_bias_prediction(spark):
    boilerplate = "\nall rights are reserved by the owner"
    labelled = [
        (1, GREEK + boilerplate, "el"),
        (2, ENGLISH + boilerplate, "en"),
        *((3, ENGLISH * n, "en") for n in range(1, 99)),
    ]
    model = fit_languages(create_corpus_df(spark, labelled, SCHEMA), sample_documents=3)
    assert model.predict(pa.array(["the dog" + boilerplate]))[0].tolist() == ["en"]


def test_predicts_undetermined_without_labels(spark):
    predictions_df = identify_languages(
        create_corpus_df(spark, LABELLED_ROWS, SCHEMA),
        fit_languages(create_corpus_df(spark, [], SCHEMA)),
    )
    assert {(row.lang_pred, row.score) for row in predictions_df.collect()} == {
        ("und", 0)
    }


def test_raises_when_labels_exceed_max_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_languages(create_corpus_df(spark, LABELLED_ROWS, SCHEMA), max_languages=2)


def test_query_is_accurate_on_held_out_documents(spark, small_dir):
    docs = read_table_rows(small_dir, "documents")
    expected = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2
    }
    predicted = {
        row.doc_id: row.lang_pred
        for row in document_languages(spark, small_dir).collect()
        if row.held_out
    }
    assert predicted.keys() == expected.keys()
    assert len(predicted.items() & expected.items()) >= 0.98 * len(expected)


def test_parses_long_periodic_text_in_linear_time():
    counts = SuffixAutomaton.of(b"aaa").count_phrases(
        *flatten_text_bytes(pa.array(["a" * 3_000_000]))
    )
    assert counts.tolist() == [1_000_000]
