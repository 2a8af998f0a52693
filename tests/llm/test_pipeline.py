"""Tests for the corpus pipeline on documents with injected defects. The insults and credentials are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import CONFLICTING_COLUMNS, generate_text, to_sorted_tuples

PASSAGE = generate_text("benchmark", 20)
CLEAN_DOCS = [(i, generate_text(i, 60, vocabulary=200)) for i in range(60)]
TOXIC_DOCS = [
    (100 + i, generate_text(100 + i, 60, vocabulary=200) + " you slimy toad" * 2)
    for i in range(30)
]
SECRET_DOC = (
    203,
    f"{generate_text(203, 40, vocabulary=200)} password = made-up-for-test",
)
DIRTY_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, CLEAN_DOCS[1][1] + " more"),
    (202, f"{generate_text(202, 40, vocabulary=200)} {PASSAGE}"),
    CLEAN_DOCS[2],
    (301, ""),
]
EDGE_CASE_DOCS = [(300, None), (None, generate_text(302, 30_000, vocabulary=200))]


def write_corpus(corpus_dir, docs):
    ids = [doc_id for doc_id, _ in docs]
    texts = [text for _, text in docs]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
        **{
            name: pa.nulls(len(docs), pa.string())
            for name in ("lang", "source", *CONFLICTING_COLUMNS)
        },
    }
    labels = {"doc_id": [*range(50), *range(100, 125)], "toxic": [0] * 50 + [1] * 25}
    tables = {
        "documents": columns,
        "labels": labels,
        "benchmark": {"item_id": [1], "text": [PASSAGE]},
    }
    for name, table in tables.items():
        pq.write_table(pa.table(table), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run the pipeline and return its input and each stage's output, keyed by stage name."""
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        [*CLEAN_DOCS, *TOXIC_DOCS, SECRET_DOC, *DIRTY_DOCS, *EDGE_CASE_DOCS],
    )
    output_dir = (
        corpus_pipeline.run(spark, corpus_dir).inputFiles()[0].rsplit("/", 2)[0]
    )
    stage_outputs = {
        name: spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    return {
        "input": spark.read.parquet(f"{corpus_dir}/documents.parquet"),
        **stage_outputs,
    }


def collect_texts(docs_df):
    return to_sorted_tuples(docs_df.select("doc_id", "text").collect())


def test_each_filter_removes_only_its_target_documents(outputs):
    assert collect_texts(outputs["toxicity"]) == to_sorted_tuples(
        [*CLEAN_DOCS, SECRET_DOC, *DIRTY_DOCS, *EDGE_CASE_DOCS]
    )
    assert collect_texts(outputs["near_duplicates"]) == to_sorted_tuples(
        [*CLEAN_DOCS, SECRET_DOC, DIRTY_DOCS[2], *EDGE_CASE_DOCS]
    )
    assert collect_texts(outputs["decontamination"]) == to_sorted_tuples(
        [*CLEAN_DOCS, SECRET_DOC, *EDGE_CASE_DOCS]
    )


def test_secrets_are_redacted_and_lengths_updated(outputs):
    redacted_doc = (203, SECRET_DOC[1].replace("made-up-for-test", "[REDACTED]"))
    assert collect_texts(outputs["secrets"]) == to_sorted_tuples(
        [*CLEAN_DOCS, redacted_doc, *EDGE_CASE_DOCS]
    )
    assert outputs["secrets"].filter("NOT n_chars <=> length(text)").isEmpty()


def test_all_stages_except_last_preserve_schema(outputs):
    assert all(
        outputs[name].dtypes == outputs["input"].dtypes
        for name, _ in corpus_pipeline.STAGES[:-1]
    )


def test_every_remaining_document_is_packed(outputs):
    packed_df = outputs["packing"].filter("piece = 0").select("doc_id")
    assert to_sorted_tuples(packed_df.collect()) == to_sorted_tuples(
        outputs["secrets"].select("doc_id").collect()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
