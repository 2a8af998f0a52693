"""Queries that run each operator on a full corpus table and return compact results for comparison.

The corpus directory contains ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` and ``conversations``
as ``<name>.parquet``. Models are trained with one fold of the documents held out for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.corpus import in_fold
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.language_id import fit_languages, identify_languages
from tickloom.llm.lm_scoring import score_documents
from tickloom.llm.main_text import extract_main_text
from tickloom.llm.near_duplicates import jaccard_join
from tickloom.llm.packing import split_into_pieces, assign_pieces_to_sequences
from tickloom.llm.secrets import (
    HIGH_CONFIDENCE_KINDS,
    scan_secrets,
    format_spans,
    expand_to_full_matches,
)
from tickloom.llm.top_k import quantize, top_inner_products
from tickloom.llm.toxicity import fit_toxicity, score_toxicity


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's high-confidence secret counts by kind and their span digest, plus all spans and live spans.

    Each span covers the full regex match, so an assignment span starts at the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    findings = scan_secrets(read(spark, data_dir, "documents"))
    return findings.withColumn("spans", expand_to_full_matches(F.col("spans"))).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*HIGH_CONFIDENCE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        format_spans(F.filter("spans", lambda span: span.live)).alias("live_spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and links at a Jaccard threshold of 0.8 over five-word shingles."""
    return jaccard_join(read(spark, data_dir, "documents"))


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under language models trained with 10% of documents held out."""
    return score_documents(read(spark, data_dir, "documents"), held_out=in_fold(0, 10))


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner-product neighbors for each id divisible by 20, with embeddings quantized to steps of 1/64."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = extract_main_text(read(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Assign each piece of ``docs`` to a 2048-token sequence, replacing its token ids with a checksum."""
    pieces = split_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return assign_pieces_to_sequences(pieces)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_manifest(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with 25% of documents held out."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item ids."""
    contamination = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with the labels of 20% of documents held out."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_toxicity(docs, read(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
