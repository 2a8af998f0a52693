"""Pipeline that turns raw documents into packed training sequences. This module belongs to ``tickloom.llm``.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.decontamination import drop_contaminated, find_contamination
from tickloom.llm.near_duplicates import drop_near_duplicates
from tickloom.llm.queries import packing_manifest, read
from tickloom.llm.secrets import redact_secrets, scan_secrets
from tickloom.llm.toxicity import drop_toxic, fit_toxicity
from tickloom.session import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on ``labels``, leaving all other rows unchanged.

    Null and empty texts are scored like any other. If either class is missing from the labels, no rows are dropped.
    """
    return drop_toxic(docs, fit_toxicity(docs, read(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by n-gram Jaccard similarity, keeping the row with the lowest id in each cluster unchanged.

    Identical rows count as duplicates. All null, empty and blank texts are duplicates of each other.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ``benchmark`` passage. Keep all other rows, including null texts and duplicates."""
    return drop_contaminated(
        docs, find_contamination(docs, read(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact live credentials and update ``n_chars`` for changed texts. All rows are kept; null texts stay null."""
    return redact_secrets(docs, scan_secrets(docs), length="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's tokens to positions in training sequences. A null or empty text yields only the EOS token."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory for the next stage to read.

    Every stage except the last preserves extra columns, regardless of their names. Empty input yields empty output.
    """
    docs = read(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
