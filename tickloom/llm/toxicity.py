"""Score toxicity with a factorization machine over hashed terms.

A linear model can only score terms individually. A factorization machine also models pairwise interactions, so it can
learn that a word is toxic when it co-occurs with the name of a group and harmless otherwise.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import (
    limit_arrow_batch_size,
    doc_id,
    sample_per_label,
    broadcast_record,
    slices,
    sanitize_text,
)
from tickloom.llm.factorization import FactorizationMachine, SparseRows
from tickloom.llm.runs import lengths_to_offsets, offsets_to_run_ids
from tickloom.llm.words import (
    LOW_BYTE_MASKS,
    NOT_ALPHANUMERIC,
    Words,
    mix64,
    split_words,
)
from tickloom.operators.spreading import LookupTable

THRESHOLD = 0.5

# Feature hashing: the number of buckets is fixed regardless of vocabulary size. Colliding terms share a bucket.
_HASH_BITS = 24
_NUM_HASH_BUCKETS = 2**_HASH_BITS
# Terms are whole words plus their prefixes of these byte lengths, which approximates stemming.
_STEM_BYTES = (4, 5, 6, 7)
# Length normalization pivot: above this word count, features reflect relative term frequency rather than raw count.
_PIVOT_WORDS = 150
# The z-score at which a term's association with a class is equally likely to be signal or noise.
_EVEN_ODDS_Z_SCORE = 3


class ToxicityModel(NamedTuple):
    """Factorization machine parameters for ``terms``, the sorted hash buckets seen in training.

    All other buckets have zero weights and factors and are not stored.
    """

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        buckets, values, row_offsets = _extract_features(texts)
        term_indices = self.terms.searchsorted(buckets)
        in_vocab = np.flatnonzero(
            np.pad(self.terms, (0, 1), constant_values=-1)[term_indices] == buckets
        )
        rows = SparseRows(
            term_indices[in_vocab], values[in_vocab], in_vocab.searchsorted(row_offsets)
        )
        return FactorizationMachine(self.bias, self.weights, self.factors).predict(rows)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    rank: int = 8,
    steps: int = 600,
) -> ToxicityModel:
    """Train a model on the ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Training uses about ``sample_rows`` distinct, untruncated texts per class, with balanced class weights. The sample
    is collected to the driver. There is no feature selection: every sampled term gets a weight and latent factors,
    even if it is rare or not predictive on its own.

    Null ids and labels are ignored, duplicates count once, and conflicting labels resolve to toxic. If either class
    has no examples, the returned model predicts every text as non-toxic.
    """
    labels = labels.filter(F.col("toxic").cast("int").isin(0, 1)).groupBy(doc_id())
    labels = LookupTable(
        labels.agg(F.max(F.col("toxic").cast("int")).alias("label")), ["doc_id"]
    )
    sample = sample_per_label(
        labels.join(docs.select(doc_id(), sanitize_text())), sample_rows
    )
    terms, rows, targets = _collect_training_data(sample)
    # Arrow would otherwise retain the memory of the collected texts during training.
    pa.default_memory_pool().release_unused()
    class_counts = np.bincount(targets, minlength=2)
    if not class_counts.all():
        return ToxicityModel(
            np.zeros(0, np.int32), np.array([-np.inf]), np.zeros(0), np.zeros((0, rank))
        )

    doc_freqs = _count_document_frequencies(rows, targets, len(terms))
    sample_weights = 1 / class_counts[targets]
    weight_scales = _estimate_weight_scales(doc_freqs, class_counts)
    model = FactorizationMachine.fit(
        rows, targets, sample_weights, weight_scales, sum(doc_freqs), rank, steps
    )
    return ToxicityModel(terms, *model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] and a ``predicted`` label (1 if the score is at least 0.5, else 0).

    The score depends only on the full ``text`` and requires no shuffle. A null or empty text has no terms and gets the
    model's base rate. All rows are preserved, including duplicates; existing columns with either name are overwritten.
    """
    scored = docs.withColumn("score", _build_score_column(docs, model))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would predict as toxic, leaving the rest unchanged."""
    return docs.filter(_build_score_column(docs, model) < THRESHOLD)


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    limit_arrow_batch_size(docs.sparkSession)
    get_model = broadcast_record(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [get_model().predict(texts[batch]) for batch in slices(texts)]
            )
        )

    return score(sanitize_text())


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)


def _hash_term_occurrences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every term occurrence."""
    text_ids = offsets_to_run_ids(words.text_bounds)
    lengths = np.diff(words.word_bounds)
    prefixes = words.packed(words.word_bounds[:-1], lengths)
    occurrences = [(text_ids, words.hashes())]
    for prefix_length in _STEM_BYTES:
        long_enough = np.flatnonzero(lengths >= prefix_length)
        occurrences.append(
            (
                text_ids[long_enough],
                mix64(prefixes[long_enough] & LOW_BYTE_MASKS[prefix_length]),
            )
        )
    text_ids, hashes = map(np.concatenate, zip(*occurrences))
    return text_ids, (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)


def _extract_features(texts: pa.Array) -> SparseRows:
    """Return sublinear, length-normalized term frequencies for each text, indexed by hash bucket."""
    words = _tokenize(texts)
    text_ids, hashes = _hash_term_occurrences(words)
    packed_keys, counts = np.unique(
        (text_ids << _HASH_BITS) | hashes, return_counts=True
    )
    text_ids = packed_keys >> _HASH_BITS
    buckets = (packed_keys & (_NUM_HASH_BUCKETS - 1)).astype(np.int32)
    values = np.sqrt(counts / (1 + words.counts()[text_ids] / _PIVOT_WORDS)).astype(
        np.float32
    )
    return SparseRows(buckets, values, text_ids.searchsorted(np.arange(len(texts) + 1)))


def _collect_training_data(
    sample: DataFrame,
) -> tuple[np.ndarray, SparseRows, np.ndarray]:
    """Collect the sample and return its hash buckets, sparse rows with one feature per bucket, and labels.

    Row order is independent of partitioning. Raw text is collected because it is smaller than its features, which
    are then built in place to avoid copies.
    """
    examples = sample.toArrow().sort_by([("draw", "ascending"), ("label", "ascending")])
    features = bytearray()
    values = bytearray()
    lengths = []
    seen_buckets = np.zeros(_NUM_HASH_BUCKETS, bool)
    for texts in examples["text"].chunks:
        for rows in (_extract_features(texts[batch]) for batch in slices(texts)):
            features += rows.features.tobytes()
            values += rows.values.tobytes()
            lengths += np.diff(rows.bounds).tolist()
            seen_buckets[rows.features] = True
    terms = np.flatnonzero(seen_buckets).astype(np.int32)
    rows = SparseRows(
        np.frombuffer(features, np.int32),
        np.frombuffer(values, np.float32),
        lengths_to_offsets(lengths),
    )
    for buckets in np.split(rows.features, rows.bounds[1:-1]):
        buckets[:] = terms.searchsorted(buckets)
    return terms, rows, examples["label"].to_numpy()


def _count_document_frequencies(
    rows: SparseRows, labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Count the texts that contain each feature, per class."""
    doc_freqs = np.zeros((2, num_features), np.int32)
    for label, features in zip(labels, np.split(rows.features, rows.bounds[1:-1])):
        doc_freqs[label, features] += 1
    return doc_freqs


def _estimate_weight_scales(
    doc_freqs: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Estimate each feature's weight scale from its log frequency ratio between classes, weighted by significance."""
    (clean_rate, toxic_rate), total = (
        doc_freqs / class_counts[:, None],
        class_counts.sum(),
    )
    pooled_rate = (sum(doc_freqs) + 0.5) / (total + 1)
    z_squared = (toxic_rate - clean_rate) ** 2 / (
        pooled_rate * (1 - pooled_rate) * (1 / class_counts).sum()
    )
    confidence = 1 / (1 + np.exp((_EVEN_ODDS_Z_SCORE**2 - z_squared) / 2))
    return (
        confidence * np.abs(np.log((toxic_rate + 1 / total) / (clean_rate + 1 / total)))
        + 0.05
    )
