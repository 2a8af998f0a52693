"""Score documents with a subword unigram language model that marginalizes over all segmentations.

Pieces never span words, so a document's lattice is a chain of word lattices and its probability is the product of
the word probabilities. Scoring therefore runs the forward algorithm only once per distinct word in the corpus.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import (
    doc_id,
    map_slices,
    broadcast_record,
    slices,
    sanitize_text,
)
from tickloom.llm.lattice import Lattice, Vocabulary
from tickloom.llm.runs import lengths_to_offsets, to_list_array, offsets_to_run_ids
from tickloom.llm.tokens import tokenizer_file
from tickloom.llm.words import WHITE_SPACE, split_words
from tickloom.session import materialize

_SMOOTHING = 0.1
_COUNT_SLICE_BYTES = 8 * 2**20
_LATTICE_BYTES = 2**18
_ENTRY_BYTES = 32
_MAX_COMMON_WORD_BYTES = 1000
_SUM_COLUMNS = ("n_known", "base_score", "score")


class _CommonWords(NamedTuple):
    """A lookup table of the most frequent words and their contributions to the per-document sums."""

    words: pa.Array
    values: np.ndarray


def score_documents(
    docs: DataFrame,
    held_out: Column,
    vocabulary: str = "piece_bpe_32k.model",
    em_steps: int = 2,
    common_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Compute the log10 probability of each text under models trained on all rows that are not ``held_out``.

    Tokens are whitespace-separated, ASCII-lowercased words, followed by one end-of-sequence (EOS) token. The pieces of
    the SentencePiece ``vocabulary`` are fixed. Its scores serve as both the initial weights and a prior while
    ``em_steps`` iterations of expectation-maximization (EM) fit the weights to the training word counts.

    Returns one row per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (from a baseline word unigram model with add-0.1 smoothing), ``score``
    and per-token ``perplexity``.

    The most frequent words, up to ``common_bytes``, are broadcast and the rest are joined. This split does not affect
    the result.

    A null or empty text consists of just the EOS token. Long texts and words are not truncated. Duplicate rows are each
    counted and scored. A null ``held_out`` is treated as false. Other columns are ignored, and empty input produces
    empty output.
    """
    texts = docs.select(
        doc_id(), F.coalesce(held_out, F.lit(False)).alias("held_out"), sanitize_text()
    )
    counts = materialize(_count_tokens(texts))
    is_eos = F.length("word") == 0
    totals = counts.agg(
        F.sum("trained"),
        F.count_if(F.col("trained") > 0),
        F.sum(F.when(is_eos, F.col("trained"))),
    )
    train_tokens, n_distinct, n_eos = (total or 0 for total in totals.first())

    model, eos_prob = _fit_weights(
        counts.filter(~is_eos),
        Vocabulary.load(tokenizer_file(vocabulary)),
        n_eos,
        em_steps,
    )
    base_score = F.log10(
        (F.col("trained") + _SMOOTHING) / (train_tokens + _SMOOTHING * (n_distinct + 1))
    )
    score = F.when(is_eos, math.log10(eos_prob)).otherwise(
        _marginal_score(counts, model)
    )
    metrics = zip(
        ((F.col("trained") > 0).cast("double"), base_score, score), _SUM_COLUMNS
    )
    word_scores = materialize(
        counts.select("word", "uses", *(metric.alias(name) for metric, name in metrics))
    )

    return _sum_by_document(texts, word_scores, common_bytes).select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.col("n_known").cast("bigint"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the tokens of all ``texts``, using an empty word as the EOS token, and the offsets of each text."""
    words = split_words(texts, WHITE_SPACE)
    text_ends = words.text_bounds[1:]
    words_with_eos = words._replace(
        word_bounds=np.insert(
            words.word_bounds, text_ends, words.word_bounds[text_ends]
        )
    )
    return words_with_eos.strings(), lengths_to_offsets(words.counts() + 1)


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Count each ``word`` overall (``uses``) and in training rows (``trained``), pre-aggregating before the shuffle."""

    def count_batch(batch: pa.RecordBatch) -> list:
        tokens, offsets = _tokenize(batch["text"])
        tokens = pc.dictionary_encode(tokens)
        token_ids = tokens.indices.to_numpy()
        is_held_out = np.repeat(np.asarray(batch["held_out"]), np.diff(offsets))
        counts = np.bincount(token_ids)
        return [
            tokens.dictionary,
            counts,
            counts - np.bincount(token_ids[is_held_out], minlength=len(counts)),
        ]

    partial = map_slices(
        texts.drop("doc_id"),
        count_batch,
        "word binary, uses bigint, trained bigint",
        _COUNT_SLICE_BYTES,
    )
    return partial.groupBy("word").agg(
        F.sum("uses").alias("uses"), F.sum("trained").alias("trained")
    )


def _fit_weights(
    counts: DataFrame, vocabulary: Vocabulary, n_eos: int, em_steps: int
) -> tuple[Vocabulary, float]:
    """Fit piece weights with EM. Return the updated vocabulary and the EOS probability, which together sum to 1."""
    prior = np.exp(vocabulary.log_weights) * len(vocabulary.log_weights)
    expected = prior
    for _ in range(em_steps):
        current = vocabulary._replace(log_weights=np.log(expected / expected.sum()))
        expected = prior + _compute_expected_counts(
            counts.filter("trained > 0"), current
        )
    total = expected.sum() + n_eos + 1
    return (
        vocabulary._replace(log_weights=np.log(expected / total)),
        (n_eos + 1) / total,
    )


def _compute_expected_counts(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    get_vocab = broadcast_record(counts.sparkSession, vocabulary)
    vocab_size = len(vocabulary.log_weights)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(vocab_size)
        for batch in batches:
            for chunk in slices(batch["word"], _LATTICE_BYTES):
                sums += Lattice(batch["word"][chunk], get_vocab()).expected_counts(
                    batch["trained"][chunk].to_numpy()
                )
        yield pa.record_batch(
            {"piece": np.flatnonzero(sums), "expected": sums[sums != 0]}
        )

    partial = counts.select("word", "trained").mapInArrow(
        run_e_step, "piece bigint, expected double"
    )
    piece_ids, sums = partial.groupBy("piece").sum("expected").toArrow().columns
    return np.bincount(piece_ids.to_numpy(), sums.to_numpy(), vocab_size)


def _marginal_score(counts: DataFrame, vocabulary: Vocabulary) -> Column:
    get_vocab = broadcast_record(counts.sparkSession, vocabulary)

    @F.arrow_udf("double")
    def score_words(words: pa.Array) -> pa.Array:
        log_probs = [
            Lattice(words[chunk], get_vocab()).log_likelihoods()
            for chunk in slices(words, _LATTICE_BYTES)
        ]
        return pa.array(np.concatenate(log_probs) / math.log(10))

    return score_words(counts["word"])


def _select_common_words(words: DataFrame, max_bytes: int) -> _CommonWords:
    """Select the most frequent words that fit in ``max_bytes``, using a histogram to avoid a global sort."""
    words = words.filter(F.length("word") <= _MAX_COMMON_WORD_BYTES).withColumn(
        "level", F.floor(8 * F.log2("uses"))
    )
    bins = sorted(
        words.groupBy("level").agg(F.sum(F.length("word") + _ENTRY_BYTES)).collect(),
        reverse=True,
    )
    n_bins = np.cumsum([size for _, size in bins]).searchsorted(max_bytes, side="right")
    common = (
        words.filter(F.col("level").isin([level for level, _ in bins[:n_bins]]))
        .select("word", *_SUM_COLUMNS)
        .toArrow()
    )
    values = np.stack([np.append(common[name].to_numpy(), 0) for name in _SUM_COLUMNS])
    return _CommonWords(common["word"].combine_chunks().cast(pa.large_binary()), values)


def _sum_by_document(
    texts: DataFrame, word_scores: DataFrame, common_bytes: int
) -> DataFrame:
    """Sum token metrics per document. Common words are broadcast so that hot keys do not skew the join."""
    get_common_words = broadcast_record(
        texts.sparkSession, _select_common_words(word_scores, common_bytes)
    )

    def sum_common_words(batch: pa.RecordBatch) -> list:
        common, (tokens, offsets) = get_common_words(), _tokenize(batch["text"])
        word_ids = (
            pc.index_in(tokens, common.words).fill_null(len(common.words)).to_numpy()
        )
        text_ids = offsets_to_run_ids(offsets)
        rare_indices = np.flatnonzero(word_ids == len(common.words))
        sums = [np.bincount(text_ids, values[word_ids]) for values in common.values]
        rare_words = to_list_array(
            tokens.take(rare_indices), rare_indices.searchsorted(offsets)
        )
        return [batch["doc_id"], batch["held_out"], np.diff(offsets), rare_words, *sums]

    sum_fields = ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    schema = f"doc_id bigint, held_out boolean, n_tokens bigint, rare array<binary>, {sum_fields}"
    partial = map_slices(texts, sum_common_words, schema, _COUNT_SLICE_BYTES)
    partial = materialize(partial.withColumn("row_nb", F.monotonically_increasing_id()))
    rare_scores = partial.select("row_nb", F.explode("rare").alias("word")).join(
        word_scores, "word"
    )
    rare_sums = rare_scores.groupBy("row_nb").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS)
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0))
        for name in _SUM_COLUMNS
    }
    return partial.drop("rare").join(rare_sums, "row_nb", "left").withColumns(totals)
