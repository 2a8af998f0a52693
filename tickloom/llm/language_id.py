"""Identify languages by cross-parsing: a text needs the fewest phrases from a sample of its own language."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import (
    arrow_schema,
    limit_arrow_batch_size,
    sample_per_label,
    broadcast_record,
    slices,
    sanitize_text,
)
from tickloom.llm.cross_parsing import SuffixAutomaton
from tickloom.llm.transitions import Transitions
from tickloom.llm.words import NOT_ALPHANUMERIC, split_words
from tickloom.operators.spreading import LookupTable
from tickloom.session import materialize

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_NOT_LETTERS = NOT_ALPHANUMERIC + b"0123456789"
_SLICE_BYTES = 8 * 2**20
_AUTOMATA_SCHEMA = "lang string, sample_bytes int, root int, end int, symbols array<smallint>, targets array<int>"


class LanguageModel(NamedTuple):
    """One row per language, with the suffix automaton of its sample."""

    automata: pa.Table

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The language of each text, and the confidence in it."""
        languages = self.automata["lang"].to_pylist()
        if not languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        data, bounds = _normalize_texts(texts)
        bits = np.stack(
            [self._code_length(row, data, bounds) for row in range(len(languages))]
        )
        # The margin between two codes grows with the text and its noise with the root of the text.
        odds = np.exp2(
            (bits.min(axis=0) - bits) / np.sqrt(np.maximum(np.diff(bounds), 1))
        )
        has_letter = np.asarray(pc.match_substring_regex(texts, _LETTER))
        best = np.array(languages)[bits.argmin(axis=0)]
        return np.where(has_letter, best, UNDETERMINED), np.where(
            has_letter, 1 / odds.sum(axis=0), 0.0
        )

    def _code_length(
        self, row: int, data: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """A phrase costs the bits of a position in the sample, which evens out samples of different sizes."""
        _, sample_bytes, root, end, *table = (
            column[row] for column in self.automata.columns
        )
        automaton = SuffixAutomaton(
            Transitions(*(each.values.to_numpy() for each in table)),
            root.as_py(),
            end.as_py(),
        )
        return automaton.count_phrases(data, bounds) * np.log2(
            sample_bytes.as_py() + 256
        )


def fit_languages(
    docs: DataFrame,
    sample_documents: int = 200,
    sample_bytes: int = 250_000,
    max_languages: int = 250,
) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``docs``. Rows with a null language or without a letter take no part.

    Each language's automaton is built in a task, from up to ``sample_bytes`` of the lines of about ``sample_documents``
    distinct texts. An automaton takes some 20 bytes per byte of sample, so with ``max_languages``, beyond which the
    labels are refused, these parameters bound the model.

    Lines that also occur under another language are left out, unless a language has no others. Such boilerplate
    would be a single phrase for whichever language happened to sample it.
    """
    examples = docs.select(F.col("lang").cast("string").alias("label"), sanitize_text())
    examples = examples.filter(
        F.col("label").isNotNull() & F.col("text").rlike(_LETTER)
    )
    sample = _explode_lines(sample_per_label(examples, sample_documents)).filter(
        F.col("text").rlike(_LETTER)
    )
    # No line can contribute more than the whole sample holds.
    sample = materialize(
        sample.withColumn("text", F.left("text", F.lit(sample_bytes))).distinct()
    )
    uses = LookupTable(sample.select("line").distinct(), ["line"]).join(
        _explode_lines(examples), "semi"
    )
    label_hash = F.xxhash64("label")
    schema = arrow_schema(_AUTOMATA_SCHEMA)
    sample = sample.join(
        uses.groupBy("line").agg(
            (F.min(label_hash) == F.max(label_hash)).alias("is_own")
        ),
        "line",
    )

    def build(lines: pa.Table) -> pa.Table:
        lines = (lines.filter(lines["is_own"]) or lines).sort_by("line")
        data = _normalize_texts(lines["text"].combine_chunks())[0][
            :sample_bytes
        ].tobytes()
        table, root, end = SuffixAutomaton.of(data)
        return pa.table(
            [
                [value]
                for value in (lines["label"][0].as_py(), len(data), root, end, *table)
            ],
            schema=schema,
        )

    # The samples are so small that adaptive execution would give them all to one task.
    by_language = sample.repartition(max_languages, "label").groupBy("label")
    automata = (
        by_language.applyInArrow(build, _AUTOMATA_SCHEMA)
        .orderBy("lang")
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(automata) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    return LanguageModel(automata)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and a ``score`` from 0 to 1, from the whole ``text`` alone. No row is shuffled.

    A text that is null or has no letter is ``und`` with a score of 0, as are all texts if nothing was learned. Of tied
    languages the first in the alphabet wins. Every row is kept, repeated ones too; existing columns with the two new
    names are replaced.
    """
    limit_arrow_batch_size(docs.sparkSession)
    shared = broadcast_record(docs.sparkSession, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared().predict(texts[part]) for part in slices(texts, _SLICE_BYTES)]
        return pa.StructArray.from_arrays(
            [np.concatenate(each) for each in zip(*found)], ["lang_pred", "score"]
        )

    predicted = predict(sanitize_text())
    return docs.withColumns(
        {"lang_pred": predicted.lang_pred, "score": predicted.score}
    )


def _explode_lines(examples: DataFrame) -> DataFrame:
    """The ``label`` and ``text`` of every line, and its hash as ``line``."""
    lines = examples.select("label", F.explode(F.split("text", "\n")).alias("text"))
    return lines.withColumn("line", F.xxhash64("text"))


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lower-case words of ``texts``, each followed by one blank, and the bounds of each text."""
    words = split_words(pc.utf8_lower(texts), _NOT_LETTERS)
    data = np.insert(
        np.frombuffer(words.letters, np.uint8), words.word_bounds[1:], ord(" ")
    )
    return data, words.word_bounds[words.text_bounds] + words.text_bounds
