"""Byte-level BPE tokenization that encodes each distinct word once per batch."""

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tickloom.llm.runs import (
    lengths_to_offsets,
    to_binary_array,
    concat_ranges,
    flatten_text_bytes,
)

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level vocabulary; the rest map to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Plain words are short Latin, Greek or Cyrillic strings, whose character classes are stable across Unicode versions.
_PLAIN_WORD = r"^[\t\n\r -~À-ɏΆ-ώЀ-џ]*$"
_PLAIN_WORD_BYTES = 200
# Leading bytes of characters that are never whitespace and never start a special token.
_STARTS_WORD = np.array(
    [bytes([code]).isalnum() or 0xC3 <= code <= 0xDF for code in range(256)]
)


def tokenizer_file(name: str) -> str:
    """Return ``name`` unchanged if it includes a directory; otherwise resolve it against TOKENIZER_DIR."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


class WordEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A byte-level tokenizer never merges across the boundary before a word's leading space, so texts are split there
    and each distinct word is encoded once. Plain words are encoded by tiktoken using the same vocabulary.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._special = [token["content"] for token in config["added_tokens"]]
        non_printable = [code for code in range(256) if code not in _PRINTABLE]
        byte_decoder = {256 + i: code for i, code in enumerate(non_printable)}
        vocabulary = config["model"]["vocab"].items()
        ranks = {
            text.translate(byte_decoder).encode("latin-1"): id
            for text, id in vocabulary
            if text not in self._special
        }
        self._merger = tiktoken.Encoding(
            "words", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @staticmethod
    def check(tokenizer_json: str) -> None:
        """Raise ValueError if splitting text into words could change the tokenizer's output."""
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        alters_text = pre_tokenizer.get("add_prefix_space") or any(
            map(config.get, ("normalizer", "truncation", "padding"))
        )
        crosses_word_boundary = any(
            token["lstrip"]
            or token["rstrip"]
            or " " in token["content"]
            or _STARTS_WORD[token["content"].encode()[0]]
            for token in config["added_tokens"]
        )
        if (
            config["model"]["type"] != "BPE"
            or not is_byte_level
            or alters_text
            or crosses_word_boundary
        ):
            raise ValueError("the tokenizer must be a plain byte-level BPE")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        data, text_offsets = flatten_text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_idx = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_idx] = _STARTS_WORD[data[space_idx + 1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = pc.dictionary_encode(to_binary_array(data, word_offsets))
        ids, starts, lengths = self._encode_words(
            words.dictionary.cast(pa.large_string())
        )
        word_idx = words.indices.to_numpy()
        lengths = lengths[word_idx]
        return (
            ids[concat_ranges(starts[word_idx], lengths)],
            lengths_to_offsets(lengths)[word_offsets.searchsorted(text_offsets)],
        )

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode distinct ``words``, returning flat token ids and each word's start offset and token count."""
        is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD))
        is_plain &= np.asarray(pc.binary_length(words)) <= _PLAIN_WORD_BYTES
        for token in self._special:
            is_plain &= ~np.asarray(pc.match_substring(words, token))

        # A leading space preserves the word boundary, so these words can be concatenated and encoded in one call.
        is_batched = is_plain & np.asarray(pc.match_substring_regex(words, r"^ \S"))
        data, byte_offsets = flatten_text_bytes(words.filter(is_batched))
        batched_ids = self._merger.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        batched_lengths = np.diff(
            lengths_to_offsets(self._token_bytes[batched_ids]).searchsorted(
                byte_offsets
            )
        )
        unbatched_ids = list(
            map(
                self._encode_word,
                words.filter(~is_batched).to_pylist(),
                is_plain[~is_batched],
            )
        )

        lengths = np.concatenate(
            (batched_lengths, np.array([len(ids) for ids in unbatched_ids], np.int64))
        )
        positions = (
            np.where(
                is_batched,
                np.cumsum(is_batched),
                len(batched_lengths) + np.cumsum(~is_batched),
            )
            - 1
        )
        ids = np.concatenate(
            (
                batched_ids,
                np.array([id for ids in unbatched_ids for id in ids], np.uint32),
            )
        )
        return ids, lengths_to_offsets(lengths)[positions], lengths[positions]

    def _encode_word(self, word: str, is_plain: bool) -> list[int]:
        if is_plain:
            return self._merger.encode_ordinary(word)
        return self._tokenizer.encode(word, add_special_tokens=False).ids
