"""Batched pre-tokenization using a tokenizer's own rules.

Texts are first split where whitespace follows a word, a boundary no supported tokenizer crosses.
The tokenizer then processes each distinct word about once per task, instead of every occurrence.
"""

from __future__ import annotations

import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martflow.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    list_lengths,
    lengths_to_offsets,
    ranges,
)

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Possible last bytes of a whitespace character; a text is never split after them.
_SPACES = (SPACE_MARK, *filter(str.isspace, map(chr, range(0x3001))))
_IS_SPACE_LAST_BYTE = np.isin(np.arange(256), [space.encode()[-1] for space in _SPACES])

_MAX_CACHE_BYTES = 8 << 20

# Sample text for detecting tokenizers that cross word boundaries.
_PROBE = " It's one of the  3.14 things,\n\n  in the\tU.S. -- café 漢字 \r\nof the end "


class TokenizerFile(NamedTuple):
    """An in-memory tokenizer file, so that tasks do not need access to its path."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Read the file and validate that per-word token counts sum to the full-text count."""
        file = cls(Path(path).suffix, Path(path).read_bytes())
        if file.suffix not in (".json", ".model"):
            raise ValueError(
                f"{path} is neither a .json tokenizer nor a SentencePiece .model"
            )
        splitter = file.open()
        freqs = FrequencyCounter(splitter).count(pa.array([_PROBE]))
        piece_counts = np.array(
            [splitter.count_pieces(token) for token in freqs.pre_tokens.to_pylist()]
        )
        if piece_counts[freqs.code] @ freqs.frequency != splitter.count_whole(_PROBE):
            raise ValueError(f"{path} does not tokenize each word on its own")
        return file

    def open(self) -> Splitter:
        """Load the tokenizer."""
        return (_JsonSplitter if self.suffix == ".json" else _SentencePieceSplitter)(
            self.content
        )


class _JsonSplitter:
    """Runs the stages of a Hugging Face ``tokenizers`` pipeline separately."""

    prefix = ""

    def __init__(self, content: bytes):
        tokenizer = self._tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if not tokenizer.pre_tokenizer or any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or (token.normalized and tokenizer.normalizer)
            or re.search(r"\s", token.content)
            for token in added_tokens
        ):
            raise ValueError(
                "The tokenizer needs a pre-tokenizer, and only literal added tokens"
            )
        self._added = {token.content for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self._tokenize = tokenizer.model.tokenize

    def split(self, word: str) -> list[str]:
        pre_tokens = []
        for part in self._around_added.split(word):
            if part in self._added:
                pre_tokens.append(part)
            else:
                pre_tokens += [
                    pre_token for pre_token, _ in self._cut(self._normalize(part))
                ]
        return pre_tokens

    def count_pieces(self, pre_token: str) -> int:
        return 1 if pre_token in self._added else len(self._tokenize(pre_token))

    def count_whole(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))


class _SentencePieceSplitter:
    """Wraps a SentencePiece model, whose pre-tokens are words with their leading whitespace."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        self.prefix = dummy_prefix(self._model)
        self._opening_pieces = self.count_whole("\n")

    def split(self, word: str) -> list[str]:
        return [word]

    def count_pieces(self, pre_token: str) -> int:
        # Prepend a newline so that the model's dummy prefix does not attach to the pre-token.
        return self.count_whole(f"\n{pre_token}") - self._opening_pieces

    def count_whole(self, text: str) -> int:
        return len(self._model.encode(text))


Splitter = _JsonSplitter | _SentencePieceSplitter


class Frequencies(NamedTuple):
    """Sparse counts: ``pre_tokens[code[i]]`` occurs ``frequency[i]`` times in ``document[i]``."""

    pre_tokens: pa.Array
    document: np.ndarray
    code: np.ndarray
    frequency: np.ndarray


def dummy_prefix(model: SentencePieceProcessor) -> str:
    """Return the space that a SentencePiece model prepends to every text, or "" if it adds none."""
    return " " if model.normalize("a").startswith(SPACE_MARK) else ""


def with_prefix(texts: pa.Array, prefix: str) -> pa.Array:
    """Prepend ``prefix`` to each non-empty text."""
    return pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, prefix)
    )


class FrequencyCounter:
    """Counts pre-tokens per batch, keeping a bounded cache of word splits across batches."""

    def __init__(self, splitter: Splitter):
        self._splitter = splitter
        self._words = pa.array([], pa.large_binary())
        self._parts = pa.array([], pa.list_(pa.string()))

    def count(self, texts: pa.Array) -> Frequencies:
        """Count the pre-tokens of each text."""
        data, offsets = flatten_to_bytes(with_prefix(texts, self._splitter.prefix))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
        ) & ~_IS_SPACE_LAST_BYTE[data[:-1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        word_doc_idx = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(boundaries, offsets))
        )

        splits = self._split(words.dictionary)
        word_idx = words.indices.to_numpy()
        pre_tokens = splits.flatten().dictionary_encode()
        sizes = list_lengths(splits)
        codes = pre_tokens.indices.to_numpy()[
            ranges(lengths_to_offsets(sizes)[word_idx], sizes[word_idx])
        ]
        doc_idx = np.repeat(word_doc_idx, sizes[word_idx])
        packed_keys, counts = np.unique(doc_idx << 32 | codes, return_counts=True)
        return Frequencies(
            pre_tokens.dictionary, packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts
        )

    def _split(self, words: pa.Array) -> pa.Array:
        """Return the pre-tokens of each of the distinct ``words``, reusing cached splits."""
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(indices < 0)
        indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = (
            words.take(cache_misses)
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
        )
        new_splits = pa.array(map(self._splitter.split, new_words), self._parts.type)
        splits = pa.concat_arrays([self._parts, new_splits])
        if self._words.nbytes < _MAX_CACHE_BYTES:
            self._words, self._parts = (
                pa.concat_arrays([self._words, words.take(cache_misses)]),
                splits,
            )
        return splits.take(indices)
