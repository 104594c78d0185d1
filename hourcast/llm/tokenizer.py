"""Encode texts with a ``tokenizers`` file, caching the token ids of each distinct word per task."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hourcast.llm import arrays

# A tokenizer with this pipeline drops whitespace, lowercases, and never merges a letter with a
# following non-letter, so its words can be encoded independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_FIRST_BYTE_OF_COMBINING_MARKS = 0xCC
_MAX_CACHE_BYTES = 32 << 20
_BYTES_PER_STEP = 1 << 16


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


def _is_wordwise(definition: dict) -> bool:
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_SPLITTERS
        and not any(token["normalized"] for token in definition["added_tokens"])
    )


class Encoder:
    """Produces the same token ids as ``Tokenizer.encode`` with ``add_special_tokens=False``."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.wordwise = _is_wordwise(json.loads(definition))
        self.added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._model = self.tokenizer.model
        # Disable the library's word cache: it outlives its tokenizer and leaks memory in reused workers.
        if self.wordwise and hasattr(self._model, "_resize_cache"):
            self._model._resize_cache(0)
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. ``texts`` must not contain nulls."""
        needs_fallback = np.full(len(texts), not self.wordwise)
        for token in self.added:
            needs_fallback |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        ids = pa.concat_arrays(
            [
                self._by_word(texts.filter(~needs_fallback)),
                self._by_library(texts.filter(needs_fallback)),
            ]
        ).take(np.argsort(np.argsort(needs_fallback, kind="stable")))
        pa.default_memory_pool().release_unused()
        return ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def _by_library(self, texts: pa.Array) -> pa.Array:
        chunks = [self.ids[:0]]
        for block in arrays.iter_text_blocks(texts, _BYTES_PER_STEP):
            chunks.append(
                pa.array(list(map(self._ids, block.to_pylist())), self.ids.type)
            )
        return pa.concat_arrays(chunks)

    def _ids(self, text: str) -> list[int]:
        """Encode a single text. The batch API would start threads that Spark has not allocated."""
        if self.wordwise and text.isascii() and text.isalpha() and text.islower():
            return [token.id for token in self._model.tokenize(text)]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _by_word(self, texts: pa.Array) -> pa.Array:
        if not len(texts):
            return self.ids[:0]
        words, counts = zip(
            *map(_split_independent_words, arrays.iter_text_blocks(texts))
        )
        words = pa.concat_arrays(words).dictionary_encode()
        ids = self._remembered(words.dictionary).take(words.indices)
        bounds = ids.offsets.to_numpy()[
            arrays.lengths_to_bounds(np.concatenate(counts))
        ]
        return arrays.to_list_column(ids.values, bounds)

    def _remembered(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, calling the tokenizer only on cache misses."""
        if self.words.nbytes + self.ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        hits = pc.index_in(self.words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(misses))
        self.words = pa.concat_arrays([self.words, misses])
        self.ids = pa.concat_arrays([self.ids, self._by_library(misses)])
        return self.ids.take(cache_indices)


def _split_independent_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and between an ASCII letter and a following ASCII non-letter.

    ASCII letters are also lowercased, except before a combining mark, where case affects NFC
    composition.
    """
    data, bounds = arrays.flat_bytes(texts)
    next_byte = np.append(data, np.uint8(0))[1:]
    lowercased = arrays.ascii_lower(data)
    is_letter = np.append(lowercased - np.uint8(ord("a")) < 26, False)
    split_points = (
        np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & (next_byte < 0x80)) + 1
    )
    starts, ends = arrays.find_word_boundaries(
        data, np.concatenate([bounds, split_points])
    )
    data = np.where(next_byte < _FIRST_BYTE_OF_COMBINING_MARKS, lowercased, data)
    words = arrays.to_binary_column(
        data[~arrays.is_ascii_whitespace(data)], arrays.lengths_to_bounds(ends - starts)
    )
    return words.view(pa.large_string()), np.diff(np.searchsorted(starts, bounds))
