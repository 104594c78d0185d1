"""Vectorized pre-tokenization with the split pattern of GPT-2 style vocabularies.

Match boundaries depend only on the classes of a few neighbouring characters, so all boundaries in
a batch of texts can be found by comparing shifted arrays.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from hourcast.llm import arrays

# The split pattern used with GPT-2 style rank files, and the contractions it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d"

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _BLANK: r"\s"}


@cache
def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class, using tiktoken's Unicode version.

    The JVM and Python ship older Unicode versions and would classify newer letters as symbols.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = code_points.astype("<u4").tobytes().decode("utf-32-le")
    ranks = {bytes([value]): value for value in range(256)}
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        matcher = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        matched = bytes(matcher.encode_ordinary(characters)).decode()
        classes[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = char_class
    return classes


def _classify_bytes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the class of the character it belongs to."""
    byte_classes = classes[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    codes = np.frombuffer(data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4")
    byte_classes[non_ascii] = np.repeat(
        classes[codes], 2 + (codes > 0x7FF) + (codes > 0xFFFF)
    )
    return byte_classes


def split_words(texts: pa.Array, classes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return all ``SPLIT_PATTERN`` matches as binary values, and each text's offsets into them.

    Texts must be valid UTF-8; nulls yield no matches. ``classes`` is ``character_classes()``.
    """
    data, offsets = arrays.flat_bytes(texts)
    byte_classes = _classify_bytes(data, classes)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_run_end = (byte_classes[:-1] != byte_classes[1:]) & ~is_boundary[1:-1]
    is_boundary[1:-1] |= is_run_end & (data[:-1] != ord(" "))

    # Split off the last whitespace character before non-whitespace. It is at most three bytes long.
    last_whitespace = np.flatnonzero(is_run_end & (byte_classes[:-1] == _BLANK))
    for _ in range(2):
        last_whitespace -= data[last_whitespace] & 0xC0 == 0x80
    is_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    remaining_bytes = (
        offsets[np.searchsorted(offsets, apostrophes, side="right")] - apostrophes
    )
    for contraction in _CONTRACTIONS:
        starts = apostrophes[remaining_bytes >= len(contraction)]
        for position, byte in enumerate(contraction):
            starts = starts[data[starts + position] == byte]
        is_boundary[starts + 1], is_boundary[starts + len(contraction)] = False, True

    boundaries = np.flatnonzero(is_boundary)
    return arrays.to_binary_column(data, boundaries), np.searchsorted(
        boundaries, offsets
    )
