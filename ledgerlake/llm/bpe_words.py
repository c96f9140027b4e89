"""Vectorized pre-tokenization: split batches of text into the words that byte-level BPE encodes independently.

A word is a run of letters, numbers or other symbols with an optional leading space; an English
contraction; or a run of whitespace, excluding its last character when more text follows. Each rule
depends on only a few adjacent characters, so the rules are applied to entire code point arrays at once.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex, pre_tokenizers

from ledgerlake.llm.batches import expand_ranges

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Contraction suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _character_classes() -> np.ndarray:
    """Return the character class of every code point. Letters and numbers too new for ``tokenizers`` are ``_OTHER``."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _SPACE: r"\s+",
    }.items():
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class

    recent_chars = "".join(
        char
        for char in regex.findall(r"[\p{L}\p{N}]", all_chars)
        if unicodedata.category(char) == "Cn"
    )
    unrecognized = pre_tokenizers.Split(
        Regex(r"[\p{L}\p{N}]+"), "removed"
    ).pre_tokenize_str(recent_chars)
    classes[[ord(char) for segment, _ in unrecognized for char in segment]] = _OTHER
    return classes


def _find_word_starts(
    code_points: np.ndarray, classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts. Words never cross a segment boundary, and ``is_boundary[-1]`` must be true."""
    is_start = is_boundary | (classes != np.roll(classes, 1))
    is_last_space = (classes[:-1] == _SPACE) & is_start[1:] & ~is_boundary[1:]
    is_start[:-1] |= is_last_space
    is_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points[:-1] == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_boundary[matches + offset]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


class PreTokenizer:
    """Splits each text into UTF-8 encoded words. An added token is a single word and ends the preceding segment."""

    def __init__(self, added_tokens: Iterable[str] = ()):
        pattern = "|".join(map(regex.escape, sorted(added_tokens, reverse=True)))
        self._added = regex.compile(f"({pattern or '(?!)'})")
        self._classes = _character_classes()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        segments = [self._added.split(text) for text in texts.to_pylist()]
        sizes = np.fromiter(map(len, chain.from_iterable(segments)), np.int64)
        is_added_token = np.array(
            [
                index % 2
                for text_segments in segments
                for index in range(len(text_segments))
            ],
            bool,
        )
        segment_offsets = np.append(0, np.cumsum(sizes))
        # The trailing newline is a sentinel outside any text. Its word start marks the end of the last real word.
        joined = "".join([*chain.from_iterable(segments), "\n"])

        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        is_boundary = np.zeros(len(joined), bool)
        is_boundary[segment_offsets] = True
        is_start = _find_word_starts(
            code_points, self._classes[code_points], is_boundary
        )
        is_start[
            expand_ranges(
                segment_offsets[:-1][is_added_token] + 1, sizes[is_added_token] - 1
            )
        ] = False
        word_starts = np.flatnonzero(is_start)

        data = joined.encode()
        byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 != 0b10)[
            word_starts
        ].astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(word_starts) - 1,
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
        )
        text_offsets = segment_offsets[np.cumsum([0, *map(len, segments)])]
        return pa.ListArray.from_arrays(
            pa.array(np.searchsorted(word_starts, text_offsets), pa.int32()), words
        )
