r"""Split texts into pre-tokens, the segments that byte-level BPE never merges across.

Pre-tokens are the matches of `'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`, plus the
special tokens. A boundary depends only on neighbouring characters, so vectorized comparisons find all boundaries
without creating a Python string per pre-token.
"""

import re
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from martwright.llm.batches import flatten_bytes

# Suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNKNOWN, _OTHER, _LETTER, _NUMBER, _SPACE = range(5)
_CLASS_PATTERNS = {_LETTER: r"\p{L}+", _NUMBER: r"\p{N}+", _SPACE: r"\s+"}


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens. Text `n` is `sequence[offsets[n] : offsets[n + 1]]`, as `distinct` indices."""

    distinct: pa.Array
    sequence: np.ndarray
    offsets: np.ndarray


class PreTokenizer:
    """Splits texts into pre-tokens. Special tokens stay intact and act as boundaries wherever they occur."""

    def __init__(self, special_tokens: Iterable[bytes]):
        longest_first = sorted(
            (token.decode() for token in special_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, longest_first)) or r"\A(?!)")

    def split(self, texts: pa.Array) -> PreTokens:
        data, text_offsets = flatten_bytes(texts)
        character_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        is_start = self._starts(
            data.tobytes().decode(), np.searchsorted(character_offsets, text_offsets)
        )
        offsets = character_offsets[is_start]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        return PreTokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(offsets, text_offsets),
        )

    def _starts(self, joined_text: str, text_starts: np.ndarray) -> np.ndarray:
        """Return a boolean mask of pre-token starts, with one entry per character plus one for the end."""
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
        classes = _classify_code_points(code_points)
        text_spans = pairwise(text_starts.tolist())
        special_spans = [
            match.span()
            for span in text_spans
            for match in self._special.finditer(joined_text, *span)
        ]
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[text_starts] = is_boundary[np.array(special_spans, np.int64)] = True

        is_start = is_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        # Split off the last whitespace character before a word, and attach it to the word if it is an ASCII space.
        precedes_word = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
        )
        is_start[:-2] |= precedes_word
        is_start[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

        for pos in np.flatnonzero(is_start[:-1] & (code_points == ord("'"))).tolist():
            for suffix in CONTRACTIONS:
                end = pos + 1 + len(suffix)
                if joined_text.startswith(suffix, pos + 1) and not (
                    is_boundary[pos + 1] or is_boundary[end - 1]
                ):
                    is_start[pos + 1], is_start[end] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return is_start


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify each code point using the tokenizers library's Unicode tables, which differ from Python's."""
    class_table = np.full(int(code_points.max(initial=0)) + 1, _UNKNOWN, np.uint8)
    class_table[code_points] = _OTHER
    distinct_chars = "".join(map(chr, np.flatnonzero(class_table).tolist()))
    for character_class, pattern in _CLASS_PATTERNS.items():
        for matched_chars, _ in Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str(distinct_chars):
            class_table[list(map(ord, matched_chars))] = character_class
    return class_table[code_points]
