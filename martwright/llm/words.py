"""64-bit hashing of words and word n-grams."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Any odd number with well-mixed bits will do; this one is 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat array of word hashes, plus each text's offset into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    unique_words = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )[words.indices.to_numpy()]
    empty_indices = np.flatnonzero(hashes == xxh3_64_intdigest(b""))
    offsets = word_lists.offsets.to_numpy()
    return np.delete(hashes, empty_indices).view(np.int64), offsets - np.searchsorted(
        empty_indices, offsets
    )


def hash_windows(word_hashes: np.ndarray, window_offsets: Sequence[int]) -> np.ndarray:
    """Return one hash per position, combining the words at `window_offsets` from it. The end is zero-padded."""
    padded = np.pad(word_hashes.view(np.uint64), (0, max(window_offsets)))
    hashes = np.full(
        len(word_hashes),
        sum(1 << offset for offset in window_offsets) % 2**64,
        np.uint64,
    )
    for offset in window_offsets:
        hashes += padded[offset : offset + len(word_hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)
