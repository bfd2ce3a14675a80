"""A byte-level BPE vocabulary that encodes words by greedy longest match and verifies the result.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that BPE
would encode the pair's bytes as those two tokens (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA", 2024). A cheap greedy encoding can therefore be verified, and only words that fail need the full merge loop.
"""

import json
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.batches import (
    flatten_bytes,
    list_array_from_offsets,
    lengths_to_offsets,
)

_NEVER, _STALE = np.iinfo(np.int32).max, -1
# Chunk size for greedy matching, so that a very long word is processed in parallel. Chunk boundaries are verified too.
_GUESS_BYTES = 256


class Vocabulary:
    """The tokens and merges from a `tokenizer.json` file of the tokenizers library."""

    def __init__(self, tokenizer_json: str):
        """Read the file's content. Raises ValueError for a tokenizer that is not plain byte-level BPE."""
        tokenizer = json.loads(tokenizer_json)
        _validate_byte_level_bpe(tokenizer)
        vocab = tokenizer["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        self.special = {
            token["content"].encode(): token["id"]
            for token in tokenizer["added_tokens"]
        }
        id_to_bytes = {token_id: token for token, token_id in self.special.items()}
        id_to_bytes |= {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token_id not in id_to_bytes
        }
        self.size = max(id_to_bytes) + 1
        self.spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.size)],
            pa.large_binary(),
        )
        self._byte_tokens = np.array(
            [
                vocab[character]
                for character in sorted(char_to_byte, key=char_to_byte.get)
            ],
            np.int32,
        )

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in tokenizer["model"]["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int64,
        )
        self._index_merges(*merges.reshape(-1, 3).T)
        self._index_spellings(
            {
                id_to_bytes[token_id]: token_id
                for token_id in (*self._byte_tokens, *self._merged)
            }
        )

    def _index_merges(
        self, left_ids: np.ndarray, right_ids: np.ndarray, merged_ids: np.ndarray
    ) -> None:
        ranks = np.arange(len(merged_ids))
        self._merged = merged_ids
        self._pairs = pd.Index(left_ids * self.size + right_ids)
        self._rank, self._left, self._right = np.full((3, self.size), -1)
        self._rank[merged_ids], self._left[merged_ids], self._right[merged_ids] = (
            ranks,
            left_ids,
            right_ids,
        )
        is_ordered = (
            (self._rank[merged_ids] == ranks)
            & (self._rank[left_ids] < ranks)
            & (self._rank[right_ids] < ranks)
        )
        if not (is_ordered.all() and self.compatible(left_ids, right_ids, ranks).all()):
            raise ValueError(
                "Each token must arise from exactly one merge of earlier tokens, as after BPE training"
            )

    def _index_spellings(self, bytes_to_id: dict[bytes, int]) -> None:
        """Build a trie. Node 0 is the root, and edge `n`, keyed by its parent node and byte, leads to node `n + 1`."""
        prefixes = sorted(
            {
                token[:length]
                for token in bytes_to_id
                for length in range(len(token) + 1)
            }
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        self._node_tokens = np.array(
            [bytes_to_id.get(prefix, -1) for prefix in prefixes]
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token. A special token's string maps directly to its id."""
        greedy = self.guess(words)
        tokens = greedy.values.to_numpy()
        word_indices = greedy.value_parent_indices().to_numpy()
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        needs_merge = np.zeros(len(words), bool)
        needs_merge[
            word_indices[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        ] = True

        special = pa.array(
            [[token_id] for token_id in self.special.values()], greedy.type
        )
        encodings = pa.concat_arrays(
            [special, greedy, self.merge(words.filter(needs_merge))]
        )
        regular_indices = len(special) + np.where(
            needs_merge, len(words) + np.cumsum(needs_merge) - 1, np.arange(len(words))
        )
        return encodings.take(
            pc.coalesce(
                pc.index_in(words, pa.array(list(self.special), words.type)),
                regular_indices,
            )
        )

    def guess(self, words: pa.Array) -> pa.ListArray:
        """Tokenize by greedy left-to-right longest match, vectorized across all words."""
        data, offsets = flatten_bytes(words)
        long_words = np.flatnonzero(np.diff(offsets) > _GUESS_BYTES)
        split_points = [
            np.arange(offsets[word] + _GUESS_BYTES, offsets[word + 1], _GUESS_BYTES)
            for word in long_words
        ]
        bounds = np.sort(np.concatenate([offsets, *split_points]))
        token_at = np.full(len(data), -1, np.int32)
        positions, ends = bounds[:-1], bounds[1:]
        while len(positions):
            token_at[positions], lengths = self._longest_tokens(data, positions, ends)
            is_active = positions + lengths < ends
            positions = (positions + lengths)[is_active]
            ends = ends[is_active]
        return _collect_word_tokens(token_at, offsets)

    def _longest_tokens(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        tokens, lengths, nodes = np.zeros((3, len(starts)), np.int64)
        active, depth = np.arange(len(starts)), 0
        while len(active):
            nodes = (
                self._edges.get_indexer(nodes * 256 + data[starts[active] + depth]) + 1
            )
            depth += 1
            node_tokens = self._node_tokens[nodes]
            matches = np.flatnonzero(node_tokens >= 0)
            tokens[active[matches]], lengths[active[matches]] = (
                node_tokens[matches],
                depth,
            )
            remaining = np.flatnonzero(
                (nodes > 0) & (starts[active] + depth < ends[active])
            )
            active = active[remaining]
            nodes = nodes[remaining]
        return tokens, lengths

    def compatible(
        self,
        left_ids: np.ndarray,
        right_ids: np.ndarray,
        rank_limit: np.ndarray | int = _NEVER,
    ) -> np.ndarray:
        """Check, for each token pair, that no merge across its boundary ranks below `rank_limit`.

        Undo the merges that formed the two tokens, latest first. At each step, the sub-tokens on either side of the
        boundary must not have a merge that would have preceded the one just undone. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left_ids), bool)
        active = np.arange(len(left_ids))
        while len(active):
            boundary_ranks = self._pairs.get_indexer(
                left_ids * np.int64(self.size) + right_ids
            )
            has_conflict = (boundary_ranks >= 0) & (boundary_ranks < rank_limit)
            is_compatible[active[has_conflict]] = False
            left_ranks = self._rank[left_ids]
            right_ranks = self._rank[right_ids]
            undo_left = left_ranks > right_ranks
            remaining = np.flatnonzero(~has_conflict & (undo_left | (right_ranks >= 0)))
            rank_limit = np.where(undo_left, left_ranks, right_ranks + 1)[remaining]
            left_ids = np.where(undo_left, self._right[left_ids], left_ids)[remaining]
            right_ids = np.where(undo_left, right_ids, self._left[right_ids])[remaining]
            active = active[remaining]
        return is_compatible

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Run standard BPE. Each round applies the lowest-ranked merge of every unfinished word, left to right."""
        data, offsets = flatten_bytes(words)
        token_at = self._byte_tokens[data]
        is_last = np.zeros(len(data), bool)
        is_last[offsets[1:] - 1] = True
        # For each token of an unfinished word, track its start position and the rank of its merge with the next token.
        positions = np.arange(len(data))
        ranks = self._ranks_after(token_at, positions, is_last, positions)
        while len(positions):
            starts = np.flatnonzero(np.append(True, is_last))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts[:-1]), np.diff(starts)
            )
            is_active = min_ranks != _NEVER
            pair_starts = _drop_overlapping_merges(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            token_at[positions[pair_starts]], token_at[positions[pair_starts + 1]] = (
                self._merged[ranks[pair_starts]],
                -1,
            )
            is_last[pair_starts], is_active[pair_starts + 1] = (
                is_last[pair_starts + 1],
                False,
            )
            ranks[pair_starts] = ranks[pair_starts - 1] = _STALE
            remaining = np.flatnonzero(is_active)
            positions = positions[remaining]
            ranks = ranks[remaining]
            is_last = is_last[remaining]
            stale = np.flatnonzero(ranks == _STALE)
            ranks[stale] = self._ranks_after(token_at, positions, is_last, stale)
        return _collect_word_tokens(token_at, offsets)

    def _ranks_after(
        self,
        token_at: np.ndarray,
        positions: np.ndarray,
        is_last: np.ndarray,
        indices: np.ndarray,
    ) -> np.ndarray:
        left_ids = token_at[positions[indices]]
        right_ids = token_at[positions.take(indices + 1, mode="clip")]
        ranks = self._pairs.get_indexer(left_ids * np.int64(self.size) + right_ids)
        return np.where((ranks < 0) | is_last[indices], _NEVER, ranks).astype(np.int32)

    def decode(self, sequences: pa.ListArray) -> Sequence[str]:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        token_bytes = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= self.size))
        )
        data, offsets = flatten_bytes(token_bytes.fill_null(b""))
        bounds = offsets[lengths_to_offsets(sequences.value_lengths().to_numpy())]
        return [
            data[start:end].tobytes().decode(errors="replace")
            for start, end in pairwise(bounds)
        ]


def _collect_word_tokens(token_at: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Group token ids by word. `token_at` holds the id of the token starting at each byte, or -1 if there is none."""
    token_starts = np.flatnonzero(token_at >= 0)
    return list_array_from_offsets(
        token_at[token_starts], np.searchsorted(token_starts, offsets)
    )


def _drop_overlapping_merges(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other index in each consecutive run, so that merges do not overlap (as they would in "aaaa")."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_starts) % 2 == 0]


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte map. Visible Latin-1 bytes use their own code point; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _validate_byte_level_bpe(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, affixes, dropout or prefix space"
        )
