"""Shingle sets and per-task operations on bounded groups of them: union, candidate pruning and Jaccard comparison."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from martwright.llm.batches import lengths_to_offsets
from martwright.llm.words import hash_words, hash_windows

# Shingles per block when multiplying two groups' matrices. Caps each block at 16 kB per member.
_PRODUCT_COLUMNS = 4096
_LIST_FIELDS = ("set_ids", "copies", "sizes", "union")
GROUP_TYPE = pa.struct(
    [*((name, pa.list_(pa.int64())) for name in _LIST_FIELDS), ("places", pa.binary())]
)


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their `shingle_words`-word shingle sets is at least `percent`."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and the similarity must be from 1 to 100 percent"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text. A text with too few words becomes one shingle."""
        word_hashes, offsets = hash_words(pc.ascii_lower(texts))
        window_offsets = range(self.shingle_words)
        shingles = hash_windows(word_hashes, window_offsets)
        sets = []
        for start, end in pairwise(offsets.tolist()):
            is_short = end - start < self.shingle_words
            hashes = (
                hash_windows(word_hashes[start:end], window_offsets)[:1]
                if is_short
                else shingles[start : end - window_offsets[-1]]
            )
            sets.append(_sorted_unique(hashes))
        return sets

    def links(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


@dataclass(frozen=True)
class Group:
    """A group of similar sets, stored as the `union` of their shingles and concatenated indices into it (`places`)."""

    set_ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls, set_ids: np.ndarray, copies: np.ndarray, sets: Sequence[np.ndarray]
    ) -> "Group":
        shingles = np.concatenate(sets)
        union = _sorted_unique(shingles)
        return cls(
            set_ids,
            copies,
            np.array([len(member) for member in sets]),
            union,
            np.searchsorted(union, shingles),
        )

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> "Group":
        arrays = (row[name].values.to_numpy() for name in _LIST_FIELDS)
        return cls(
            *arrays,
            np.cumsum(
                np.frombuffer(zstandard.decompress(row["places"].as_py()), np.int32)
            )
        )

    def to_row(self) -> dict:
        """Serialize the group as `GROUP_TYPE`. Similar members have nearly identical indices, which compress well."""
        deltas = np.diff(self.places, prepend=0).astype(np.int32)
        return vars(self) | {"places": zstandard.compress(deltas.tobytes(), 1)}

    def probes(
        self, shared_shingles: np.ndarray, group_counts: np.ndarray, percent: int
    ) -> dict[str, np.ndarray]:
        """Return the prefix shingles used to find candidate groups, given how many groups contain each shared shingle.

        Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): with shingles sorted by group frequency, the first common
        shingle of two matching sets lies in a short prefix of both, and in a shorter one (`is_leading`) of the smaller.
        """
        frequencies = np.ones(len(self.union), np.int64)
        frequencies[np.searchsorted(self.union, shared_shingles)] = group_counts
        min_sizes = np.full(len(frequencies), self.sizes.max())
        max_sizes = np.zeros(len(frequencies), np.int64)
        is_leading = np.zeros(len(frequencies), bool)
        for start, end in pairwise(lengths_to_offsets(self.sizes).tolist()):
            size = end - start
            indices = self.places[start:end]
            prefix = indices[
                np.argsort(frequencies[indices], kind="stable")[
                    : size * (100 - percent) // 100 + 1
                ]
            ]
            min_sizes[prefix], max_sizes[prefix] = np.minimum(
                min_sizes[prefix], size
            ), np.maximum(max_sizes[prefix], size)
            is_leading[prefix[: size * (100 - percent) // (100 + percent) + 1]] = True
        columns = {
            "shingle": self.union,
            "smallest": min_sizes,
            "largest": max_sizes,
            "is_leading": is_leading,
        }
        return {
            name: column[(max_sizes > 0) & (frequencies > 1)]
            for name, column in columns.items()
        }

    def qualifying(
        self, is_common: np.ndarray, other: "Group", similarity: Similarity
    ) -> np.ndarray:
        """Return the members that could match a member of `other`, using overlap with its union as an upper bound."""
        max_overlap = np.add.reduceat(
            is_common[self.places], lengths_to_offsets(self.sizes)[:-1], dtype=np.int64
        )
        max_overlap = np.minimum(max_overlap, other.sizes.max())
        return np.flatnonzero(
            similarity.links(
                max_overlap, self.sizes, np.maximum(max_overlap, other.sizes.min())
            )
        )

    def matrices(
        self, members: np.ndarray, is_common: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the binary incidence matrix of members by common shingles, in column blocks."""
        member_to_row = np.full(len(self.sizes), -1)
        member_to_row[members] = np.arange(len(members))
        rows = np.repeat(member_to_row, self.sizes)
        is_selected = (rows >= 0) & is_common[self.places]
        rows = rows[is_selected]
        columns = (np.cumsum(is_common) - 1)[self.places[is_selected]]
        width = int(is_common.sum())
        for start in range(0, width, _PRODUCT_COLUMNS):
            block = np.zeros(
                (len(members), min(_PRODUCT_COLUMNS, width - start)), np.float32
            )
            in_block = (columns >= start) & (columns < start + _PRODUCT_COLUMNS)
            block[rows[in_block], columns[in_block] - start] = 1
            yield block


def compare_groups(
    left: Group, right: Group, similarity: Similarity
) -> Iterator[tuple[int, int, int]]:
    """Compare two groups, or a group with itself, skipping members whose overlap upper bound rules out a match.

    Matches are aggregated rather than listed as pairs. For each matched member, yield its `set_id`, an `anchor` that
    labels its connected component and the number of documents it matches, both local to this comparison.
    """
    if left is right:
        in_right = in_left = np.bincount(left.places) > 1
    else:
        in_right = _isin_sorted(left.union, right.union)
        in_left = _isin_sorted(right.union, left.union)
    rows = left.qualifying(in_right, right, similarity)
    columns = right.qualifying(in_left, left, similarity)
    if not (len(rows) and len(columns)):
        return
    blocks = zip(left.matrices(rows, in_right), right.matrices(columns, in_left))
    overlap = sum(
        (left_block @ right_block.T).astype(np.int64)
        for left_block, right_block in blocks
    )
    adjacency = similarity.links(overlap, left.sizes[rows, None], right.sizes[columns])
    if left is right:
        np.fill_diagonal(adjacency, True)

    row_anchors, column_anchors = (
        left.set_ids[rows[labels]] for labels in _label_bipartite_components(adjacency)
    )
    if left is right:
        sides = [
            (
                left.set_ids[rows],
                row_anchors,
                adjacency @ left.copies[rows] - left.copies[rows],
            )
        ]
    else:
        sides = [
            (left.set_ids[rows], row_anchors, adjacency @ right.copies[columns]),
            (right.set_ids[columns], column_anchors, left.copies[rows] @ adjacency),
        ]
    for side in sides:
        yield from (
            member for member in zip(*(column.tolist() for column in side)) if member[2]
        )


def _label_bipartite_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a bipartite adjacency matrix with the first row of its connected component."""
    row_labels = np.full(adjacency.shape[0], -1)
    column_labels = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        rows = [root] if row_labels[root] < 0 else []
        while len(rows):
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_labels < 0))
            row_labels[rows] = column_labels[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_labels < 0))
    return row_labels, column_labels


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
