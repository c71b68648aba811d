"""Task-local NumPy helpers for sets of word n-grams (shingles): hashing, MinHash signatures and intersections."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest, xxh32_intdigest

SIGNATURE_SIZE = 128
BYTES_PER_SLOT = 4

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PERMUTATION_MULTIPLIERS = np.array(
    [xxh32_intdigest(b"", seed) | 1 for seed in range(SIGNATURE_SIZE)], np.uint32
)
_MAX_CELLS_PER_BATCH = 1 << 20


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return a 64-bit hash of each `width`-word shingle. A shorter or empty text yields a single shingle."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
    width = min(width, len(word_hashes))
    hashes = np.ones(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        hashes = (
            hashes ^ word_hashes[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def minhash_signature(hashes: np.ndarray) -> bytes:
    """Compute a MinHash signature: for each of SIGNATURE_SIZE slots, the minimum shingle under its permutation.

    The probability that two sets match in a slot equals their Jaccard similarity. The output holds the first byte of
    every slot, then the second byte, and so on, so that a prefix of the signature is a coarser sketch of the set.
    """
    keys = (hashes >> np.uint64(32)).astype(np.uint32)
    fingerprints = hashes.astype("<u4")
    batch_size = max(1, _MAX_CELLS_PER_BATCH // len(keys))
    min_indices = [
        (_PERMUTATION_MULTIPLIERS[slot : slot + batch_size, None] * keys).argmin(axis=1)
        for slot in range(0, SIGNATURE_SIZE, batch_size)
    ]
    return (
        fingerprints[np.concatenate(min_indices)]
        .view(np.uint8)
        .reshape(SIGNATURE_SIZE, BYTES_PER_SLOT)
        .T.tobytes()
    )


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the intersection size of every pair of left and right sets. Sets must not contain duplicate shingles."""
    left_shingles, left_set_ids = _sort_by_shingle(left)
    right_shingles, right_set_ids = _sort_by_shingle(right)
    shared = np.intersect1d(
        distinct(left_shingles), distinct(right_shingles), assume_unique=True
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    batch_size = max(1, _MAX_CELLS_PER_BATCH // max(counts.shape))
    for start in range(0, len(shared), batch_size):
        columns = shared[start : start + batch_size]
        left_matrix = _incidence_matrix(left_shingles, left_set_ids, len(left), columns)
        right_matrix = _incidence_matrix(
            right_shingles, right_set_ids, len(right), columns
        )
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values of a non-empty array in ascending order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component, given undirected edges (`src`, `dst`)."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _sort_by_shingle(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    shingles = np.concatenate(sets)
    set_ids = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )
    order = np.argsort(shingles)
    return shingles[order], set_ids[order]


def _incidence_matrix(
    shingles: np.ndarray, set_ids: np.ndarray, num_sets: int, columns: np.ndarray
) -> np.ndarray:
    in_range = slice(
        np.searchsorted(shingles, columns[0]),
        np.searchsorted(shingles, columns[-1], side="right"),
    )
    column_indices = np.searchsorted(columns, shingles[in_range])
    is_match = columns[column_indices] == shingles[in_range]
    matrix = np.zeros((num_sets, len(columns)), np.float32)
    matrix[set_ids[in_range][is_match], column_indices[is_match]] = 1
    return matrix
