"""Encode word shingles as sorted arrays of 64-bit codes and compare them within a tile."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LENGTH_BITS = 5
_BITMAP_BITS_PER_SHINGLE = 2


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct codes of each text's `width`-word shingles, in ascending order.

    A code is a hash with a length prefix, so long shingles, which tend to be rare, sort first.
    """
    word_hashes, word_lengths, text_indices = _words(texts)
    word_counts = np.bincount(text_indices, minlength=len(texts))
    # Zero-pad each text so that shingles never span two texts and short texts fill one shingle.
    padded_counts = word_counts + width - 1
    total = int(padded_counts.sum())
    words = np.zeros((2, total + width - 1), np.uint64)
    positions = np.arange(len(text_indices)) + text_indices * (width - 1)
    words[0, positions], words[1, positions] = word_hashes, word_lengths

    hashes, lengths = np.zeros((2, total), np.uint64)
    for shift in range(width):
        hashes += words[0, shift : shift + total]
        hashes ^= hashes >> 32
        hashes *= _ODD_MULTIPLIER
        lengths += words[1, shift : shift + total]
    max_prefix = (1 << _LENGTH_BITS) - 1
    prefixes = max_prefix - np.minimum(lengths >> 1, max_prefix)
    codes = (prefixes << (63 - _LENGTH_BITS) | hashes >> (_LENGTH_BITS + 1)).view(
        np.int64
    )

    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    starts = np.cumsum(padded_counts) - padded_counts
    return [
        _deduplicate_sorted(codes[start : start + count])
        for start, count in zip(starts, shingle_counts)
    ]


def bitmap(codes: np.ndarray) -> bytes:
    """Build a power-of-two-sized bitmap in which each shingle flips the bit it hashes to."""
    num_bits = max(64, 1 << (len(codes) * _BITMAP_BITS_PER_SHINGLE).bit_length())
    return np.packbits(
        np.bincount(codes & (num_bits - 1), minlength=num_bits) & 1 == 1
    ).tobytes()


def find_candidate_groups(
    sizes: Sequence[int], bitmaps: Sequence[bytes], threshold: Fraction
) -> list[np.ndarray]:
    """Return the indices of each group of sets connected by pairs that pass the bitmap filter."""
    groups = np.arange(len(sizes))
    for i, candidates in _iter_candidates(np.array(sizes), bitmaps, threshold):
        should_merge = np.zeros(len(sizes), bool)
        should_merge[groups[candidates]] = True
        groups[should_merge[groups]] = groups[i]
    return [
        np.flatnonzero(groups == group)
        for group in np.flatnonzero(np.bincount(groups) > 1)
    ]


def find_similar_pairs(
    sets: Sequence[np.ndarray],
    sides: np.ndarray,
    groups: np.ndarray,
    threshold: Fraction,
    merge_groups: bool,
) -> Iterator[tuple[int, int, float]]:
    """Yield the indices and Jaccard similarity of similar sets from different sides and groups.

    The sets must be sorted by ascending size. Only pairs that pass the bitmap filter are
    intersected. With `merge_groups`, each match merges two groups, so the resulting edges form a
    spanning forest.
    """
    numerator, denominator = threshold.as_integer_ratio()
    sizes = np.array([len(codes) for codes in sets])
    for i, candidates in _iter_candidates(sizes, list(map(bitmap, sets)), threshold):
        for j in candidates[
            (sides[candidates] != sides[i]) & (groups[candidates] != groups[i])
        ]:
            if groups[j] == groups[i]:
                continue
            overlap = _overlap(sets[i], sets[j])
            union = int(sizes[i] + sizes[j]) - overlap
            if overlap * denominator >= union * numerator:
                yield i, j, overlap / union
                if merge_groups:
                    groups[groups == groups[j]] = groups[i]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, byte length and parent text index of every word."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    indices = words.indices.to_numpy()
    lengths = pc.binary_length(words.dictionary).to_numpy()[indices]
    nonempty = lengths > 0
    return (
        hashes[indices[nonempty]],
        lengths[nonempty],
        pc.list_parent_indices(word_lists).to_numpy()[nonempty],
    )


def _deduplicate_sorted(codes: np.ndarray) -> np.ndarray:
    codes = np.sort(codes)
    return np.concatenate([codes[:1], codes[1:][codes[1:] != codes[:-1]]])


def _iter_candidates(
    sizes: np.ndarray, bitmaps: Sequence[bytes], threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's index with the indices of later sets that pass the size and bitmap filters.

    Each bit that differs between two bitmaps implies a shingle present in only one of the sets,
    giving an upper bound on their overlap. This still holds after XOR-folding to a common width.
    """
    numerator, denominator = threshold.as_integer_ratio()
    width = min(map(len, bitmaps)) // 8
    reshaped = (np.frombuffer(data, np.uint64).reshape(-1, width) for data in bitmaps)
    folded = np.stack([np.bitwise_xor.reduce(segments) for segments in reshaped])
    for i, stop in enumerate(
        np.searchsorted(sizes, sizes[:-1] * denominator // numerator, "right")
    ):
        window = slice(i + 1, stop)
        size_sums = sizes[i] + sizes[window]
        distances = np.bitwise_count(folded[window] ^ folded[i]).sum(
            axis=1, dtype=np.int64
        )
        candidates = np.flatnonzero(
            (size_sums - distances) // 2 * (numerator + denominator)
            >= size_sums * numerator
        )
        if len(candidates):
            yield i, window.start + candidates


def _overlap(small: np.ndarray, large: np.ndarray) -> int:
    return int(
        np.count_nonzero(
            large.take(np.searchsorted(large, small), mode="clip") == small
        )
    )
