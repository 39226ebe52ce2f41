"""Cache of token ids by word, backed by flat arrays to avoid a Python object per word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fanfare.llm.corpus import unpack_bytes, view_bytes

_HEAD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TAIL_MULTIPLIER = np.uint64(0xC2B2AE3D27D4EB4F)


class WordCache:
    """Direct-mapped cache (one word per slot) that is cleared when it exceeds `max_bytes`.

    A cache hit requires an exact byte match with the word in the slot, so a hash collision causes
    re-encoding but never returns the wrong ids.
    """

    def __init__(self, max_bytes: int = 48 * 1024 * 1024, slot_bits: int = 22) -> None:
        self._max_bytes = max_bytes
        self._slot_bits = slot_bits
        self._clear()

    @property
    def stored_bytes(self) -> int:
        return self._words.stored_bytes + self._ids.stored_bytes

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each word's token ids as a binary value, calling `encode` on distinct misses."""
        slots = (_hash_words(words) >> np.uint64(64 - self._slot_bits)).view(np.int64)
        entries = self._entries.take(slots)
        is_miss = pc.not_equal(self._words.take(entries), words)
        miss_indices = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        new_words = words.take(miss_indices).dictionary_encode()
        self._ids.extend(encode(new_words.dictionary))
        entries[miss_indices] = len(self._words) + new_words.indices.to_numpy()
        self._words.extend(new_words.dictionary)
        self._entries[slots[miss_indices]] = entries[miss_indices]
        token_ids = self._ids.take(entries)
        if self.stored_bytes > self._max_bytes:
            self._clear()
        return token_ids

    def _clear(self) -> None:
        # Unused slots point to the sentinel entry 0: the empty word, which has no token ids.
        self._entries = np.zeros(1 << self._slot_bits, np.int32)
        self._words, self._ids = _BinaryBuffer(), _BinaryBuffer()


class _BinaryBuffer:
    """Append-only buffer of binary values, initialised with a single empty value."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = bytearray(np.zeros(2, np.int64))

    def __len__(self) -> int:
        return len(self._offsets) // 8 - 1

    @property
    def stored_bytes(self) -> int:
        return len(self._data) + len(self._offsets)

    def extend(self, values: pa.Array) -> None:
        data, offsets = unpack_bytes(values)
        self._offsets += (offsets[1:] + len(self._data)).data
        self._data += data.data

    def take(self, indices: np.ndarray) -> pa.Array:
        data = np.frombuffer(self._data, np.uint8)
        offsets = np.frombuffer(self._offsets, np.int64)
        return view_bytes(data, offsets).take(indices)


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash the first and last eight bytes of each word. The high bits are the best distributed."""
    data, offsets = unpack_bytes(words)
    padded = np.append(data, np.zeros(8, np.uint8))
    byte_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = np.diff(offsets)
    # The shift drops the bytes that belong to the next word.
    hashes = byte_windows[offsets[:-1]] << (64 - 8 * np.minimum(lengths, 8)).view(
        np.uint64
    )
    long_indices = np.flatnonzero(lengths > 8)
    hashes[long_indices] += (
        byte_windows[offsets[long_indices + 1] - 8] * _TAIL_MULTIPLIER
    )
    hashes ^= hashes >> np.uint64(32)
    hashes *= _HEAD_MULTIPLIER
    return hashes
