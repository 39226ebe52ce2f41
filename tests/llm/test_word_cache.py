"""Test that word cache lookups match uncached encoding across hits, misses and evictions."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fanfare.llm.word_cache import WordCache

WORDS = st.lists(st.sampled_from([b"\0", b"a", b"b", b"12345678"]), max_size=5).map(
    b"".join
)


def spelled(word):
    return word[::-1] * 2


def look_up(cache, words):
    """Return the lookup results and the cache misses passed to the encoder."""
    cache_misses = []

    def encode(uncached_words):
        cache_misses.extend(uncached_words.to_pylist())
        return pa.array(map(spelled, cache_misses), pa.large_binary())

    return (
        cache.look_up(pa.array(words, pa.large_binary()), encode).to_pylist(),
        cache_misses,
    )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.lists(WORDS)),
    st.sampled_from([0, 200, 10**6]),
    st.sampled_from([1, 3, 16]),
)
def test_results_are_independent_of_collisions_and_cache_size(
    batches, max_bytes, slot_bits
):
    cache = WordCache(max_bytes, slot_bits)
    for words in batches * 2:
        assert look_up(cache, words)[0] == list(map(spelled, words))


def test_word_is_encoded_once_regardless_of_adjacent_words():
    cache = WordCache()
    assert look_up(cache, [b"to", b"be", b"to", b"considerable"])[1] == [
        b"to",
        b"be",
        b"considerable",
    ]
    assert look_up(cache, [b"considerable", b"or", b"be", b"to"])[1] == [b"or"]


def test_distinguishes_words_with_same_prefix_and_suffix():
    cache = WordCache()
    for middle in (b"x", b"y", b"x", b"xx"):
        word = b"same head" + middle + b"same tail"
        assert look_up(cache, [word])[0] == [spelled(word)]


def test_cache_stays_within_max_bytes():
    cache = WordCache(max_bytes=1000)
    for length in (*range(1, 200), 100_000):
        look_up(cache, [b"a" * length])
        assert cache.stored_bytes <= 1000


def test_cache_remains_usable_after_encoding_error():
    cache = WordCache()
    look_up(cache, [b"known"])
    with pytest.raises(ZeroDivisionError):
        cache.look_up(pa.array([b"new"], pa.large_binary()), lambda _: 1 / 0)
    assert look_up(cache, [b"known", b"new"]) == (
        [spelled(b"known"), spelled(b"new")],
        [b"new"],
    )
