"""Encode batches of texts as token ids, using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from fanfare.llm.corpus import unpack_bytes, view_bytes
from fanfare.llm.word_cache import WordCache

# The dtype of token ids in binary `ids` columns. Read them with `numpy.frombuffer(ids, ID_TYPE)`.
ID_TYPE = "<u4"

_WORDS_PER_CALL = 512

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

# Latin and Cyrillic letters after an optional space, which a byte-level pre-tokenizer never splits.
_PLAIN_WORD = " ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+"

# A byte-level vocabulary maps unprintable bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_TO_CODE_POINT = np.arange(256, dtype="<u2")
_BYTE_TO_CODE_POINT[_UNPRINTABLE] = 0x100 + np.arange(len(_UNPRINTABLE))


class Encoder:
    """Produces the ids of `tokenizer.encode(text, add_special_tokens=False)`, followed by `end_id`.

    The file is read once and broadcast, so executors do not need a copy. Truncation and padding are
    disabled. A byte-level tokenizer never merges across word boundaries, so each distinct word is
    encoded once and cached. Other tokenizers receive whole texts.
    """

    def __init__(
        self, spark: SparkSession, tokenizer_file: str, end_id: int = 0
    ) -> None:
        if not 0 <= end_id < 2**32:
            raise ValueError("the end id must fit an unsigned 32-bit integer")
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.stored_type = (
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )
        self._opens_word, self._ends_word = _build_word_boundary_masks(tokenizer)
        self._keeps_plain_words = self._opens_word is not None and not any(
            re.fullmatch(_PLAIN_WORD, token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        # Workers retain broadcast values between tasks, so the word cache is reused as well.
        self._shared = spark.sparkContext.broadcast((tokenizer, []))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        data, text_starts = unpack_bytes(texts)
        boundaries = self._cuts(data, text_starts)
        encoded_words = self._cache().look_up(
            view_bytes(data, boundaries), self._encode_words
        )
        id_bytes, word_starts = unpack_bytes(encoded_words)
        ids = id_bytes.view(self.stored_type)
        offsets = word_starts[np.searchsorted(boundaries, text_starts)] // ids.itemsize
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _cuts(self, data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the word boundary offsets at which the tokenizer splits regardless of context."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_starts] = True
        if self._opens_word is not None:
            is_letter, starts_word, ends_word = (
                np.frombuffer(data.tobytes().translate(table.tobytes()), bool)
                for table in (_IS_LETTER, self._opens_word, self._ends_word)
            )
            # Trailing whitespace must not be treated as preceding the next text's first word.
            precedes_word = starts_word[1:] & ~is_boundary[1:-1]
            space, line_feed = (precedes_word & (data[:-1] == byte) for byte in b" \n")
            # A space is part of the following word, whereas a line feed is split on both sides.
            is_boundary[:-2] |= space | line_feed
            is_boundary[1:-1] |= line_feed | (is_letter[:-1] & ends_word[1:])
        return np.flatnonzero(is_boundary)

    def _cache(self) -> WordCache:
        _, cache_holder = self._shared.value
        if not cache_holder:
            # Reference cycles may be keeping an earlier job's word cache alive on this worker.
            gc.collect()
            cache_holder.append(WordCache())
        return cache_holder[0]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        tokenizer, _ = self._shared.value
        is_plain = pc.match_substring_regex(
            words.view(pa.large_string()), f"^{_PLAIN_WORD}$"
        )
        is_plain = pc.and_(is_plain, self._keeps_plain_words)
        encoded = chain(
            _encode_with_tokenizer(tokenizer, words.filter(pc.invert(is_plain))),
            _encode_with_model(tokenizer, words.filter(is_plain)),
        )
        ids, offsets = [], [0]
        for word_token_ids in encoded:
            ids.extend(word_token_ids)
            offsets.append(len(ids))
        inverse_order = pc.sort_indices(pc.sort_indices(is_plain))
        return view_bytes(np.array(ids, self.stored_type), np.array(offsets)).take(
            inverse_order
        )


def _encode_with_tokenizer(
    tokenizer: Tokenizer, words: pa.Array
) -> Iterator[Iterable[int]]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    texts = (
        word.decode(errors="replace") for word in words.to_numpy(zero_copy_only=False)
    )
    for batch in batched(texts, _WORDS_PER_CALL):
        yield from (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        )


def _encode_with_model(
    tokenizer: Tokenizer, words: pa.Array
) -> Iterator[Iterable[int]]:
    """Encode plain words directly with the model, skipping pre-tokenization, the costliest step."""
    data, starts = unpack_bytes(words)
    mapped_text = (
        np.insert(_BYTE_TO_CODE_POINT[data], starts[1:], ord(" "))
        .tobytes()
        .decode("utf-16-le")
    )
    get_id = attrgetter("id")
    return (
        map(get_id, tokens)
        for tokens in map(tokenizer.model.tokenize, mapped_text.split())
    )


def _build_word_boundary_masks(
    tokenizer: Tokenizer,
) -> tuple[np.ndarray, np.ndarray] | tuple[None, None]:
    """Return masks of the bytes that start a word after a space and that end one after a letter."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    contents = [token.content.encode() for token in added_tokens]
    if (
        tokenizer.normalizer is not None
        or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or not pre_tokenizer.use_regex
        or pre_tokenizer.add_prefix_space
        or any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        or any(b" " in content or b"\n" in content for content in contents)
    ):
        return None, None
    starts_word = np.arange(256) > ord(" ")
    ends_word = (np.arange(256) < 128) & ~_IS_LETTER
    starts_word[_MULTIBYTE_SPACE_LEAD_BYTES + [content[0] for content in contents]] = (
        False
    )
    ends_word[list(b"".join(contents))] = False
    return starts_word, ends_word
