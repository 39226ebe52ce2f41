"""Test encoding, token files and sequence packing against reference full-text tokenization."""

from collections import defaultdict
from itertools import accumulate, chain, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from fanfare.llm.hilbert import hilbert_keys
from fanfare.llm.packing import assemble_sequences, pack_along_curve
from fanfare.llm.token_files import read_manifest, read_token_files, write_token_files
from fanfare.llm.tokens import ID_TYPE, Encoder
from tests import support
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    get_reference_token_ids,
    generate_text,
    get_tokenizer_path,
)
from tests.support import assert_same_rows, records, collect_tuples

TEXT_FRAGMENTS = [
    *"a1'.<é漢я😀 \n\t\x1c\x85\xa0 　",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=30
)
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark, get_tokenizer_path())


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, ID_TYPE).tolist()


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["sliced away", *texts], pa.string())[1:])
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_texts(encoder, texts) == get_reference_token_ids(texts)


def test_suffix_encoding_is_independent_of_next_text(encoder):
    suffixes = map("".join, product("a \n", TEXT_FRAGMENTS, TEXT_FRAGMENTS))
    texts = list(chain.from_iterable(product(suffixes, ["a", ".", " ", "é", "", None])))
    assert encode_texts(encoder, texts) == get_reference_token_ids(texts)


def test_whitespace_and_symbol_combinations_match_reference(encoder):
    texts = list(
        map(
            "".join,
            product(
                TEXT_FRAGMENTS[::3],
                TEXT_FRAGMENTS,
                " \ns",
                TEXT_FRAGMENTS,
                TEXT_FRAGMENTS[::3],
            ),
        )
    )
    assert encode_texts(encoder, texts) == get_reference_token_ids(texts)


def test_words_with_european_script_characters_match_reference(encoder):
    texts = [f"{char}{char} the{char}re {char}" for char in map(chr, range(0x530))]
    assert encode_texts(encoder, texts) == get_reference_token_ids(texts)


def test_encodes_batches_with_no_cache_misses(encoder):
    for texts in ([None], ["", None], ["1 2"], ["1 2"], ["new words"], ["new words"]):
        assert encode_texts(encoder, texts) == get_reference_token_ids(texts)


def test_invalid_utf8_is_encoded_as_replacement_characters(encoder):
    # Synthetic malformed input: Spark does not validate that strings are UTF-8.
    invalid_utf8 = [b"a \xff b", b"caf\xc3", b"\xa9 word\xd0 \xd0\xb0\xd0"]
    ids, _ = encoder.encode(pa.array(invalid_utf8).view(pa.string()))
    assert ids.tolist() == list(
        chain(
            *get_reference_token_ids(
                text.decode(errors="replace") for text in invalid_utf8
            )
        )
    )


def test_alphabetic_added_token_is_matched_inside_words(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    tokenizer_path = str(tmp_path / "added.json")
    tokenizer.add_tokens(["qzé"])
    tokenizer.save(tokenizer_path)
    expected = tokenizer.encode("an aqzéb word", add_special_tokens=False).ids
    assert tokenizer.token_to_id("qzé") in expected
    assert encode_texts(Encoder(spark, tokenizer_path), ["an aqzéb word"]) == [
        [*expected, 0]
    ]


def test_tokenizer_with_normalizer_uses_full_text_encoding(spark):
    filename = "word_bpe_49k.json"
    texts = [row[1] for row in EDGE_CASE_ROWS]
    assert encode_texts(
        Encoder(spark, get_tokenizer_path(filename)), texts
    ) == get_reference_token_ids(texts, filename)


def test_token_files_are_flat_arrays_in_doc_id_order(spark, encoder, tmp_path):
    rows = [(n * 37 % 101, generate_text(n, n), "a") for n in range(101)]
    output_dir = tmp_path / "with space"
    with support.settings(spark, NO_COALESCE_SETTINGS):
        write_token_files(make_corpus(spark, rows), str(output_dir), encoder)
    (output_dir / "shards" / "0000000-lost-attempt.bin").write_bytes(b"never read")
    expected = get_reference_token_ids(text for _, text, _ in sorted(rows))

    shards = sorted(
        collect_tuples(read_manifest(spark, str(output_dir)), "base", "shard")
    )
    shard_arrays = [
        np.memmap(output_dir / "shards" / f"{name}.bin", "<u2", "r")
        for _, name in shards
    ]
    assert len(shards) > 1 and np.concatenate(shard_arrays).tolist() == list(
        chain(*expected)
    )

    actual = sorted(collect_tuples(read_token_files(spark, str(output_dir))))
    starts = accumulate(map(len, expected), initial=0)
    assert [(*row[:3], unpack_token_ids(row[3])) for row in actual] == list(
        zip(range(101), starts, map(len, expected), expected)
    )


@pytest.mark.parametrize("end_id", [0, 2**32 - 1])
def test_edge_case_rows_round_trip_with_16_and_32_bit_token_ids(
    spark, tmp_path, end_id
):
    encoder = Encoder(spark, get_tokenizer_path(), end_id)
    write_token_files(make_corpus(spark, EDGE_CASE_ROWS), str(tmp_path), encoder)
    actual = collect_tuples(
        read_token_files(spark, str(tmp_path)).orderBy("start"), "doc_id", "ids"
    )
    expected = [
        [*ids[:-1], end_id]
        for ids in get_reference_token_ids(row[1] for row in EDGE_CASE_ROWS)
    ]
    assert [doc_id for doc_id, _ in actual[:3]] == [None, None, -1]
    assert_same_rows(
        [(doc_id, unpack_token_ids(ids)) for doc_id, ids in actual],
        zip((r[0] for r in EDGE_CASE_ROWS), expected),
    )


def test_empty_corpus_writes_empty_output_that_is_not_overwritten(
    spark, encoder, tmp_path
):
    write_token_files(make_corpus(spark, []), str(tmp_path), encoder)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            make_corpus(spark, EDGE_CASE_ROWS[:1]), str(tmp_path), encoder
        )
    assert read_token_files(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_includes_every_token_once_and_fills_sequences(
    spark, like_a_cluster, encoder
):
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 70), "a") for doc_id in range(300)
    ] + EDGE_CASE_ROWS
    pieces = records(pack_along_curve(make_corpus(spark, rows), encoder, 128))
    pieces.sort(key=lambda piece: (piece["sequence_id"], piece["offset"]))

    documents, packed_tokens = [], 0
    for piece in pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(packed_tokens, 128)
        assert (
            0
            < piece["length"]
            == len(unpack_token_ids(piece["ids"]))
            <= 128 - piece["offset"]
        )
        if piece["start"] == 0:
            documents.append((piece["doc_id"], piece["doc_tokens"], []))
        assert piece["start"] == len(documents[-1][2])
        documents[-1][2].extend(unpack_token_ids(piece["ids"]))
        packed_tokens += piece["length"]
    expected = zip(rows, get_reference_token_ids(row[1] for row in rows))
    assert_same_rows(documents, [(row[0], len(ids), ids) for row, ids in expected])

    sort_keys = [(piece["copy"], piece["curve_key"]) for piece in pieces]
    assert sort_keys == sorted(sort_keys) and (
        pieces[-1]["doc_id"],
        pieces[-1]["copy"],
    ) == (905, 1)
    assert_same_rows(
        records(pack_along_curve(make_corpus(spark, rows[::-1], 7), encoder, 128)),
        pieces,
    )


def test_packing_groups_documents_by_topic(spark, encoder):
    topics = ["harbour", "violin", "glacier", "senate"]
    rows = [
        (n, generate_text(n, 60, 5, f"{topics[n % 4]} {n % 4}"), "a")
        for n in range(200)
    ]
    pieces_df = pack_along_curve(make_corpus(spark, rows), encoder, 512)
    topics_by_sequence = defaultdict(set)
    for sequence_id, doc_id in collect_tuples(pieces_df, "sequence_id", "doc_id"):
        topics_by_sequence[sequence_id].add(doc_id % 4)
    assert sum(
        len(topic_ids) == 1 for topic_ids in topics_by_sequence.values()
    ) > 0.8 * len(topics_by_sequence)


@pytest.mark.parametrize(
    ("words", "last"), [(11, [257, 257, 257, 0]), (10, [257, 257, 0] + [9] * 5)]
)
def test_sequence_is_padded_unless_length_is_power_of_two(spark, encoder, words, last):
    pieces_df = pack_along_curve(
        make_corpus(spark, [(1, " a" * words, "a")]), encoder, 8
    )
    sequences = sorted(
        collect_tuples(assemble_sequences(pieces_df, 8, pad_id=9), "sequence_id", "ids")
    )
    assert [unpack_token_ids(ids) for _, ids in sequences] == [[257] * 8, last]


def test_empty_corpus_has_no_pieces(spark, encoder):
    assert pack_along_curve(make_corpus(spark, []), encoder).count() == 0
