"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Names that the operators use for temporary columns, and one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc row key lot size score copies class lines removed ids label _salt a.b".split()
)


def generate_text(
    seed: int, num_words: int, vocab_size: int = 5000, prefix: str = "w"
) -> str:
    rng = random.Random(seed)
    return " ".join(f"{prefix}{rng.randrange(vocab_size)}" for _ in range(num_words))


# Nulls in every column, empty and very long texts, ties, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (900, None, "a"),
    (901, "", None),
    (902, " \t\r\n\v\f", "b"),
    (None, generate_text(1, 30), "a"),
    (None, None, None),
    (903, generate_text(1, 30), "b"),
    (904, generate_text(2, 60_000), "c"),
    (905, generate_text(3, 40), "c"),
    (905, generate_text(3, 40), "c"),
    (906, "Ünïcode text 漢字 😀 <|endoftext|> it's", "a"),
    (906, "two words", "b"),
    (-1, "Two\n\nWORDS ", ""),
]


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a corpus from (doc_id, text, source) tuples, adding `CONFLICTING_COLUMNS`."""
    rdd = spark.sparkContext.parallelize(list(rows), num_partitions)
    return add_conflicting_columns(
        spark.createDataFrame(rdd, "doc_id BIGINT, text STRING, source STRING")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_tokenizer_path(filename: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def get_reference_token_ids(
    texts: Iterable[str | None], filename: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append token ID 0."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(filename))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def min_doc_id(doc_ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)
