"""Predefined jobs that run each corpus operator on a folder of `<table>.parquet` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanfare.llm.exact_dedup import find_exact_duplicates
from fanfare.llm.jaccard import JaccardJoin, SimilarityConfig
from fanfare.llm.line_dedup import strip_boilerplate
from fanfare.llm.mixing import Mixture, round_robin_weights
from fanfare.llm.packing import pack_along_curve
from fanfare.llm.quality import QualityModel
from fanfare.llm.token_files import read_token_files, write_token_files
from fanfare.llm.tokens import Encoder
from fanfare.llm.toxicity import ToxicityModel
from fanfare.llm.vector_search import VectorIndex
from fanfare.llm.warc import read_archives, write_archives
from fanfare.operators.skew import repartition_small_input
from fanfare.sources.storage import create_scratch_folder

MIN_QUALITY = 0.3
SEARCH_RELAXATION = 5.0
MIN_RECALL = 0.99


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_default_encoder(
    spark: SparkSession, tokenizer_folder: str | None = None
) -> Encoder:
    """Load the byte-level BPE encoder from `tokenizer_folder`, which defaults to TOKENIZER_DIR."""
    tokenizer_folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return Encoder(spark, os.path.join(tokenizer_folder, "byte_bpe_50k.json"), end_id=0)


def build_default_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture of 1.5x the corpus, with source weights 5, 2, 1 and at most two passes."""
    return Mixture(docs, round_robin_weights([5, 2, 1]), budget_share=1.5, max_passes=2)


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the 20% held out for classifier evaluation."""
    return read_table(spark, folder, "labels").filter(~_is_held_out())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    docs = read_table(spark, folder, "documents")
    return JaccardJoin(
        docs, SimilarityConfig(shingle_words=4, threshold=0.85)
    ).components()


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and return each document's token range and checksum."""
    output = create_scratch_folder(spark)
    write_token_files(
        read_table(spark, folder, "documents"), output, load_default_encoder(spark)
    )
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", _ids_checksum()
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the default mixture samples from each document."""
    decisions = build_default_mixture(
        read_table(spark, folder, "documents")
    ).decisions()
    return decisions.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among those with the same text."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages with deduplicated payloads and return the records read back."""
    output = create_scratch_folder(spark)
    write_archives(read_table(spark, folder, "pages"), output)
    return read_archives(spark, output).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, find the top 20 matches by inner product among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.filter("vec_id % 20 = 0")
    return VectorIndex.build(vectors).search(
        queries, 20, SEARCH_RELAXATION, min_recall=MIN_RECALL
    )


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Strip each document of lines that appear in five or more sources."""
    return strip_boilerplate(read_table(spark, folder, "documents"))


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's severity, from 0 (clean) to 3, and whether it is `predicted` toxic."""
    docs = read_table(spark, folder, "documents")
    model = ToxicityModel.fit(docs, read_training_labels(spark, folder), toxic_grades=3)
    predicted = (F.col("grade") > 0).cast("int").alias("predicted")
    return model.grade(docs).select(
        "doc_id", _is_held_out(), "score", predicted, "grade", "expected_severity"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being good and its `predicted` label."""
    docs = read_table(spark, folder, "documents")
    model = QualityModel.fit(docs, read_training_labels(spark, folder))
    scored = repartition_small_input(docs).select(
        "doc_id", _is_held_out(), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = pack_along_curve(
        read_table(spark, folder, "documents"), load_default_encoder(spark)
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        _ids_checksum(),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _is_held_out() -> Column:
    return F.expr("crc32(binary(string(doc_id))) % 5 = 0").alias("held_out")


def _ids_checksum() -> Column:
    return F.crc32("ids").alias("ids_crc32")
