"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the dataset directory. All but
the last preserve their input columns, regardless of name. Every stage accepts null ids, null
sources, duplicate rows and texts of any length, and returns empty output for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanfare.llm.jaccard import SimilarityConfig, drop_near_duplicates
from fanfare.llm.line_dedup import BoilerplateRule, drop_boilerplate
from fanfare.llm.packing import pack_along_curve
from fanfare.llm.quality import QualityModel
from fanfare.llm.queries import (
    MIN_QUALITY,
    read_table,
    load_default_encoder,
    build_default_mixture,
    read_training_labels,
)
from fanfare.sources.storage import materialize_and_clean_up


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Null text is scored as an empty string."""
    model = QualityModel.fit(docs, read_training_labels(spark, sf_dir))
    return docs.filter(model.score() >= MIN_QUALITY)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, except in the first document containing them.

    This retains one copy of widely duplicated text. Documents that lose all their words are
    dropped, null and empty texts are left unchanged, and `n_chars` is recomputed.
    """
    cleaned_docs = drop_boilerplate(docs, BoilerplateRule(min_sites=5, keep_first=True))
    return cleaned_docs.withColumn("n_chars", F.length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group, plus all documents with no words."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target. Null text counts as zero words."""
    return build_default_mixture(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of 1,024-token sequences. Each document repeat gets its own `copy`."""
    return pack_along_curve(docs, load_default_encoder(spark), sequence_tokens=1024)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
