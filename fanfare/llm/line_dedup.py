"""Removes boilerplate, defined as lines that appear on many distinct sites.

Raw line frequency is a poor signal, since one large site can repeat its own content. Distinct sites
per line are estimated with HyperLogLog sketches merged across tasks, so a line on every page costs
no more than a rare one. Lines whose estimate is too close to the threshold are recounted exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanfare.llm.corpus import document_key, row_struct
from fanfare.operators.projection import with_columns_once
from fanfare.operators.skew import lookup_join, repartition_small_input
from fanfare.sources.storage import materialize, materialize_and_clean_up

WHITE_SPACE = " \t\n\v\f\r"

_MARGIN_IN_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class BoilerplateRule:
    """Defines boilerplate as lines with at least `min_sites` distinct values in column `site`.

    Text is split on line feeds, and lines are trimmed before comparison. Blank lines are never
    boilerplate. Null sites count as a single site, and duplicate rows do not affect the count. With
    `keep_first`, a line is kept in the document with the smallest id, which preserves one copy of
    text duplicated across many sites. Each sketch has `2 ** sketch_bits` registers.
    """

    min_sites: int = 5
    site: str = "source"
    keep_first: bool = False
    sketch_bits: int = 10

    def __post_init__(self) -> None:
        if self.min_sites < 2:
            raise ValueError("boilerplate is shared by at least two sites")

    @property
    def margin(self) -> int:
        """The error margin around `min_sites` within which estimates are recounted exactly."""
        standard_error = 1.04 / math.sqrt(2**self.sketch_bits)
        return math.ceil(self.min_sites * standard_error * _MARGIN_IN_STANDARD_ERRORS)


def find_boilerplate_lines(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Return the MD5 `line_hash`, `sites`, `is_exact` and `first_id` of each boilerplate line."""
    return _find_cross_site_lines(materialize(_explode_lines(docs, rule)), rule)


def strip_boilerplate(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Return each row's `doc_id`, cleaned `text`, original `n_lines` and 0-based `removed_lines`.

    Texts are never truncated, and retained lines are unchanged. Null text stays null and has no
    lines. Text that is entirely boilerplate becomes empty. Null and duplicate ids are supported.
    """
    return _remove_boilerplate_lines(docs, rule).select(
        "row.doc_id", "text", "n_lines", "removed_lines"
    )


def drop_boilerplate(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Strip boilerplate from `text`, keeping all columns and dropping rows that become blank."""
    has_words = F.btrim("text", F.lit(WHITE_SPACE)) != ""
    cleaned = _remove_boilerplate_lines(docs, rule).filter(
        has_words | (F.size("removed_lines") == 0)
    )
    return cleaned.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _remove_boilerplate_lines(docs: DataFrame, rule: BoilerplateRule) -> DataFrame:
    removals = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_lines_to_remove(docs, rule)
    )
    rows = docs.select(document_key(), row_struct()).join(removals, "doc", "left")
    rows_with_lines = with_columns_once(rows, lines=F.split("row.text", "\n"))
    kept_indices_sql = "array_except(sequence(0, size(lines) - 1), removed)"
    text_sql = f"if(isnull(removed), row.text, array_join(transform({kept_indices_sql}, i -> lines[i]), '\\n'))"
    return with_columns_once(
        rows_with_lines,
        text=F.expr(text_sql),
        n_lines=F.expr("coalesce(array_size(lines), 0)"),
        removed_lines=F.expr("coalesce(removed, array())"),
    )


def _explode_lines(docs: DataFrame, rule: BoilerplateRule) -> DataFrame:
    """Return one narrow row per non-blank line, with `doc`, `site`, `number` and `line_hash`."""
    texts = repartition_small_input(
        docs.select(document_key(), F.xxhash64(rule.site).alias("site"), "text")
    )
    lines = texts.select(
        "doc", "site", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    trimmed = with_columns_once(lines, line=F.btrim("line", F.lit(WHITE_SPACE))).filter(
        "line != ''"
    )
    return trimmed.select(
        "doc", "site", "number", F.unhex(F.md5("line")).alias("line_hash")
    )


def _find_cross_site_lines(lines: DataFrame, rule: BoilerplateRule) -> DataFrame:
    n_sites = F.col("sites")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", rule.sketch_bits))
    candidates = materialize(
        lines.groupBy("line_hash")
        .agg(estimate.alias("sites"), F.min("doc.doc_id").alias("first_id"))
        .filter(n_sites >= rule.min_sites - rule.margin)
    )
    is_borderline = n_sites <= rule.min_sites + rule.margin
    borderline = candidates.filter(is_borderline).drop("sites")
    exact_counts = (
        lookup_join(
            lines, borderline, "line_hash", spread_by=F.xxhash64("doc", "number")
        )
        .groupBy("line_hash", "first_id")
        .agg(F.count_distinct("site").alias("sites"), F.lit(True).alias("is_exact"))
        .filter(n_sites >= rule.min_sites)
    )
    approx_counts = candidates.filter(~is_borderline).withColumn(
        "is_exact", F.lit(False)
    )
    return materialize(approx_counts.unionByName(exact_counts))


def _find_lines_to_remove(docs: DataFrame, rule: BoilerplateRule) -> DataFrame:
    """Return the boilerplate line numbers as `removed` for each `doc` that has any."""
    lines = materialize(_explode_lines(docs, rule))
    boilerplate = _find_cross_site_lines(lines, rule)
    matches = lookup_join(
        lines, boilerplate, "line_hash", spread_by=F.xxhash64("doc", "number")
    )
    if rule.keep_first:
        matches = matches.filter("NOT doc.doc_id <=> first_id")
    return matches.groupBy("doc").agg(
        F.sort_array(F.collect_set("number")).alias("removed")
    )
