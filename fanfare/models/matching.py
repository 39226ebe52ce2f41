"""Unsupervised entity resolution: match duplicate accounts and merge them into master records.

Implements the Fellegi-Sunter (1969) record linkage model. Each field of a pair is compared as
equal, close, different or missing, and weighted by the likelihood ratio of that level for matches
versus non-matches. Non-match rates (u probabilities) come from value frequencies for equal values,
so a common name carries less weight than a rare one, and from random pairs otherwise. Match rates
(m probabilities) and the number of true matches are estimated by expectation maximisation (EM).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.functions.text import null_if_empty
from fanfare.operators.similar_text import MAX_EDITS, similar_pairs
from fanfare.operators.skew import lookup_join
from fanfare.plans.identity import full_name, group_accounts
from fanfare.sources.schemas import CUSTOMER_ATTRIBUTES
from fanfare.sources.storage import materialize

logger = logging.getLogger(__name__)

_NAME_FIELDS = ("first_name", "last_name")
_CONTACT_FIELDS = ("email", "phone_e164")
_IDENTIFIER_FIELDS = (*_CONTACT_FIELDS, "dob", "address")
_FIELDS = (*_NAME_FIELDS, *_IDENTIFIER_FIELDS)
_COMPARISON_LEVELS = ("equal", "close", "different")
_ADDRESS_FIELDS = ("country", "state", "city", "postcode")

_INITIAL_MATCH_RATES = {"equal": 0.8, "close": 0.1, "different": 0.1}
_MAX_ITERATIONS = 50
_TOLERANCE = 0.005

Rates = dict[tuple[str, str], float]


@dataclass(frozen=True)
class MatchModel:
    """Match and non-match rates for each (field, level), and the prior odds of a match."""

    same_person: Rates
    by_chance: Rates
    prior_odds: float

    def probability(self) -> Column:
        log_odds_terms = [repr(log(self.prior_odds)) + "D"]
        for field in _FIELDS:
            u_probs = {
                level: f"{self.by_chance[field, level]}D"
                for level in _COMPARISON_LEVELS
            }
            u_probs["equal"] = f"{field}_share"
            cases = " ".join(
                f"WHEN '{level}' THEN ln({self.same_person[field, level]}D / {u_probs[level]})"
                for level in _COMPARISON_LEVELS
            )
            log_odds_terms.append(f"CASE {field} {cases} ELSE 0 END")
        return F.expr(f"1 / (1 + exp(-({' + '.join(log_odds_terms)})))")


def get_latest_accounts(customers: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return each account's latest record with `seen_at`. Shared emails are kept for matching."""
    stored = customers.select(
        "customer_id", *CUSTOMER_ATTRIBUTES, F.col("updated_at").alias("seen_at")
    )
    incoming = cleaned.withColumn("seen_at", F.col("arrival.ingested_at")).drop("raw")
    latest = F.max_by(F.struct(*CUSTOMER_ATTRIBUTES, "seen_at"), F.struct("arrival"))
    versions = stored.unionByName(incoming, allowMissingColumns=True)
    return (
        versions.groupBy("customer_id")
        .agg(latest.alias("latest"))
        .select("customer_id", "latest.*")
    )


def compute_match_probabilities(accounts: DataFrame) -> DataFrame:
    """Return the match `probability` for each candidate pair of accounts `a` and `b`.

    Candidates share an email or phone regardless of name, or share any identifier and have similar
    names. When many accounts share a value, such as a placeholder, each is paired only with the
    first of them. Common values are down-weighted, so none need to be excluded.
    """
    normalized = _build_profiles(accounts)
    min_aggs = (F.min(name).alias(name) for name in ("id", "text"))
    deduped = materialize(
        normalized.groupBy("fields").agg(*min_aggs, F.count("*").alias("accounts"))
    )
    profile_count = deduped.count()
    profiles = materialize(_with_value_frequencies(deduped, profile_count))

    identified = profiles.filter(
        F.coalesce(*map(_blocking_key, _IDENTIFIER_FIELDS)).isNotNull()
    )
    duplicated_profiles = identified.filter("accounts > 1")
    canonical = materialize(
        duplicated_profiles.select("fields", "shares", _profile_struct().alias("a"))
    )
    duplicates = lookup_join(normalized, canonical, "fields", spread_by="id").filter(
        "id != a.id"
    )
    candidates = [
        duplicates.withColumn("b", _profile_struct()),
        _join_profiles(_find_candidate_pairs(profiles), profiles),
    ]
    pairs = materialize(reduce(DataFrame.union, map(_compare, candidates)).distinct())

    non_match_rates, _ = _estimate_level_rates(
        _compare(_sample_random_pairs(profiles, profile_count)), F.lit(1.0)
    )
    model = _fit_match_model(pairs, non_match_rates, accounts.count())
    return pairs.select("a", "b", model.probability().alias("probability"))


def build_master_records(accounts: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Return each account with its `master_id` and the attributes merged across matched accounts.

    The latest non-empty value of each attribute is used; address fields are selected as a unit.
    `match_probability` is the account's highest pair probability, even if below `threshold`, or
    null if it has no candidate pairs.
    """
    accounts = materialize(accounts)
    pairs = compute_match_probabilities(accounts)
    grouped = materialize(
        group_accounts(accounts, pairs.filter(F.col("probability") >= threshold))
    )

    def latest_non_empty(*names: str) -> Column:
        has_value = (
            F.concat_ws("", *(F.col(name).cast("string") for name in names)) != ""
        )
        return F.max_by(F.struct(*names), F.struct(has_value, "seen_at", "customer_id"))

    merged = {name: latest_non_empty(name)[name] for name in CUSTOMER_ATTRIBUTES}
    merged |= {
        name: latest_non_empty(*_ADDRESS_FIELDS)[name] for name in _ADDRESS_FIELDS
    }
    masters = grouped.groupBy("group_id").agg(
        *(value.alias(name) for name, value in merged.items())
    )
    max_probabilities = (
        pairs.select(F.explode(F.array("a", "b")).alias("customer_id"), "probability")
        .groupBy("customer_id")
        .agg(F.max("probability").alias("match_probability"))
    )
    members = grouped.select("customer_id", "group_id", "group_size")
    return (
        lookup_join(members, masters, "group_id", spread_by="customer_id")
        .join(max_probabilities, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "group_id AS master_id",
            "group_size AS accounts",
            "match_probability",
            *CUSTOMER_ATTRIBUTES,
        )
    )


def _build_profiles(accounts: DataFrame) -> DataFrame:
    """Return each account's `id`, full name as `text`, and `fields` normalized for comparison."""
    string_cols = {name: F.col(name).cast("string") for name in _FIELDS}
    string_cols["address"] = F.concat("city", F.lit(" "), "postcode")
    fields = (
        null_if_empty(F.trim(F.lower(col))).alias(name)
        for name, col in string_cols.items()
    )
    return accounts.select(
        F.col("customer_id").alias("id"),
        full_name().alias("text"),
        F.struct(*fields).alias("fields"),
    )


def _with_value_frequencies(profiles: DataFrame, profile_count: int) -> DataFrame:
    """Add `shares`, the per-field probability that another profile has the same value.

    Also add `is_unique`, which flags identifiers that were counted and occur in no other profile.
    """
    values = profiles.select("id", "fields.*").unpivot(
        "id", list(_FIELDS), "field", "value"
    )
    repeated = values.dropna().groupBy("field", "value").count().filter("count > 1")
    duplicate_counts = (
        lookup_join(values, repeated, ["field", "value"], spread_by="id")
        .groupBy("id")
        .agg(
            *(
                F.expr(f"max(count - 1) FILTER (WHERE field = '{f}') AS {f}")
                for f in _FIELDS
            )
        )
    )
    frequencies = (
        F.expr(f"coalesce({field}, 1) / {max(profile_count, 1)} AS {field}")
        for field in _FIELDS
    )
    unique_flags = (
        F.expr(f"id IS NOT NULL AND {field} IS NULL AS {field}")
        for field in _IDENTIFIER_FIELDS
    )
    return profiles.join(duplicate_counts, "id", "left").select(
        *profiles.columns,
        F.struct(*frequencies).alias("shares"),
        F.struct(*unique_flags).alias("is_unique"),
    )


def _profile_struct() -> Column:
    return F.struct("id", "fields", "shares")


def _blocking_key(field: str) -> Column:
    """Return the profile's value for `field`, prefixed with the field name."""
    return F.expr(f"'{field} ' || fields.{field}")


def _profile_key() -> Column:
    """Return a compact key for candidate generation; the digest disambiguates duplicate ids."""
    return F.struct("id", F.hash("fields").alias("digest"))


def _find_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Return keys `a` and `b` of profiles sharing a contact, or an identifier and similar name."""
    contact_blocks = materialize(
        _explode_shared_blocks(profiles, _CONTACT_FIELDS).drop("text")
    )
    identifier_blocks = _explode_shared_blocks(
        profiles.filter("text IS NOT NULL"), _IDENTIFIER_FIELDS
    )
    distinct_names = materialize(
        _get_first_per_group(identifier_blocks, ["block", "text"])
    )
    pair_dfs = [
        _pair_with_first(
            contact_blocks, _get_first_per_group(contact_blocks, ["block"])
        ),
        _pair_with_first(identifier_blocks, distinct_names),
        similar_pairs(distinct_names.select("block", "text", "a.*")).select("a", "b"),
    ]
    return materialize(reduce(DataFrame.union, pair_dfs).distinct())


def _explode_shared_blocks(profiles: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return a (`key`, `text`, `block`) row for each non-unique blocking key of a profile."""
    blocks = (
        F.when(~F.col(f"is_unique.{name}"), _blocking_key(name)) for name in fields
    )
    block = F.explode(F.array(*blocks)).alias("block")
    return profiles.select(_profile_key().alias("key"), "text", block).filter(
        "block IS NOT NULL"
    )


def _get_first_per_group(profiles: DataFrame, keys: list[str]) -> DataFrame:
    return profiles.groupBy(keys).agg(
        F.min_by("key", "key.id").alias("a"), F.count("*").alias("n")
    )


def _pair_with_first(profiles: DataFrame, first_per_group: DataFrame) -> DataFrame:
    """Pair the first profile in each group (`a`) with every other profile in it (`b`)."""
    join_keys = first_per_group.drop("a", "n").columns
    paired = lookup_join(
        profiles,
        materialize(first_per_group.filter("n > 1")),
        join_keys,
        spread_by="key",
    )
    return paired.filter("key.id != a.id").selectExpr("a", "key AS b")


def _join_profiles(key_pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Replace keys `a` and `b` with their profiles, joining only profiles that appear in a pair."""
    paired_ids = materialize(
        key_pairs.select(F.explode(F.array("a.id", "b.id")).alias("id")).distinct()
    )
    paired_profiles = profiles.join(paired_ids, "id", "left_semi")
    keyed_profiles = materialize(
        paired_profiles.select(
            _profile_key().alias("key"), _profile_struct().alias("member")
        )
    )
    pairs = key_pairs
    for side in "ba":
        lookup = keyed_profiles.toDF(side, f"{side}_member")
        pairs = lookup_join(
            pairs, lookup, side, "left", spread_by=F.hash("a", "b"), keys_like=key_pairs
        )
    return pairs.selectExpr("a_member AS a", "b_member AS b")


def _sample_random_pairs(profiles: DataFrame, profile_count: int) -> DataFrame:
    """Sample about one pair per three profiles by hashing them into small buckets."""
    id_hash = F.xxhash64("id")
    profile = _profile_struct()
    return (
        profiles.groupBy(F.pmod(id_hash, F.lit(profile_count // 3 + 1)))
        .agg(
            F.min_by(profile, id_hash).alias("a"), F.max_by(profile, id_hash).alias("b")
        )
        .filter("a.id != b.id")
    )


def _compare(pairs: DataFrame) -> DataFrame:
    """Return both ids, plus each field's comparison level (null if missing) and value frequency."""
    columns = [F.col("a.id").alias("a"), F.col("b.id").alias("b")]
    left, right = (
        {name: F.col(f"{side}.fields.{name}") for name in _FIELDS} for side in "ab"
    )
    first, last = _NAME_FIELDS
    names_swapped = (left[first] == right[last]) & (left[last] == right[first])
    right |= {
        name: F.when(names_swapped, left[name]).otherwise(right[name])
        for name in _NAME_FIELDS
    }
    for field in _FIELDS:
        edits = F.levenshtein(left[field], right[field], MAX_EDITS)
        level = (
            F.when(edits == 0, "equal")
            .when(edits > 0, "close")
            .when(edits < 0, "different")
        )
        columns += [
            level.alias(field),
            F.col(f"a.shares.{field}").alias(f"{field}_share"),
        ]
    return pairs.select(*columns)


def _fit_match_model(
    pairs: DataFrame, non_match_rates: Rates, account_count: int
) -> MatchModel:
    """Fit the match rates and prior odds with EM, until convergence or the iteration limit."""
    total_pairs = account_count * (account_count - 1) / 2
    initial_rates = {
        (field, level): _INITIAL_MATCH_RATES[level]
        for field in _FIELDS
        for level in _COMPARISON_LEVELS
    }
    model = MatchModel(initial_rates, non_match_rates, 1 / (account_count + 1))
    for _ in range(_MAX_ITERATIONS):
        match_rates, matches = _estimate_level_rates(pairs, model.probability())
        max_change = max(
            abs(match_rates[key] - model.same_person[key]) for key in match_rates
        )
        model = MatchModel(
            match_rates, non_match_rates, (matches + 1) / (total_pairs - matches + 1)
        )
        if max_change < _TOLERANCE:
            return model
    logger.warning(
        "the match rates still moved by %.3f in the last iteration", max_change
    )
    return model


def _estimate_level_rates(pairs: DataFrame, weight: Column) -> tuple[Rates, float]:
    """Return smoothed, weighted level rates per field (ignoring nulls) and the total weight."""
    field_levels = [(field, level) for field in _FIELDS for level in _COMPARISON_LEVELS]
    sums = (f"sum(if({field} = '{level}', weight, 0))" for field, level in field_levels)
    total, *counts = (
        pairs.withColumn("weight", weight).selectExpr("sum(weight)", *sums).first()
    )
    smoothed = {key: (count or 0.0) + 0.5 for key, count in zip(field_levels, counts)}
    field_totals = {
        field: sum(smoothed[field, level] for level in _COMPARISON_LEVELS)
        for field in _FIELDS
    }
    return {
        key: smoothed[key] / field_totals[key[0]] for key in field_levels
    }, total or 0.0
