"""Parse and flatten customer API pages (`{"users": [...]}`) into raw records.

Payloads are parsed as variants to preserve JSON types. `from_json` would coerce `true` or a
nested object to a string, and drop an entire page if a single element is not an object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.operators.projection import with_columns_once

# Maps each raw customer field to its JSON key.
USER_FIELD_MAP = {
    "id": "id",
    "first_name": "firstName",
    "last_name": "lastName",
    "email": "email",
    "phone": "phone",
    "birth_date": "birthDate",
}
ADDRESS_FIELD_MAP = {
    "country": "country",
    "state": "state",
    "city": "city",
    "postal_code": "postalCode",
}

USER_SCHEMA = "STRUCT<{}, address: STRUCT<{}>>".format(
    ", ".join(f"{json_key}: VARIANT" for json_key in USER_FIELD_MAP.values()),
    ", ".join(f"{json_key}: VARIANT" for json_key in ADDRESS_FIELD_MAP.values()),
)

# Matches a string, a number (with any trailing colon, which would make it a key), or other text.
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|[-\d][-+.\deE]*+(?:\s*+:)?|[^"\d-]++|.'
_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?\z"
_MAX_STRING_LENGTH = 20_000_000


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Add `users`, an array of variants: empty for an end page, null for a malformed one.

    A page is malformed unless its entire payload is a single JSON object whose `users` is an
    array, null or absent.
    """
    # Keep the last value of a duplicate key; without this setting the page fails to parse.
    pages_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores trailing content after the first value. To verify that the payload is
    # exactly one value, wrap it in an array followed by a sentinel that it cannot contain.
    sentinel = F.xxhash64("payload").cast("string")
    wrapped = F.concat(
        F.lit("["), _replace_oversized_values(), F.lit(","), sentinel, F.lit("]")
    )
    parts = F.try_parse_json(wrapped).try_cast("array<variant>")
    is_single_value = (F.size("_parts") == 2) & (
        F.get("_parts", 1).try_cast("string") == sentinel
    )
    body = F.when(
        is_single_value, F.get("_parts", 0).try_cast("struct<users: variant>")
    )

    raw_users = F.col("_body.users")
    has_no_users = F.col("_body").isNotNull() & (
        raw_users.isNull() | F.is_variant_null(raw_users)
    )
    users = F.when(has_no_users, F.array()).otherwise(
        raw_users.try_cast("array<variant>")
    )
    parsed_df = pages_df.withColumn("_parts", parts).withColumn("_body", body)
    return with_columns_once(parsed_df, users=users).drop("_parts", "_body")


def explode_users(pages_df: DataFrame, *page_cols: str) -> DataFrame:
    """Return one row per user with `page_cols`, a zero-based `position` and the ten raw fields."""
    users_df = parse_pages(pages_df).select(
        *page_cols, F.posexplode("users").alias("position", "user")
    )
    user = F.col("user")
    return users_df.withColumn("user", user.try_cast(USER_SCHEMA)).select(
        *page_cols,
        "position",
        *(
            _variant_to_string(user[json_key]).alias(name)
            for name, json_key in USER_FIELD_MAP.items()
        ),
        *(
            _variant_to_string(user["address"][json_key]).alias(name)
            for name, json_key in ADDRESS_FIELD_MAP.items()
        ),
    )


def explode_user_field_names(pages_df: DataFrame, *page_cols: str) -> DataFrame:
    """Return one row per user and JSON key (`field`), prefixing address keys with `address.`."""

    def get_keys(path: str) -> Column:
        json_object = F.try_variant_get("user", path, "map<string, variant>")
        return F.coalesce(F.map_keys(json_object), F.array())

    address_keys = F.transform(
        get_keys("$.address"), lambda key: F.concat(F.lit("address."), key)
    )
    users_df = parse_pages(pages_df).select(
        *page_cols, F.explode("users").alias("user")
    )
    return users_df.select(
        *page_cols, F.explode(F.array_union(get_keys("$"), address_keys)).alias("field")
    )


def _replace_oversized_values() -> Column:
    """Return the payload, replacing the rare values that exceed Spark's JSON parser limits.

    Oversized integers are quoted and other oversized numbers get a short placeholder; neither
    changes the extracted fields. Strings over twenty million characters become `false`, which is
    extracted as null, so that the rest of the page still parses.
    """

    def replace_token(token: Column) -> Column:
        return (
            F.when(
                token.rlike(r"\A-?[1-9]\d{38,}+\z"),
                F.concat(F.lit('"'), token, F.lit('"')),
            )
            .when((F.length(token) > 100) & token.rlike(_NUMBER_PATTERN), "0.5")
            .when(
                token.startswith('"') & (F.length(token) > _MAX_STRING_LENGTH), "false"
            )
            .otherwise(token)
        )

    payload = F.col("payload")
    may_exceed_limits = (F.octet_length(payload) > _MAX_STRING_LENGTH) | payload.rlike(
        r"\d{39}"
    )
    tokens = F.regexp_extract_all(payload, F.lit(_TOKEN_PATTERN), 0)
    return F.when(
        may_exceed_limits, F.array_join(F.transform(tokens, replace_token), "")
    ).otherwise(payload)


def _variant_to_string(value: Column) -> Column:
    """Cast string and integer variants to strings; return null for any other type."""
    variant_type = F.schema_of_variant(value)
    large_int_types = [f"DECIMAL({precision},0)" for precision in range(19, 39)]
    return F.when(
        variant_type.isin("STRING", "BIGINT", *large_int_types), value.cast("string")
    )
