"""Tests for the field cleaning functions. All names, emails and phone numbers are synthetic."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fanfare.functions import cleaning
from fanfare.functions.phones import PhonePlans
from fanfare.functions.world_plans import ASSIGNED_CODES, NATIONAL_PLANS
from fanfare.plans.world_phones import normalise_phones
from tests.builders import TEST_PHONE_PLANS, table
from tests.support import collect_tuples


def assert_transforms(spark, transform, expected):
    input_df = table(spark, "text STRING", [(text,) for text in expected])
    assert (
        dict(collect_tuples(input_df.withColumn("result", transform(F.col("text")))))
        == expected
    )


def test_clean_email(spark):
    invalid = [
        "a@b",
        "a@@b.c",
        "a b@c.d",
        "a b@c.d",
        "@b.c",
        "a@.c",
        "a@b.",
        "",
        " ",
        None,
    ]
    valid = {"\t Anne@Example.COM　\n": "anne@example.com", "É@b..c": "é@b..c"}
    assert_transforms(spark, cleaning.clean_email, valid | dict.fromkeys(invalid))


def test_clean_name(spark):
    expected = {
        "o'brien": "O'Brien",
        " anne-marie ": "Anne-Marie",
        "mcDONALD": "Mcdonald",
        "élodie": "Élodie",
        "ЛЕНА 2nd": "Лена 2Nd",
        "ミユa": "ミユA",
        "x" * 5000: "X" + "x" * 4999,
        "  ": "",
        "": None,
        None: None,
    }
    assert_transforms(spark, cleaning.clean_name, expected)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aZéÉßǆяЯΔδミ1 '-.\t  \x1f😀", min_size=1), min_size=50))
def test_clean_name_matches_python_title_case(spark, names):
    assert_transforms(
        spark, cleaning.clean_name, {name: name.strip().title() for name in names}
    )


def test_clean_country(spark):
    aliases = dict.fromkeys([" usa ", "u.s.a", "U.S."], "United States")
    unchanged = {name: name for name in ["US", "U.S.A.", "india", None]}
    assert_transforms(
        spark, cleaning.clean_country, aliases | unchanged | {"": None, "  ": ""}
    )


def test_parse_birth_date(spark):
    invalid = [
        "1990-02-30",
        "1990",
        "1990-1",
        "1990-01-01T00",
        "0000-01-01",
        "90-1-1",
        "",
        None,
    ]
    valid = {"1990-4-7": date(1990, 4, 7), " 2000-02-29\n": date(2000, 2, 29)}
    assert_transforms(spark, cleaning.parse_birth_date, valid | dict.fromkeys(invalid))


def test_validates_phones_against_numbering_plans(spark):
    def describe_phone(raw):
        return F.concat_ws(
            " ",
            TEST_PHONE_PLANS.status(raw),
            TEST_PHONE_PLANS.calling_code(raw),
            TEST_PHONE_PLANS.e164(raw),
        )

    expected = {
        "+1 (202) 555-0143": "valid 1 +12025550143",
        "+12025550143": "valid 1 +12025550143",
        " +884/30.123.456\n": "valid 884 +88430123456",
        "+884 41 1234567890": "valid 884 +884411234567890",
        "+884 41 12345678901": "invalid_number 884",
        "+884 30 1234567": "invalid_number 884",
        "+1 23": "invalid_number 1",
        "+41 123456": "unknown_code",
        **dict.fromkeys(
            ["202-555-0143", "abc", "+", "+1２025550143", "+1 202 x1"], "bad_format"
        ),
        **dict.fromkeys([None, "", " (-) "], "missing"),
    }
    assert_transforms(spark, describe_phone, expected)


def test_empty_phone_plans_return_unknown_code(spark):
    assert_transforms(spark, PhonePlans({}).status, {"+12025550143": "unknown_code"})


def test_rejects_oversized_phone_plan_table(spark):
    plans_df = spark.range(2000).selectExpr(
        "string(id) AS calling_code", "'1' AS national_pattern"
    )
    with pytest.raises(ValueError, match="at most"):
        PhonePlans.from_table(plans_df)


def test_normalises_international_phones(spark):
    cases = [
        ("+44 (0)20 7946 0018", None, "+442079460018", None, "valid"),
        ("020 7946 0018", " UNITED KINGDOM", "+442079460018", None, "valid"),
        ("011 44 20 7946 0018", "U.S.A.", "+442079460018", None, "valid"),
        ("0011 44 20 7946 0018", "Australia", "+442079460018", None, "valid"),
        ("0044 20 7946 0018", None, "+442079460018", None, "valid"),
        ("1 (202) 555-0143 ext. 12", "Canada", "+12025550143", "12", "valid"),
        ("tel:+1-202-555-0143;ext=7", None, "+12025550143", "7", "valid"),
        ("+1-800-EXAMPLE", None, "+18003926753", None, "valid"),
        ("＋８１ ３－１２３４－５６７８", None, "+81312345678", None, "valid"),
        ("030 23125 000", "Germany", "+493023125000", None, "valid"),
        ("8 812 123 45 67", "Russia", "+78121234567", None, "valid"),
        ("+7 812 123 45 67", None, "+78121234567", None, "valid"),
        ("06 1234 5678", "Italy", "+390612345678", None, "valid"),
        ("+376 712 345", None, "+376712345", None, "valid"),
        ("+359 (0)2 981 2345", None, "+35929812345", None, "valid"),
        ("+36 06 1 234 5678", None, "+3612345678", None, "valid"),
        ("+882 1234 5678", None, None, None, "possible"),
        ("+213 0000", None, None, None, "invalid_number"),
        ("+1 999 999 9999", None, None, None, "invalid_number"),
        ("+33 1 23", None, None, None, "invalid_number"),
        ("+83 123 456 7890", None, None, None, "unknown_code"),
        ("202 555 0143", "Atlantis", None, None, "no_country"),
        ("none", "India", None, None, "bad_format"),
        (" ", "India", None, None, "missing"),
        (None, None, None, None, "missing"),
    ]
    cleaned_df = normalise_phones(table(spark, "phone STRING, country STRING", cases))
    assert (
        collect_tuples(
            cleaned_df, "phone", "country", "phone_e164", "extension", "status"
        )
        == cases
    )


def test_calling_codes_are_prefix_free():
    codes = set(ASSIGNED_CODES)
    assert {plan.calling_code for plan in NATIONAL_PLANS} <= codes
    assert (
        not {code[:length] for code in codes for length in range(1, len(code))} & codes
    )
