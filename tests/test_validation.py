"""Tests for feed validation, using synthetic, intentionally invalid messages and lines."""

from __future__ import annotations

from fractions import Fraction
from itertools import product

import pandas as pd
from pyspark.sql import functions as F

from adloom.tables import BID_MESSAGES, CLICK_FILE_LINES
from adloom.validation.bids import check_bids_in_batches
from adloom.validation.clicks import check_click_lines
from adloom.validation.impressions import (
    check_impressions,
    check_schema,
    check_with_repair,
)
from adloom.validation.rules import check_rule_sets, is_integer, is_string
from tests.building import CLICK_HEADER, at, make_file_lines, make_df, payload


def validate_payloads(spark, validator, payloads):
    rows = validator(
        make_df(spark, "payload string", [(text,) for text in payloads])
    ).collect()
    return {row.payload: row for row in rows}


def test_json_ids_are_validated_by_exact_value_regardless_of_notation(spark):
    integers = [
        "0",
        "1",
        "100",
        "52001",
        str(2**53 + 1),
        str(2**63 - 1),
        str(2**63),
        "9" * 45,
    ]
    fractions = ["", ".0", ".50", ".000", "." + "0" * 45, "." + "0" * 45 + "1"]
    exponents = ["", "e0", "E+1", "e3", "e-1", "e-2", "e400", "e-400"]
    literals = [
        "".join(parts) for parts in product(["", "-"], integers, fractions, exponents)
    ]
    payloads = {
        payload(note='"a\\" 1e5"', user_id=text): Fraction(text) for text in literals
    }
    impression_results = validate_payloads(spark, check_impressions, payloads)
    schema_results = validate_payloads(spark, check_schema, payloads)
    for text, value in payloads.items():
        if value.denominator != 1:
            expected = (None, ["wrong_type:user_id"])
        elif not -(2**63) <= value < 2**63:
            expected = (None, ["out_of_range:user_id"])
        else:
            expected = (value, [])
        assert (
            impression_results[text].user_id,
            impression_results[text].reasons,
        ) == expected, text
        assert schema_results[text].schema_valid == (value.denominator == 1), text


def test_impression_validation_reports_every_rejection_reason(spark):
    valid = payload()
    malformed = [
        None,
        "",
        valid[:-1],
        valid + "x",
        f"{valid},{valid}",
        f"{valid}]",
        valid[:-1] + ",}",
    ]
    malformed += [
        payload(user_id=text) for text in ("NaN", "01", "'3'", '3,"user_id":3')
    ]
    expected = {
        **{text: ["malformed"] for text in malformed},
        **{text: ["not_object"] for text in ("null", "7", '"{}"', f"[{valid}]")},
        **{
            payload(user_id=t): ["wrong_type:user_id"]
            for t in ('"3"', "true", "null", "[3]")
        },
        f" \n{valid}\t": [],
        payload(extra='{"user_id":null}', website='""'): [],
        payload(website=f'"{"😀" * 255}"'): [],
        payload(website=f'"{"😀" * 256}"'): ["too_long:website"],
        payload(user_id=None, User_Id="3"): ["missing:user_id"],
        payload(timestamp='"2025"', website="7"): [
            "bad_timestamp:timestamp",
            "wrong_type:website",
        ],
    }
    rows = validate_payloads(spark, check_impressions, expected)
    assert {text: row.reasons for text, row in rows.items()} == expected
    assert all((row.outcome == "staged") == (not row.reasons) for row in rows.values())


def test_json_escapes_are_decoded_in_keys_and_values(spark):
    text = payload(
        website=None, **{"web\\u0073ite": '" \\"a\\"\\/\\ud83d\\ude00\\u0000 "'}
    )
    assert (
        validate_payloads(spark, check_impressions, [text])[text].website
        == ' "a"/😀\0 '
    )


def test_schema_does_not_require_impression_id_or_parseable_timestamp(spark):
    valid = payload(impression_id=None, timestamp='""')
    invalid = payload(website="null")
    rows = validate_payloads(spark, check_schema, [valid, invalid, "[]"])
    assert rows[valid].schema_valid
    assert rows[invalid].failed_fields == ["website"]
    assert rows["[]"].failed_fields == [
        "ad_creative_id",
        "timestamp",
        "user_id",
        "website",
    ]


def test_only_quoted_integers_are_repaired(spark):
    repairable = payload(user_id='"-007"', impression_id='"5"')
    unrepairable = [payload(user_id=f'"{text}"') for text in ("7.0", " 7", "", 2**63)]
    rows = validate_payloads(spark, check_with_repair, [repairable, *unrepairable])
    assert (rows[repairable].user_id, rows[repairable].repaired_fields) == (
        -7,
        ["impression_id", "user_id"],
    )
    assert [text for text, row in rows.items() if row.outcome == "staged"] == [
        repairable
    ]


def test_each_click_file_is_parsed_with_its_own_header(spark):
    reordered = (
        'user_id,"conversion_type",ad_campaign_id,event_timestamp,click_conversion_id'
    )
    lines = [
        *make_file_lines(
            1, at(), [CLICK_HEADER, " 1 ,,,, Click ,surplus", "", "2", '3,"', "x,y,z"]
        ),
        *make_file_lines(
            2, at(), [f"{reordered},user_id", 'x,"a,b",9,2025-03-08 01:00:00,4,8']
        ),
        *make_file_lines(3, at(), [CLICK_HEADER.upper(), "5,,,,click"]),
        (4, 2, at(), "6,,,,click"),
    ]
    validated_df = check_click_lines(make_df(spark, CLICK_FILE_LINES, lines)).where(
        "outcome IS NOT NULL"
    )
    results = {(row.file_id, row.line_no): row for row in validated_df.collect()}
    assert {line_key: row.reasons for line_key, row in results.items()} == {
        (1, 2): [],
        (1, 4): [],
        (1, 5): ["bad_quoting"],
        (1, 6): ["bad_id:click_conversion_id", "bad_id:user_id", "bad_timestamp"],
        (2, 2): [],
        (3, 2): ["refused_file"],
        (4, 2): ["refused_file"],
    }
    assert results[1, 2][4:9] == (1, None, None, None, " Click ")
    assert results[2, 2][4:9] == (4, at(1), 8, 9, "a,b")


def test_rule_violation_rejects_only_its_own_batch(spark):
    contents = [
        (at(0), None, 1, 0, "", ""),
        (at(0), "timed out", None, None, None, None),
        (at(0), None, None, 3, "a", "b"),
        (at(0), None, 4, None, "a", "b"),
        (at(0), None, 5, 3, "a", "b"),
        (at(0), None, 6, 3, "a", "b"),
        (at(24), None, 7, 3, "a", "b"),
    ]
    messages = [(n, 0, n * 20_000, *content) for n, content in enumerate(contents)]
    validated_df = check_bids_in_batches(
        make_df(spark, BID_MESSAGES, messages), batch_size=2
    )
    assert [
        (row.batch_no, row.outcome, row.reasons)
        for row in sorted(validated_df.collect())
    ] == [
        (1, "staged", []),
        (None, "skipped", ["consumer_error"]),
        (1, "quarantined", ["null:bid_request_id"]),
        (2, "refused", ["batch_rule:user_id"]),
        (2, "refused", ["batch_rule:user_id"]),
        (3, "staged", []),
        (1, "staged", []),
    ]


def collect_verdicts(df, rule_sets):
    results = check_rule_sets(df, rule_sets).collect()
    return {
        (r.rule_set, r.column_name): (r.verdict, r.n_bad, r.set_valid) for r in results
    }


def test_rules_are_evaluated_independently(spark):
    @F.pandas_udf("boolean")
    def is_short(texts: pd.Series) -> pd.Series:
        return texts.str.len() < 3

    df = make_df(
        spark, "price double, text string", [(1.0, "1"), (1.5, "x"), (None, "y")]
    )
    rule_sets = {
        "typed": {"price": is_integer, "text": is_integer, "absent": is_string},
        "cannot be built": {"price": lambda value: 1 / 0, "text": is_string},
        "fails on a row": {
            "price": is_string,
            "text": lambda value: value.cast("int") > 0,
        },
        "in pandas": {"text": is_short},
    }
    assert collect_verdicts(df, rule_sets) == {
        ("typed", "price"): ("invalid_values", 2, False),
        ("typed", "text"): ("invalid_values", 3, False),
        ("typed", "absent"): ("missing_column", None, False),
        ("cannot be built", "price"): ("rule_error", None, False),
        ("cannot be built", "text"): ("pass", 0, False),
        ("fails on a row", "price"): ("invalid_values", 3, False),
        ("fails on a row", "text"): ("rule_error", None, False),
        ("in pandas", "text"): ("pass", 0, True),
    }


def test_rules_pass_on_empty_input(spark):
    verdicts = collect_verdicts(
        make_df(spark, "user_id long", []), {"set": {"user_id": is_integer}}
    )
    assert verdicts == {("set", "user_id"): ("pass", 0, True)}
