"""Tests for the SQL expressions that handle timestamps, IDs, hosts and CSV cells."""

from __future__ import annotations

import csv
import io
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from adloom.functions.csv import split_cells, unquote
from adloom.functions.sql import quoted
from adloom.functions.text import normalize_event_kind, extract_host, parse_id
from adloom.functions.time import from_instant, hour_start, parse_time, to_instant
from tests.building import make_df

CSV_CELLS_EXPR = f"transform({split_cells('x')}, cell -> {unquote('cell')})"


def evaluate(spark, expression, inputs, data_type="string"):
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return dict(df.selectExpr("x", expression).collect())


def test_parse_time_converts_to_utc_and_rejects_invalid_timestamps(spark):
    expected = {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09 02:30:00.000001Z": datetime(2025, 3, 9, 2, 30, 0, 1),
        "2025-03-01T00:10:00+05:30": datetime(2025, 2, 28, 18, 40),
        "2025-03-01T23:50:00.5-00:30": datetime(2025, 3, 2, 0, 20, 0, 500_000),
        "2024-02-29T00:00:00": datetime(2024, 2, 29),
    }
    invalid_inputs = [
        None,
        "2024",
        "2025-03-01",
        "2025-03-01T10:00",
        "2025-02-29T10:00:00",
        "2025-03-01T24:00:00",
        "2025-03-01T23:59:60",
        "2025-03-01t10:00:00",
        "2025-03-01T10:00:00.",
        "2025-03-01T10:00:00.1234567",
        "2025-03-01T10:00:00+0200",
        "2025-03-01T10:00:00+02:60",
        " 2025-03-01T10:00:00",
        "2025-03-01T10:00:00\n",
    ]
    expected |= dict.fromkeys(invalid_inputs)
    assert evaluate(spark, parse_time("x"), expected) == expected


def test_time_arithmetic_ignores_session_time_zone(spark):
    dst_gap = datetime(2025, 3, 9, 2, 30, 0, 1)
    dst_overlap = datetime(2025, 11, 2, 1, 30)
    times = [dst_gap, dst_overlap, datetime(1969, 12, 31, 23, 59, 59, 999_999)]
    expected_hours = {
        time: time.replace(minute=0, second=0, microsecond=0) for time in times
    }
    assert evaluate(spark, hour_start("x"), times, "timestamp_ntz") == expected_hours
    round_tripped = evaluate(
        spark, from_instant(to_instant("x")), times, "timestamp_ntz"
    )
    assert round_tripped == {time: time for time in times}


def test_parse_id_accepts_only_ascii_integers_in_int64_range(spark):
    expected = {"007": 7, "-0": 0, str(-(2**63)): -(2**63), str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys([str(2**63), "+7", "7.0", "7\n", " 7", "", "-", "٧"])
    assert evaluate(spark, parse_id("x"), expected) == expected


def test_extract_host_strips_scheme_and_www_once_and_drops_url_suffix(spark):
    expected = {
        " HTTPS://WWW.Ж.test:8080/a?b ": "ж.test",
        "www.www.a.test#top": "www.a.test",
        "http://https://a.test": "https",
        "www./x": None,
        "  ": None,
        None: None,
    }
    assert evaluate(spark, extract_host("x"), expected) == expected


def test_normalize_event_kind_lowercases_and_trims_only_spaces(spark):
    expected = {" Click ": "click", "ÉCHO": "écho", "\tclick": "\tclick", " ": None}
    assert evaluate(spark, normalize_event_kind("x"), expected) == expected


def test_malformed_csv_quoting_returns_null(spark):
    malformed_lines = ['"open', 'a"b', '"a"b', ' "a"', 'a,"b""']
    assert evaluate(spark, CSV_CELLS_EXPR, malformed_lines) == dict.fromkeys(
        malformed_lines
    )


def test_parses_long_quoted_csv_line_without_truncation(spark):
    cells = ['say "hi", ' * 20_000, *["x"] * 20_000]
    assert evaluate(spark, CSV_CELLS_EXPR, [csv_line(cells)]) == {
        csv_line(cells): cells
    }


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(st.text('ab", é\\'), min_size=1, max_size=5), min_size=20))
def test_csv_cells_round_trip(spark, records):
    expected = {csv_line(cells): cells for cells in records}
    assert evaluate(spark, CSV_CELLS_EXPR, expected) == expected


def test_sql_literal_escapes_quotes_and_backslashes(spark):
    text = "it's a \\' \\n trap"
    assert spark.sql(f"SELECT {quoted(text)}").first()[0] == text


def csv_line(cells):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")
