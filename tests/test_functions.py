"""Tests for column expressions on edge cases that Spark's defaults handle incorrectly."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from storefront.functions import geo, money, text, times
from tests.helpers import make_df, collect_rows, settings


def apply_to_values(spark, function, data_type, values):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", function(col("value"))).collect())


def test_parse_time_keeps_local_time_and_ignores_time_zone(spark):
    noon = datetime(2024, 3, 1, 12)
    midnight = datetime(2024, 3, 1)
    expected = {
        "2024-03-01 12:00:00": noon,
        "2024-03-01T12:00:00Z": noon,
        "2024-03-01 12:00:00 UTC": noon,
        " 2024-03-01 12:00:00+07:00 ": noon,
        "2024-03-01 12:00:00.25-05:00": noon.replace(microsecond=250_000),
        "2024-03-01": midnight,
        "2024-03-01Z": midnight,
        "2024-03-01-05:00": midnight,
        "2024-02-30 00:00:00": None,
        "2024-03-01 24:00:00": None,
        "0000-00-00 00:00:00": None,
        "0000-01-01": None,
        "0000-01-01 00:00:00+00:00": None,
        "2024-02-30 00:00:00 UTC": None,
        "2024-03-01 12:00:00 UTC or so": None,
        "12345": None,
        "n/a": None,
        "": None,
        None: None,
    }
    assert apply_to_values(spark, times.parse_time, "string", expected) == expected


def test_time_arithmetic_ignores_daylight_saving(spark):
    before_gap = datetime(2024, 3, 10, 1, 59, 59, 900_000)
    in_gap = datetime(2024, 3, 10, 2, 30)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        result = make_df(
            spark, "a timestamp_ntz, b timestamp_ntz", [(before_gap, in_gap)]
        ).select(
            times.to_whole_seconds("b") - times.to_whole_seconds("a"),
            times.cut_time("b", 3600),
            times.hours_between("a", "b"),
        )
        assert collect_rows(result) == [
            (1801, datetime(2024, 3, 10, 2), pytest.approx(1800.1 / 3600))
        ]


def test_load_timestamps_are_utc_regardless_of_session_time_zone(spark):
    dst_overlap_timestamp = expr("TIMESTAMP '2024-11-03 06:30:00.000001Z'")
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        result = collect_rows(
            spark.range(1), times.to_utc_timestamp_ntz(dst_overlap_timestamp)
        )
    assert result == [(datetime(2024, 11, 3, 6, 30, 0, 1),)]


def test_truncation_rounds_down_before_unix_epoch(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    assert (
        apply_to_values(spark, times.cut_time, "timestamp_ntz", [timestamp])[
            timestamp
        ].second
        == 59
    )


def test_to_cents_rounds_half_away_from_zero(spark):
    expected = {
        0.29: 29,
        2.675: 268,
        1.005: 101,
        -0.125: -13,
        0.004: 0,
        math.inf: None,
        None: None,
    }
    assert apply_to_values(spark, money.to_cents, "double", expected) == expected


def test_to_cents_raises_on_overflow(spark):
    with pytest.raises(Exception, match="too large"):
        apply_to_values(spark, money.to_cents, "double", [-1e16])


def test_money_sums_are_exact(spark):
    amounts = make_df(spark, "amount double", [(0.1,)] * 1000 + [(None,)])
    assert amounts.select(money.sum_money("amount")).first()[0] == 100.0


@pytest.mark.parametrize(
    ("points", "km"),
    [
        ((34.0, -118.0, 40.0, -74.0), 3923.61),
        ((45.5, 14.0, 45.5, 14.0), 0.0),
        ((0.0, 179.5, 0.0, -179.5), 111.2),
        ((10.0, 20.0, -10.0, -160.0), 20015.11),
        ((None, 1.0, 2.0, 3.0), None),
        ((1.0, 1.0, 2.0, None), None),
    ],
)
def test_great_circle_distance(spark, points, km):
    df = make_df(spark, "a double, b double, c double, d double", [points])
    assert df.select(F.round(geo.great_circle_km(*"abcd"), 2)).first()[0] == km


def test_id_from_text_accepts_only_canonical_integers(spark):
    expected = {"5": 5, "0": 0, "-7": -7, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys(
        ["05", "+5", " 5", "5\n", "5.0", "-0", "", "anonymous", str(2**63)]
    )
    assert apply_to_values(spark, text.id_from_text, "string", expected) == expected


def test_has_content_is_false_for_whitespace_only_strings(spark):
    expected = {"": False, " \t\r\n": False, " 　": False, " x ": True, None: None}
    assert apply_to_values(spark, text.has_content, "string", expected) == expected


def test_whitespace_regex_matches_whitespace_constant(spark):
    characters = [chr(code) for code in range(0x3100)]
    has_content = apply_to_values(spark, text.has_content, "string", characters)
    assert "".join(c for c in characters if not has_content[c]) == text.WHITE_SPACE
