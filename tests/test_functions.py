"""Test shared column expressions on edge cases."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from stockledger.frames import create_small_dataframe
from stockledger.functions import amounts, dates, lists, predicates


def evaluate(spark, expression, schema, values):
    return [
        row[0]
        for row in create_small_dataframe(spark, values, schema)
        .select(expression)
        .collect()
    ]


def test_status_ignores_case_and_spaces_but_not_tabs(spark):
    statuses = {
        " rejected ": False,
        "REJECTED\t": True,
        "NOT REJECTED": True,
        "": True,
        None: True,
    }
    is_not_rejected = predicates.status_is_not(["REJECTED"])
    assert evaluate(spark, is_not_rejected, "status string", [*zip(statuses)]) == [
        *statuses.values()
    ]


@pytest.mark.parametrize(
    ("search", "matches"),
    [
        ("A_B", ["a-b", "a_b", "a\\b"]),
        ("a%b", ["a-b", "a_b", "ab", "a\\b"]),
        ("a\\_b", ["a_b"]),
        ("a\\b", ["ab"]),
        ("a\\\\b", ["a\\b"]),
        ("it's", ["it's"]),
    ],
)
def test_search_wildcards_and_backslashes(spark, search, matches):
    codes_df = create_small_dataframe(
        spark, [*zip(["a-b", "a_b", "ab", "a\\b", "it's", None])], "code string"
    )
    matched_df = codes_df.filter(predicates.contains_search(["code"], search))
    assert [row.code for row in matched_df.collect()] == matches


def test_is_listed_rejects_bare_string():
    with pytest.raises(TypeError):
        predicates.is_listed("store_code", "100010001")


def test_restrict_to_allowed_distinguishes_empty_from_null(spark):
    cases = [
        (["S2", "S9", None, "S1", "S2"], ["S1", "S2"], ["S1", "S2", "S2"]),
        (["S9"], ["S1"], []),
        (None, ["S1"], ["S1"]),
        (["S2", None, "S1"], None, ["S2", None, "S1"]),
        (None, None, None),
    ]
    schema = "asked array<string>, allowed array<string>, expected array<string>"
    actual = evaluate(
        spark, lists.restrict_to_allowed("asked", "allowed"), schema, cases
    )
    assert actual == [expected for _, _, expected in cases]


def test_add_values_preserves_eight_decimal_places(spark):
    epsilon = Decimal("0.00000001")
    schema = f"a {amounts.VALUE}, b {amounts.VALUE}"
    assert evaluate(
        spark, amounts.add_values("a", "b"), schema, [(epsilon, epsilon)]
    ) == [2 * epsilon]


def test_timestamps_are_independent_of_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    timestamp = datetime(2025, 9, 28, 2, 30)  # Falls in this time zone's DST gap
    literal = dates.timestamp_ntz_literal(timestamp)
    assert create_small_dataframe(session, [(timestamp,)], "t timestamp_ntz").select(
        "t", literal
    ).collect() == [(timestamp, timestamp)]


def test_month_ends_stop_at_the_last_complete_month():
    assert dates.month_ends(date(2024, 3, 30), 2) == [
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]
    assert dates.month_ends(date(2024, 3, 31), 1) == [date(2024, 3, 31)]
