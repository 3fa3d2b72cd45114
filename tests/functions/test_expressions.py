from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clientela.functions.dates import (
    Period,
    day_part,
    last_closed_month,
    calendar_months_between,
    week_start,
)
from clientela.functions.identifiers import person_hash
from clientela.functions.labels import (
    bucketize,
    clean_label,
    map_values,
    normalize_text,
    slugify,
)
from clientela.functions.numbers import percent_change, rounded_percent, total
from clientela.functions.parsing import (
    parse_amount,
    parse_date,
    parse_day_first_timestamp,
    read_number,
)


@pytest.fixture
def check(frame):
    """Return a helper asserting that an expression over ``x`` (and ``y``) maps each input to its expected value."""

    def assert_expression_results(schema, expression, cases):
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        results = [row[0] for row in frame(inputs, schema).select(expression).collect()]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_expression_results


def test_read_number_accepts_only_plain_decimals(check):
    valid = {
        "7": Decimal(7),
        " -0.5 ": Decimal("-0.5"),
        "999999999.99": Decimal("999999999.99"),
    }
    invalid = [
        None,
        "",
        "N/D",
        "1,50",
        "1e3",
        "+4",
        ".5",
        "7.",
        "1.234",
        "1234567890",
        "5\n",
        "\t5",
        "٣",
    ]
    check("x string", read_number("x"), valid | dict.fromkeys(invalid))


def test_parse_amount_rounds_half_up_and_rejects_non_finite_values(check):
    rounded = {1.005: Decimal("1.01"), -2.675: Decimal("-2.68"), 1e-7: Decimal(0)}
    check(
        "x double",
        parse_amount("x"),
        rounded | dict.fromkeys([None, float("nan"), float("-inf"), 1e9]),
    )


def test_parse_date_rejects_incomplete_and_invalid_dates(check):
    invalid = [
        "2026",
        "2026-2-3",
        "2026-02-30",
        "13/02/2026",
        " 2026-02-13",
        "2026-02-13 10:00",
        "0000-01-01",
    ]
    check(
        "x string",
        parse_date("x"),
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_timestamp_parsing_preserves_wall_clock_time_in_dst_gap(check, set_conf):
    set_conf({"spark.sql.session.timeZone": "America/New_York"})
    invalid = [
        "31/02/2026 10:00:00",
        "01/02/2026 24:00:00",
        "01/02/2026 23:59:60",
        "1/2/2026 10:00:00",
    ]
    valid = {"08/03/2026 02:30:00": datetime(2026, 3, 8, 2, 30)}
    check("x string", parse_day_first_timestamp("x"), valid | dict.fromkeys(invalid))


def test_person_hash_pads_but_never_truncates(check):
    expected_hash = "84635925B4D964791E10B524BE01D70757965F2A91C0019E1A1EDF35F168624C"
    invalid = dict.fromkeys([("1", ""), (None, "1"), ("001", "1"), ("1", "1" * 16)])
    check(
        "x string, y string",
        person_hash("x", "y"),
        {("1", "1"): expected_hash, ("01", "0001"): expected_hash} | invalid,
    )


def test_labels(check):
    undefined = dict.fromkeys([None, "", " - "], "NO DEFINIDO")
    check("x string", clean_label("x"), {" bebé ": "BEBÉ"} | undefined)
    check("x string", normalize_text("x"), {"  dscto   año 5% ": "DSCTO AÑO 5%"})
    check(
        "x string",
        slugify("x"),
        {"TECNOLOGÍA": "tecnologia", " No saludable!": "no_saludable", "--": None},
    )
    check(
        "x string",
        map_values("x", {"a": 1, "b": 2}, 0),
        {"a": 1, "b": 2, "A": 0, None: 0},
    )
    check(
        "x int",
        bucketize("x", {18: "young", 26: "older"}, "?"),
        {17: "?", 18: "young", 26: "older", None: "?"},
    )


def test_percentages(check):
    cases = {
        (1, 800): Decimal("0.13"),
        (24_999, 25_000): Decimal(100),
        (2, 3): Decimal("66.67"),
        (0, 0): None,
    }
    check("x bigint, y bigint", rounded_percent("x", "y"), cases)
    check(
        "x int, y int",
        percent_change("x", "y"),
        {(3, 2): 50.0, (3, 0): None, (None, 2): None},
    )


def test_total_preserves_decimal_precision_for_large_amounts(frame):
    amounts = [
        Decimal("9000000000000000.01"),
        Decimal("0.10"),
        Decimal("0.20"),
        Decimal("-0.07"),
        None,
    ]
    totals_df = frame(zip(amounts), "x decimal(18,2)").agg(
        total("x"), total("x", F.col("x") < 0), total("x", F.lit(False))
    )
    assert tuple(totals_df.first()) == (
        Decimal("9000000000000000.24"),
        Decimal("-0.07"),
        None,
    )


def test_calendar_expressions(check):
    closed_months = {
        date(2026, 2, 27): date(2026, 1, 1),
        date(2026, 2, 28): date(2026, 2, 1),
    }
    check("x date", last_closed_month("x"), closed_months)
    check(
        "x date",
        week_start("x"),
        {date(2026, 3, 1): date(2026, 2, 23), date(2026, 3, 2): date(2026, 3, 2)},
    )
    check(
        "x date",
        calendar_months_between("x", F.lit(date(2025, 12, 31))),
        {date(2026, 1, 1): 1, date(2025, 12, 1): 0},
    )
    day_parts = {
        5: "noche",
        6: "mañana",
        11: "mañana",
        12: "tarde",
        18: "tarde",
        19: "noche",
    }
    check(
        "x timestamp_ntz",
        day_part("x"),
        {datetime(2026, 1, 1, hour): part for hour, part in day_parts.items()},
    )


def test_trailing_periods_cover_whole_months():
    assert Period.trailing(date(2024, 2, 1), 3) == Period(
        date(2023, 12, 1), date(2024, 2, 29)
    )
    assert len(Period.trailing(date(2026, 2, 1)).days()) == 365
    with pytest.raises(ValueError, match="first day"):
        Period.trailing(date(2024, 2, 10))
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2026, 1, 2), date(2026, 1, 1))
