import json
from datetime import date
from decimal import Decimal

import pytest

from clientela.operators import quality
from clientela.operators.integrity import check_keys, check_load, gate_decisions
from tests.comparison import get_physical_plan, rows

SCHEMA = "key string, code string, n int"
RECORDS = [
    ("a", "x", 1),
    ("a", "y", 50),
    ("a", None, -1),
    (None, "it's", 2),
    (None, "x", None),
    ("b", "x", 3),
]
RULES = [
    quality.not_null("filled", "key"),
    quality.unique("once", ["key"]),
    quality.accepted_values("listed", "code", ["x", "it's"], criticality="low"),
    quality.in_range("sized", "n", 0, 10),
    quality.matches_regex("formed", "code", r"\A\w\z"),
    quality.foreign_key("known", ["key"], "parents"),
    quality.sql_rule("asked", "odd numbers", "SELECT * FROM {table} WHERE n % 2 = 1"),
    quality.not_null("off", "n", is_active=False),
]


@pytest.fixture
def related(frame):
    return {"parents": frame([("a",), ("a",), (None,)], "key string")}


def test_counts_invalid_records_for_each_rule_type(frame, related):
    scores_df = quality.score_rules(frame(RECORDS, SCHEMA), RULES, related=related)
    invalid_counts = {
        "filled": 2,
        "once": 2,
        "listed": 1,
        "sized": 2,
        "formed": 1,
        "known": 3,
        "asked": 2,
    }
    assert rows(scores_df, "rule_id", "total_records", "invalid_records") == sorted(
        (rule_id, 6, count) for rule_id, count in invalid_counts.items()
    )


@pytest.mark.parametrize(
    ("size", "bad", "strict", "compliance", "status"),
    [
        (100, 0, False, 100, "pass"),
        (100, 5, False, 95, "warn"),
        (100, 6, False, 94, "fail"),
        (0, 0, False, 100, "pass"),
        (25_000, 1, False, 100, "pass"),
        (25_000, 1, True, 100, "warn"),
    ],
)
def test_status_depends_on_compliance_threshold(
    spark, size, bad, strict, compliance, status
):
    scores_df = quality.score_rules(
        spark.range(size),
        [quality.invalid_when("r", "low", f"id < {bad}")],
        strict=strict,
    )
    assert rows(scores_df, "pct_compliance", "dq_status") == [
        (Decimal(compliance), status)
    ]


def test_row_level_rules_share_one_scan(spark):
    rules = [quality.in_range(f"r{bound}", "id", low=bound) for bound in range(5)]
    assert (
        get_physical_plan(quality.score_rules(spark.range(9), rules)).count("Range (")
        == 1
    )


def test_only_failed_critical_rules_block(frame):
    scores = [(1, "critical", "warn"), (1, "high", "fail"), (2, "critical", "fail")]
    verdicts_df = quality.quality_verdict(
        frame(scores, "run int, criticality string, dq_status string"), ["run"]
    )
    assert rows(verdicts_df) == [(1, 1, False), (2, 1, True)]


def test_flagged_rows_list_violated_rules_in_order(frame, related):
    flagged_df = quality.flag_invalid_rows(frame(RECORDS, SCHEMA), RULES[:4], related)
    assert rows(flagged_df, "n", "dq_flag_ind", "dq_config_id") == [
        (None, 1, "filled,once"),
        (-1, 1, "once,sized"),
        (1, 1, "once"),
        (2, 1, "filled,once"),
        (3, 0, None),
        (50, 1, "once,listed,sized"),
    ]
    orphans_df = quality.flag_invalid_rows(
        frame(RECORDS, SCHEMA), RULES[5:], related
    ).filter("dq_flag_ind = 1")
    assert rows(orphans_df, "key") == [(None,), (None,), ("b",)]


def test_stored_rules_override_defaults(warehouse):
    table = warehouse.table("rules")
    stored_rules = quality.load_or_seed_rules(table, "things", RULES)
    assert stored_rules == sorted(RULES[:-1], key=lambda rule: rule.rule_id)
    assert (
        quality.load_or_seed_rules(table, "things", [quality.not_null("other", "key")])
        == stored_rules
    )


def test_check_keys_counts_nulls_and_duplicates_separately(frame):
    assert rows(check_keys(frame(RECORDS, SCHEMA), ["key"])) == [(6, 2, 1, 2)]


def test_check_load_requires_rows_and_expected_columns(frame):
    schema = "key string, loaded date"
    assert rows(
        check_load(frame([("a", date(2026, 1, 1))], schema), ["key"], "loaded"),
        "accepted",
    ) == [(True,)]
    assert rows(check_load(frame([], schema), ["key"], "loaded")) == [
        (0, 0, 0, 0, 0, None, False)
    ]
    with pytest.raises(ValueError, match="amount"):
        check_load(frame([], schema), ["key"], "loaded", expected=["amount"])


def test_gate_decisions_concatenate_stop_reasons(frame):
    results = [
        (1, 2, True, "second"),
        (1, 1, True, "first"),
        (1, 3, False, None),
        (2, 1, False, None),
    ]
    schema = "run int, rule int, stop_process boolean, stop_reason string"
    stopped_run, passed_run = rows(
        gate_decisions(frame(results, schema), "run", "rule")
    )
    assert stopped_run[:3] == (1, True, "first | second")
    assert passed_run[:3] == (2, False, None)
    assert [result["rule"] for result in json.loads(stopped_run[3])] == [1, 2, 3]
