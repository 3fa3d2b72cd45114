import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from clientela.operators.ranking import (
    top_label,
    quantile_cut_points,
    top_k,
    top_k_per_group,
)
from clientela.operators.rows import (
    apply_facet_filters,
    keep_latest,
    with_audit_columns,
)
from tests.comparison import get_physical_plan, rows


def test_keep_latest_returns_one_full_row_per_key_with_deterministic_tie_break(frame):
    versions = [
        ("k", "z", None),
        ("k", None, 2),
        ("k", "a", 2),
        ("k", "b", 1),
        (None, None, None),
    ]
    latest_df = keep_latest(
        frame(versions, "key string, note string, at int"),
        ["key"],
        ["at"],
        seen=F.count("*"),
    )
    assert rows(latest_df) == [(None, None, None, 1), ("k", "a", 2, 4)]


@pytest.mark.parametrize(
    ("selections", "count"),
    [
        (None, 3),
        ({"a": None, "b": []}, 3),
        ({"a": ["Todos", "x"]}, 3),
        ({"a": ["x"]}, 2),
        ({"a": ["x"], "b": [1]}, 1),
    ],
)
def test_facet_filters(frame, selections, count):
    assert (
        apply_facet_filters(
            frame([("x", 1), ("x", 2), (None, 1)], "a string, b int"), selections
        ).count()
        == count
    )


def test_audit_columns_accept_explicit_values(spark):
    audited_df = with_audit_columns(
        spark.range(1), "feed", datetime(2026, 3, 15, tzinfo=UTC), "loader"
    )
    assert rows(
        audited_df, "record_source", F.to_date("load_date"), "creation_user"
    ) == [("feed", date(2026, 3, 15), "loader")]


def test_top_k_and_top_label(frame):
    scores_df = frame(
        [("g", "a", 5), ("g", "b", 5), ("g", "c", 9), ("g", "d", 1)],
        "g string, name string, n int",
    )
    assert rows(top_k(scores_df, [F.desc("n"), "name"], 2, "rank"), "rank", "name") == [
        (1, "c"),
        (2, "a"),
    ]
    with_ties_df = top_k_per_group(
        scores_df, ["g"], [F.desc("n")], 2, "rank", with_ties=True
    )
    assert rows(with_ties_df, "rank", "name") == [(1, "c"), (2, "a"), (2, "b")]
    assert rows(scores_df.agg(top_label("name", "n", F.col("n") < 9))) == [("a",)]


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    ranked_df = top_k_per_group(
        spark.range(100).withColumn("g", F.col("id") % 2), ["g"], ["id"], 3, "rank"
    )
    assert "Partial" in get_physical_plan(ranked_df).partition("Exchange")[2]


@pytest.mark.parametrize("parts", [2, 5])
def test_quantile_cut_points_match_full_sort(frame, parts):
    rng = random.Random(parts)
    groups = {
        "one": [7],
        "equal": [3] * 9,
        "close": [10**17 + offset for offset in range(11)],
        None: [
            rng.choice([0, 0, -1, 1]) * int(10 ** rng.uniform(0, 9)) for _ in range(997)
        ],
    }
    input_rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    cut_points_df = quantile_cut_points(
        frame(input_rows, "name string, value bigint"), ["name"], "value", parts
    )
    assert dict(cut_points_df.collect()) == {
        name: [
            sorted(values)[math.ceil(len(values) * k / parts) - 1]
            for k in range(1, parts)
        ]
        for name, values in groups.items()
    }
