import pytest
from pyspark.sql import functions as F

from clientela.operators.joins import (
    canonicalize,
    join_snapshots,
    skew_join,
    tag_by_hierarchy,
    with_group_totals,
)
from tests.comparison import get_physical_plan, rows


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("key")
    )
    fact_df = spark.range(150_000, numPartitions=8).select(
        skewed_key, F.xxhash64("id").alias("payload")
    )
    dim_df = (
        spark.range(10_000)
        .groupBy((F.col("id") % 5000).alias("key"))
        .agg(F.max("id").alias("label"))
    )
    joined_df = (
        skew_join(fact_df, dim_df, ["key"])
        .groupBy("key")
        .agg(F.count("label"), F.max("payload"))
    )
    assert sum(row[1] for row in joined_df.collect()) == 150_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_null_safe_join_is_opt_in(frame):
    fact_df = frame([("a",), (None,)], "key string")
    dim_df = frame([("a", 1), (None, 2)], "key string, n int")
    assert rows(skew_join(fact_df, dim_df, ["key"])) == [(None, None), ("a", 1)]
    assert rows(skew_join(fact_df, dim_df, ["key"], nulls_match=True)) == [
        (None, 2),
        ("a", 1),
    ]
    assert rows(skew_join(fact_df, dim_df, ["key"], "left_anti")) == [(None,)]


def test_mismatched_join_key_types_raise(frame):
    with pytest.raises(TypeError, match="key is int"):
        skew_join(frame([], "key int"), frame([], "key bigint"), ["key"])


def test_join_snapshots_preserves_all_base_rows(frame):
    snapshot_dfs = [
        frame([("a", 1), ("z", 9)], "id string, x int"),
        frame([(2, "b")], "y int, id string"),
    ]
    joined_df = join_snapshots(frame([("a",), ("b",)], "id string"), snapshot_dfs)
    assert joined_df.columns == ["id", "x", "y"]
    assert rows(joined_df) == [("a", 1, None), ("b", None, 2)]


def test_group_totals_treat_null_key_as_a_group(frame):
    df = frame([(None, 1), (None, 2), ("a", 4)], "kind string, n int")
    assert rows(with_group_totals(df, ["kind"], whole=F.sum("n"))) == [
        (None, 1, 3),
        (None, 2, 3),
        ("a", 4, 4),
    ]
    assert rows(with_group_totals(df, [], whole=F.sum("n")), "whole") == [(7,)] * 3


def test_catalog_lookups_do_not_duplicate_rows(frame):
    aliases_df = frame(
        [("B.", "Z"), ("B.", "BANK"), ("x", None)], "spelling string, name string"
    )
    canonical_df = canonicalize(
        frame([("B.",), ("x",), (None,)], "spelling string"),
        aliases_df,
        "spelling",
        "name",
    )
    assert rows(canonical_df) == [(None, None), ("B.", "BANK"), ("x", "x")]

    catalog_df = frame(
        [("1", "bebé", "A"), ("1", "BEBÉ", "B"), ("2", "Bebé", "C")],
        "k string, code string, tag string",
    )
    products_df = frame([("1", "Bebé"), ("1", " Bebé")], "k string, division string")
    tags = F.sort_array(F.collect_set("tag"))
    tagged_df = tag_by_hierarchy(
        products_df, catalog_df, ["k"], {"division": "code"}, tags=tags
    )
    assert rows(tagged_df) == [("1", " Bebé", None), ("1", "Bebé", ("A", "B"))]
