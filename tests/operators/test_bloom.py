"""Test that the Bloom filter has no false negatives and a low false positive rate."""

import pytest

from clientela.operators.bloom import BloomFilter
from tests.comparison import get_physical_plan, rows


@pytest.mark.parametrize(
    ("max_bytes", "most_strangers"), [(1 << 20, 0.003), (10_000, 0.4)]
)
def test_no_false_negatives_regardless_of_saturation(
    spark, set_conf, max_bytes, most_strangers
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    parties = spark.range(400_000).selectExpr(
        "id % 20 = 0 AS wanted", "string(id div 2) AS party", "id % 2 AS bank"
    )
    bloom = BloomFilter.of(parties.filter("wanted"), ["party", "bank"], max_bytes)
    match_counts = dict(bloom.sift(parties).groupBy("wanted").count().collect())
    assert (
        match_counts[True] == 20_000 and match_counts[False] < most_strangers * 380_000
    )
    assert bloom.words.count() * 64 <= max_bytes
    assert (
        "Exchange"
        not in get_physical_plan(bloom.sift(parties)).partition("BroadcastExchange")[0]
    )


def test_handles_nulls_mismatched_key_types_and_empty_input(frame):
    build_df = frame([(1,), (1,), (None,)], "key int")
    probe_df = frame([(1,), (None,), (2,)], "key bigint")
    assert rows(BloomFilter.of(build_df, ["key"]).sift(probe_df)) == [(None,), (1,)]
    assert rows(BloomFilter.of(build_df.limit(0), ["key"]).sift(probe_df)) == []
