from clientela.session import tuned

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_overlapping_overrides_restore_config_when_exited_out_of_order(spark):
    original_value = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    first_override = tuned(spark, {SHUFFLE_PARTITIONS_KEY: "3"})
    second_override = tuned(spark, {SHUFFLE_PARTITIONS_KEY: "5"})
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "5"
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == original_value
